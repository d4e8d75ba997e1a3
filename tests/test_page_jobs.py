"""Compare the page-parsing jobs with a pure-Python reference parser on the sample tables."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

from boutframe.schemas import COUNTS, SUMMARY_COLUMNS
from tests.helpers import assert_same_rows
from tests.naive import pages as naive


def test_card_links(result, table):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "index_url": page["url"],
            "card_pos": position,
            "cards": link,
        }
        for page in table("index_pages")
        for position, link in enumerate(naive.card_links(page["html"]), 1)
    ]
    assert_same_rows(result("card_links"), expected)


def test_card_dates(result, table):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "cards": page["url"],
            "item_no": item_no,
            "date_text": text,
        }
        for page in table("card_pages")
        for item_no, text in enumerate(naive.card_dates(page["html"]), 1)
    ]
    assert_same_rows(result("card_dates"), expected)


def test_fight_links(result, table):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "cards": page["url"],
            "fight_pos": position,
            "fights": link,
        }
        for page in table("card_pages")
        for position, link in enumerate(naive.fight_links(page["html"]), 1)
    ]
    assert_same_rows(result("fight_links"), expected)


def parse_pages(pages, parser):
    return [
        {"fetch_id": page["fetch_id"], "fights": page["url"]} | row
        for page in pages
        if (row := parser(page["html"]))
    ]


def test_fight_totals(result, table):
    assert_same_rows(
        result("fight_totals"), parse_pages(table("fight_pages"), naive.totals)
    )


def test_fight_details(result, table):
    assert_same_rows(
        result("fight_details"), parse_pages(table("fight_pages"), naive.details)
    )


def test_fight_summary(result, table):
    assert_same_rows(
        result("fight_summary"),
        parse_pages(
            naive.get_latest_pages(table("fight_pages")).values(), naive.summary
        ),
    )


def test_round_stats(result, table):
    expected = [
        {"fights": url, "round_no": round_no} | row
        for url, page in naive.get_latest_pages(table("fight_pages")).items()
        for round_no, row in enumerate(naive.parse_rounds(page["html"]), 1)
    ]
    assert_same_rows(result("round_stats"), expected)


def test_html_table_rows(result, table):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "table_no": table_no,
            "row_pos": position,
            "cells": cells,
        }
        for page in table("profile_pages")
        for table_no, element in enumerate(naive.tree(page["html"]).tagged("table"), 1)
        for position, cells in enumerate(naive.extract_data_rows(element), 1)
    ]
    assert_same_rows(result("html_table_rows"), expected)


def test_html_select_nodes(result, table):
    selectors = {
        "a": lambda page: page.tagged("a"),
        ".ad": lambda page: page.classed("ad"),
        "nav li:first-child": lambda page: [
            li
            for li in page.tagged("li")
            if li.enclosing("nav") and li.is_first_child()
        ],
        "article p": lambda page: [
            p for p in page.tagged("p") if p.enclosing("article")
        ],
    }
    expected = [
        {
            "page_id": page["page_id"],
            "selector": selector,
            "pos": position,
            "node_text": " ".join(node.text().split()),
            "href": node.attributes.get("href"),
        }
        for page in table("pages")
        for selector, select_nodes in selectors.items()
        for position, node in enumerate(select_nodes(naive.tree(page["html"])), 1)
    ]
    assert_same_rows(result("html_select_nodes"), expected)


def test_upsert_corrected_fights(result, table):
    stored_bouts = sorted(table("fights_raw"), key=lambda row: row["row_id"])
    expected = {
        row["fights"]: {"origin": "kept"}
        | {name: row[name] for name in SUMMARY_COLUMNS}
        for row in stored_bouts
    }
    for url, page in naive.get_latest_pages(table("fight_pages")).items():
        if summary := naive.summary(page["html"]):
            expected[url] = {
                "origin": "updated" if url in expected else "inserted"
            } | summary
    assert_same_rows(
        result("upsert_corrected_fights"),
        [{"fights": url} | row for url, row in expected.items()],
    )


def test_round_total_mismatches(result, table):
    expected = []
    for url, page in naive.get_latest_pages(table("fight_pages")).items():
        summary, rounds = naive.summary(page["html"]), naive.parse_rounds(page["html"])
        for side, stat in (
            (side, stat) for side in (1, 2) for stat in COUNTS if summary and rounds
        ):
            total, *round_values = (
                row[f"fighter_{side}_{stat}"] for row in (summary, *rounds)
            )
            if None not in (total, *round_values) and total != sum(round_values):
                mismatch = {
                    "total_value": total,
                    "round_sum": sum(round_values),
                    "round_rows": len(round_values),
                }
                expected.append({"fights": url, "side": side, "stat": stat} | mismatch)
    assert_same_rows(result("round_total_mismatches"), expected)


def group_valid_fetches_by_url(pages):
    fetches_by_url = defaultdict(list)
    for page in sorted(pages, key=naive.fetch_order):
        if naive.summary(page["html"]):
            fetches_by_url[page["url"]].append(page)
    return fetches_by_url


def test_fight_page_revisions(result, table):
    expected = []
    for url, fetches in group_valid_fetches_by_url(table("fight_pages")).items():
        for previous, current in pairwise(fetches):
            ids = {
                "fights": url,
                "fetch_id": current["fetch_id"],
                "previous_fetch_id": previous["fetch_id"],
            }
            for name in (
                name for name in SUMMARY_COLUMNS if not name.endswith("percent")
            ):
                old, new = (
                    naive.summary(page["html"])[name] for page in (previous, current)
                )
                if old != new:
                    old, new = (
                        None if value is None else str(value) for value in (old, new)
                    )
                    expected.append(
                        ids | {"column_name": name, "old_value": old, "new_value": new}
                    )
    assert_same_rows(result("fight_page_revisions"), expected)


def test_round_pace(result):
    stats_by_fighter_round = defaultdict(list)
    for row in result("round_stats"):
        minutes, _, seconds = (row["finish_time"] or "").partition(":")
        finish_seconds = (
            int(minutes) * 60 + int(seconds)
            if minutes.isdigit() and seconds.isdigit()
            else 0
        )
        last_round = row["round_finished"] or 0
        duration = (
            300
            if row["round_no"] < last_round
            else finish_seconds if row["round_no"] == last_round else 0
        )
        for side in (1, 2):
            name, attempts = (
                row[f"fighter_{side}_fighter"],
                row[f"fighter_{side}_sig_strike_attempts"],
            )
            if duration and None not in (name, attempts):
                stats_by_fighter_round[name, row["round_no"]].append(
                    (attempts, duration)
                )
    paces = {
        key: 60 * sum(a for a, _ in rows) / sum(s for _, s in rows)
        for key, rows in stats_by_fighter_round.items()
    }
    expected = [
        {
            "fighter": name,
            "round_no": round_no,
            "rounds_fought": len(rows),
            "seconds_fought": sum(seconds for _, seconds in rows),
            "sig_attempts_per_min": paces[name, round_no],
            "pace_vs_first": (
                paces[name, round_no] / paces[name, 1] if paces.get((name, 1)) else None
            ),
        }
        for (name, round_no), rows in stats_by_fighter_round.items()
    ]
    assert_same_rows(result("round_pace"), expected)


def test_stream_fight_upserts(result, table):
    expected = [
        {
            "fights": url,
            "fetch_id": latest["fetch_id"],
            "fetched_at": latest["fetched_at"],
        }
        | naive.summary(latest["html"])
        for url, (*_, latest) in group_valid_fetches_by_url(
            table("fight_pages")
        ).items()
    ]
    assert_same_rows(result("stream_fight_upserts"), expected)


def test_stream_link_arrivals(result, table):
    latest_first = {"key": naive.fetch_order, "reverse": True}
    first_fetch_times = {
        page["url"]: page["fetched_at"]
        for page in sorted(table("fight_pages"), **latest_first)
        if page["html"]
    }
    first_listing_times = {
        (page["url"], link): page["fetched_at"]
        for page in sorted(table("card_pages"), **latest_first)
        for link in naive.fight_links(page["html"])
    }
    expected = []
    for (card, fight), listed_at in first_listing_times.items():
        fetched_at = first_fetch_times.get(fight)
        state = (
            "waiting"
            if fetched_at is None
            else "ready" if fetched_at - listed_at <= timedelta(hours=1) else "delayed"
        )
        expected.append(
            {
                "cards": card,
                "fights": fight,
                "listed_at": listed_at,
                "first_fetched_at": fetched_at,
                "link_state": state,
            }
        )
    assert_same_rows(result("stream_link_arrivals"), expected)


def test_stream_fetch_health(result, table):
    counts_by_hour = defaultdict(lambda: Counter(failed=0, usable=0, unusable=0))
    for page in table("fight_pages"):
        state = (
            "failed"
            if page["html"] is None
            else "usable" if naive.summary(page["html"]) else "unusable"
        )
        counts_by_hour[page["fetched_at"].replace(minute=0, second=0, microsecond=0)][
            state
        ] += 1
    expected = [
        {
            "hour_start": hour,
            "fetches": counts.total(),
            **counts,
            "usable_share": counts["usable"] / counts.total(),
        }
        for hour, counts in counts_by_hour.items()
    ]
    assert_same_rows(result("stream_fetch_health"), expected)


def test_fight_detail_items(result, table):
    expected = [
        {
            "fetch_id": page["fetch_id"],
            "fights": page["url"],
            "item_no": item_no,
            "label": label,
            "value": value,
        }
        for page in table("fight_pages")
        for item_no, (label, value) in enumerate(naive.detail_items(page["html"]), 1)
    ]
    assert_same_rows(result("fight_detail_items"), expected)


def test_page_lookup(result, table):
    def extract_profile_urls(html):
        hrefs = [anchor.attributes.get("href") for anchor in naive.search_hits(html)]
        return [f"https://odds.example{href}" for href in hrefs if href is not None]

    sources = {
        "card": ("index", naive.card_links),
        "fight": ("card", naive.fight_links),
        "profile": ("search", extract_profile_urls),
    }
    expected = []
    for kind, (source, extract_urls) in sources.items():
        link_counts = Counter(
            url
            for page in naive.get_latest_pages(table(f"{source}_pages")).values()
            for url in extract_urls(page["html"])
        )
        fetch_counts = Counter(page["url"] for page in table(f"{kind}_pages"))
        latest_pages = naive.get_latest_pages(table(f"{kind}_pages"))
        for url in link_counts.keys() - {None}:
            state = (
                "stored"
                if url in latest_pages
                else "failed" if fetch_counts[url] else "never_fetched"
            )
            fetch_status = {
                "fetches": fetch_counts[url],
                "fetch_id": latest_pages.get(url, {}).get("fetch_id"),
                "state": state,
            }
            expected.append(
                {"kind": kind, "url": url, "links": link_counts[url]} | fetch_status
            )
    assert_same_rows(result("page_lookup"), expected)


def test_selector_health(result, table):
    extractors = {
        ("index", "card_links"): naive.card_links,
        ("card", "date_items"): naive.card_dates,
        ("fight", "totals"): lambda html: naive.tree(html).tagged("table"),
        ("fight", "rounds"): lambda html: naive.tree(html).tagged("table")[1:],
        ("fight", "items"): naive.detail_items,
        ("fight", "persons"): lambda html: naive.tree(html).classed(
            "b-fight-details__persons"
        ),
        ("fight", "titles"): lambda html: naive.tree(html).classed(
            "b-fight-details__fight-title"
        ),
        ("search", "hits"): naive.search_hits,
        ("profile", "odds"): naive.odds_table,
    }
    monthly_match_flags = defaultdict(list)
    for (kind, part), extract in extractors.items():
        for page in (
            page for page in table(f"{kind}_pages") if page["html"] is not None
        ):
            monthly_match_flags[
                kind, part, page["fetched_at"].date().replace(day=1)
            ].append(bool(extract(page["html"])))
    expected = [
        {
            "kind": kind,
            "part": part,
            "month": month,
            "pages": len(match_flags),
            "found": sum(match_flags),
        }
        | {"found_share": sum(match_flags) / len(match_flags)}
        for (kind, part, month), match_flags in monthly_match_flags.items()
    ]
    assert_same_rows(result("selector_health"), expected)
