"""Compare the ingest jobs with a pure-Python reference crawler on the sample tables."""

from datetime import timedelta

import pytest

from boutframe.archive import Archive
from boutframe.backfill import Backfill
from boutframe.plans import cleaning, model_tables
from boutframe.sources.tables import read_table
from tests.helpers import assert_same_rows, make_input_df, values, omit_columns
from tests.naive import pages as naive


class SampleSite:
    """Reference crawler that follows links through the sample page tables."""

    def __init__(self, table):
        self.index_urls = {page["url"] for page in table("index_pages")}
        self.indexes, self.cards, self.fights = (
            naive.get_latest_pages(table(f"{kind}_pages"))
            for kind in ("index", "card", "fight")
        )
        self.seen = {row["cards"] for row in table("fights_raw")}

    def unseen_listings(self, also_seen=()):
        return [
            {"index_url": url, "card_pos": position, "cards": card}
            for url, page in sorted(self.indexes.items())
            for position, card in enumerate(naive.card_links(page["html"]), 1)
            if card is not None and card not in self.seen and card not in also_seen
        ]

    def attempts(self, listings):
        return [
            listing | {"date_text": date_text, "fight_pos": position, "fights": link}
            for listing in listings
            if (page := self.cards.get(listing["cards"]))
            for date_text in naive.card_dates(page["html"])
            for position, link in enumerate(naive.fight_links(page["html"]), 1)
        ]

    def bouts(self, listings):
        unique_bouts = {}
        for link in self.attempts(listings):
            if not naive.fight_failure_reason(page := self.fights.get(link["fights"])):
                unique_bouts.setdefault(
                    (link["cards"], link["date_text"], link["fights"]),
                    link | naive.summary(page["html"]),
                )
        return list(unique_bouts.values())


@pytest.fixture(scope="module")
def site(table):
    return SampleSite(table)


def test_unseen_cards(result, site):
    expected = {}
    for listing in site.unseen_listings():
        fetch_id = site.cards.get(listing["cards"], {}).get("fetch_id")
        expected.setdefault(
            listing["cards"], listing | {"listings": 0, "card_fetch_id": fetch_id}
        )["listings"] += 1
    assert_same_rows(result("unseen_cards"), expected.values())


def test_ingest_increment(result, site):
    assert_same_rows(result("ingest_increment"), site.bouts(site.unseen_listings()))


def test_ingest_rejects(result, site):
    listings = site.unseen_listings()
    failures = {
        ("index", url): "no_page" for url in site.index_urls - site.indexes.keys()
    }
    failures |= {
        ("card", row["cards"]): naive.card_failure_reason(site.cards.get(row["cards"]))
        for row in listings
    }
    failures |= {
        ("fight", row["fights"]): naive.fight_failure_reason(
            site.fights.get(row["fights"])
        )
        for row in site.attempts(listings)
    }
    expected = [
        {"stage": stage, "url": url, "reason": reason}
        for (stage, url), reason in failures.items()
        if reason
    ]
    assert_same_rows(result("ingest_rejects"), expected)


def test_ingest_run_log(result, site):
    expected, stored_bouts = [], []
    for run_no in (1, 2):
        listings = site.unseen_listings(
            also_seen={bout["cards"] for bout in stored_bouts}
        )
        stored_bouts = site.bouts(listings)
        stages = {
            "new_cards": listings,
            "fights_attempted": site.attempts(listings),
            "fights_stored": stored_bouts,
        }
        for url in site.index_urls:
            counts = {
                name: sum(row["index_url"] == url for row in rows)
                for name, rows in stages.items()
            }
            expected.append({"run_no": run_no, "index_url": url} | counts)
    assert_same_rows(result("ingest_run_log"), expected)


def test_replay_weekly_runs(spark, result, output_dir, table):
    def get_week_end(page):
        return page["fetched_at"].date() + timedelta(6 - page["fetched_at"].weekday())

    def make_snapshot_reader(run_date):
        return lambda name: [
            row
            for row in table(name)
            if name == "fights_raw" or get_week_end(row) <= run_date
        ]

    added_bouts, log_lines = [], []
    for run_date in sorted(
        {
            get_week_end(page)
            for kind in ("index", "card", "fight")
            for page in table(f"{kind}_pages")
        }
    ):
        site = SampleSite(make_snapshot_reader(run_date))
        listings = site.unseen_listings(
            also_seen={bout["cards"] for bout in added_bouts}
        )
        added_bouts += [{"run_date": run_date} | bout for bout in site.bouts(listings)]
        log_lines.append(
            f"{run_date} 23:59:59: {len(site.attempts(listings))} fights scraped"
        )
    assert_same_rows(result("replay_weekly_runs"), added_bouts)

    archive = Archive(spark, output_dir("replay_weekly_runs"))
    last_batch_id = max(row["batch_id"] for row in table("fights_raw"))
    batch_ids = {
        day: last_batch_id + offset
        for offset, day in enumerate(
            sorted({bout["run_date"] for bout in added_bouts}), 1
        )
    }
    batches = sorted(
        (batch_ids[bout["run_date"]], bout["fights"]) for bout in added_bouts
    )
    assert (
        values(archive.added_bouts(), "batch_id", "fights"),
        Backfill(archive).log.lines(),
    ) == (batches, log_lines)


def test_retry_failed_fights(result, site, table):
    stored_urls = {row["fights"] for row in table("fights_raw")}
    expected = [
        bout
        for bout in site.bouts({"cards": card} for card in site.seen)
        if bout["fights"] not in stored_urls
    ]
    assert_same_rows(result("retry_failed_fights"), expected)


def test_stream_ingest(result, site, table):
    all_listed_cards = {
        card for page in table("index_pages") for card in naive.card_links(page["html"])
    }
    bouts = site.bouts({"cards": card} for card in all_listed_cards - site.seen)
    assert_same_rows(
        result("stream_ingest"), [omit_columns(bout, "fight_pos") for bout in bouts]
    )


def test_weekly_refresh(spark, result, site, table):
    def get_sort_key(bout):
        return (
            bout["index_url"],
            bout["card_pos"],
            bout["fight_pos"],
            bout["date_text"] is not None,
            bout["date_text"],
        )

    stored_bouts = sorted(table("fights_raw"), key=lambda row: row["row_id"])
    added_bouts = sorted(
        site.bouts(site.unseen_listings()), key=get_sort_key, reverse=True
    )
    history_df = make_input_df(
        spark,
        "fights_raw",
        (
            row | {"row_id": row_id}
            for row_id, row in enumerate(stored_bouts + added_bouts)
        ),
    )
    assert_same_rows(
        result("weekly_refresh"),
        cleaning.fighter_rows(cleaning.clean_fights(history_df)),
    )


def test_pages_to_model_table(spark, input_dir, result):
    fighter_fights_df = make_input_df(spark, "fighter_fights", result("weekly_refresh"))
    expected_df = model_tables.model_table(
        fighter_fights_df, read_table(spark, input_dir, "odds_raw")
    )
    assert_same_rows(result("pages_to_model_table"), expected_df)


def test_full_refresh(spark, result, table):
    fighter_fights = result("weekly_refresh")
    odds = naive.refreshed_odds(
        fighter_fights, *map(table, ("odds_raw", "search_pages", "profile_pages"))
    )
    expected_df = model_tables.model_table(
        make_input_df(spark, "fighter_fights", fighter_fights),
        make_input_df(spark, "odds_raw", odds),
    )
    assert_same_rows(result("full_refresh"), expected_df)
