"""Tests for streaming jobs with incremental, out-of-order input and micro-batch replay after a restart."""

from datetime import date

import pytest

from boutframe.archive import Archive
from boutframe.streaming import form, odds, pages
from tests.helpers import add_input_file, values
from tests.made_up_site import card_page, fetch, fight_page, index_page


@pytest.fixture
def deliver(spark, tmp_path):
    """Add input files and run a job, deleting its last checkpoint commit so that it replays an already written batch."""

    def run_job(job, **tables):
        for name, rows in tables.items():
            add_input_file(tmp_path / "in", name, rows)
        for commit in sorted(tmp_path.glob("out/checkpoints/*/commits/[0-9]*"))[-1:]:
            commit.unlink()
            commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)
        return job(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    return run_job


def test_ingest(spark, tmp_path, deliver):
    deliver(
        pages.stream_ingest,
        fights_raw=[],
        index_pages=[fetch("index", index_page("withdrawn", "a"))],
        card_pages=[
            fetch(card, card_page("May 4, 2019", card))
            for card in ("withdrawn", "a", "b")
        ],
        fight_pages=[
            fetch(f"fight-details/{card}", fight_page())
            for card in ("withdrawn", "a", "b")
        ],
    )
    ingested_df = deliver(
        pages.stream_ingest, index_pages=[fetch("index", index_page("b", "a"))]
    )
    assert values(ingested_df, "cards") == [("a",), ("b",), ("withdrawn",)]

    pages.stream_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    run_log_df = Archive(spark, str(tmp_path / "out")).run_log.read()
    assert values(run_log_df, "run_no", "fights_stored") == [(1, 2), (2, 1), (3, 0)]


def test_fight_upserts(deliver):
    deliver(
        pages.stream_fight_upserts,
        fight_pages=[fetch(url, fight_page("W"), hour=5) for url in "abc"],
    )
    second_batch = [
        fetch("a", fight_page("L"), hour=1),
        fetch("b", "<h1>Error</h1>", hour=9),
        fetch("c", fight_page("D"), hour=5),
    ]
    assert values(
        deliver(pages.stream_fight_upserts, fight_pages=second_batch),
        "fights",
        "fighter_1_res",
    ) == [
        ("a", "W"),
        ("b", "W"),
        ("c", "D"),
    ]


def test_link_arrivals(tmp_path, deliver):
    def make_fight_fetch(fight_id, hour, html="any content"):
        return fetch(f"fight-details/{fight_id}", html, hour)

    deliver(
        pages.stream_link_arrivals,
        card_pages=[fetch("card", card_page("", *"abcd"), 50)],
        fight_pages=[make_fight_fetch("a", 0)],
    )
    links_df = deliver(
        pages.stream_link_arrivals,
        card_pages=[fetch("card", card_page("", *"abcd"), 10)],
        fight_pages=[
            make_fight_fetch("b", 11),
            make_fight_fetch("c", 11.1),
            make_fight_fetch("d", 0, html=None),
        ],
    )
    assert [state for _, state in values(links_df, "fights", "link_state")] == [
        "ready",
        "ready",
        "delayed",
        "waiting",
    ]
    assert not list(tmp_path.glob("out/checkpoints/*/state"))


def test_fetch_health(deliver):
    deliver(
        pages.stream_fetch_health,
        fight_pages=[fetch("a", fight_page(), 0), fetch("a", None, 9000)],
    )
    hourly_df = deliver(
        pages.stream_fetch_health, fight_pages=[fetch("a", "<h1>Error</h1>", 0.99)]
    )
    assert values(
        hourly_df, "fetches", "failed", "usable", "unusable", "usable_share"
    ) == [
        (1, 1, 0, 0, 0.0),
        (2, 0, 1, 1, 0.5),
    ]


def test_odds_merge(deliver):
    deliver(odds.stream_odds_merge, odds_raw=[{"card": "a"}, {"card": "a"}, {}])
    merged_df = deliver(
        odds.stream_odds_merge, odds_raw=[{"card": "a"}, {"card": ""}, {}]
    )
    assert values(merged_df, "card") == [(None,), ("",), ("a",)]


def test_odds_match(deliver):
    def make_odds_row(day, fighter_a, fighter_b, moneyline):
        return {
            "card": f"Gala May {day} 2019",
            "fighter_a": fighter_a,
            "fighter_b": fighter_b,
            "fighter_a_odds": moneyline,
            "fighter_b_odds": "-200",
        }

    bouts = [
        {
            "fight_pk": day,
            "side": side,
            "fighter": name,
            "fight_date": date(2019, 5, day),
        }
        for day in (1, 2, 3)
        for side, name in ((1, "Ann Lee"), (2, "Bea Cruz"))
    ]
    first_batch = [
        make_odds_row("1st", "Anne Lee", "Bea Cruz", "+110"),
        make_odds_row("2nd", "Ann Lee", "Bea Cruz", "+120"),
    ]
    second_batch = [
        make_odds_row("1st", "Bea Cruz", "Ann Lee", "+130"),
        make_odds_row("2nd", "Ann Le", "Bea Cruz", "+100"),
        make_odds_row("3rd", "Ann Lee", "Bea Cruz", "0"),
    ]
    deliver(odds.stream_odds_match, fighter_fights=bouts, odds_raw=first_batch)
    best_matches = values(
        deliver(odds.stream_odds_match, odds_raw=second_batch),
        "fight_pk",
        "fighter_a_ml",
        "mirrored",
    )
    assert best_matches == [(1, -200, True), (2, 120, False)]


def test_current_form(deliver):
    def make_bout(day, knockdowns):
        return {
            "fight_pk": day,
            "side": 1,
            "fighter": "Ann",
            "fight_date": date(2020, 1, day),
            "kd": knockdowns,
        }

    deliver(
        form.stream_current_form,
        fighter_fights=[make_bout(9, 1), make_bout(8, 2), make_bout(2, 100)],
    )
    current_form_df = deliver(
        form.stream_current_form,
        fighter_fights=[
            make_bout(5, 6),
            make_bout(1, 100),
            make_bout(3, 9) | {"fight_date": None},
        ],
    )
    assert values(current_form_df, "bouts", "last_date", "kd", "td_landed") == [
        (5, date(2020, 1, 9), 3.0, 0.0)
    ]


def test_stream_starts_with_empty_source_directory(tmp_path, deliver):
    (tmp_path / "in" / "odds_raw.parquet").mkdir(parents=True)
    assert deliver(odds.stream_odds_merge).isEmpty()
    assert deliver(odds.stream_odds_merge, odds_raw=[{"card": "a"}]).count() == 1
