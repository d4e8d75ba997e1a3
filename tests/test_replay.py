"""Test weekly backfills of a synthetic site against hand-computed results, with and without interruptions."""

from datetime import date
from itertools import count

import pytest

from boutframe.archive import Archive
from boutframe.backfill import Backfill
from boutframe.jobs.ingest import replay_weekly_runs
from boutframe.sources.store import TextLog
from tests.helpers import add_input_file, get_file_mtimes, values
from tests.made_up_site import card_page, fetch, fight_page, index_page

WEEK, LAST_HOUR = 168, 119.99  # Fetch times are offsets in hours from a Wednesday
ATTEMPTS = {
    date(2025, 1, 5): 4,
    date(2025, 1, 12): 1,
    date(2025, 1, 26): 2,
    date(2025, 2, 2): 0,
}
LINES = [
    f"{run_date} 23:59:59: {attempts} fights scraped"
    for run_date, attempts in ATTEMPTS.items()
]
ADDED = [
    (date(2025, 1, 5), 1, "early"),
    (date(2025, 1, 26), 1, "withdrawn"),
    (date(2025, 1, 26), 2, "slow"),
]
BATCHES = [
    (8, "early", "fight-details/1"),
    (9, "slow", "fight-details/3"),
    (9, "withdrawn", "fight-details/1"),
]


@pytest.fixture
def folders(tmp_path):
    """Write the input tables and return the input and output directories.

    One card is ingested before its second fight page is fetched, one has a late-arriving fight page,
    and one is temporarily missing from the index.
    """
    input_dir = tmp_path / "in"
    add_input_file(
        input_dir, "fights_raw", [{"row_id": 50, "batch_id": 7, "cards": "old"}]
    )
    cards_by_week = {
        0: ("early", "slow", "slow", "old", "withdrawn"),
        1: ("early", "slow"),
        3: ("withdrawn", "slow"),
    }
    index_fetches = [
        fetch("index", index_page(*cards), week * WEEK)
        for week, cards in cards_by_week.items()
    ]
    add_input_file(
        input_dir, "index_pages", [*index_fetches, fetch("index", None, 4 * WEEK)]
    )
    cards = {
        "old": ("1", 0),
        "early": ("12", LAST_HOUR),
        "slow": ("3", 0),
        "withdrawn": ("1", WEEK),
    }
    add_input_file(
        input_dir,
        "card_pages",
        [
            fetch(url, card_page("TBA", *fights), hour)
            for url, (fights, hour) in cards.items()
        ],
    )
    fights = [
        ("1", fight_page(), 0),
        ("2", fight_page(), LAST_HOUR + 0.01),
        ("3", fight_page(), WEEK),
    ]
    fights += [("3", "<h1>Error</h1>", WEEK + 1), ("3", fight_page(), 3 * WEEK)]
    add_input_file(
        input_dir,
        "fight_pages",
        [
            fetch(f"fight-details/{fight_id}", *fetch_args)
            for fight_id, *fetch_args in fights
        ],
    )
    return str(input_dir), str(tmp_path / "out")


def read_added_bouts_and_log(spark, folders):
    archive = Archive(spark, folders[1])
    return (
        values(archive.added_bouts(), "batch_id", "cards", "fights"),
        Backfill(archive).log.lines(),
    )


def test_replay_uses_point_in_time_pages_and_is_idempotent(spark, folders, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path / "in")
    for _ in range(2):
        assert (
            values(replay_weekly_runs(spark, *folders), "run_date", "card_pos", "cards")
            == ADDED
        )
    assert (
        read_added_bouts_and_log(spark, folders) == (BATCHES, LINES)
        and get_file_mtimes(tmp_path / "in") == mtimes_before
    )


def test_replay_interrupted_before_logging_resumes_without_loss_or_duplicates(
    spark, folders, monkeypatch
):
    original_append = TextLog.append
    call_counter = count()

    def interrupt_before_logging_batch(log, line, label):
        if next(call_counter) in (0, 3):
            raise InterruptedError(line)
        original_append(log, line, label)

    monkeypatch.setattr(TextLog, "append", interrupt_before_logging_batch)
    for line in LINES[::2]:
        with pytest.raises(InterruptedError, match=line):
            replay_weekly_runs(spark, *folders)
    assert (
        values(replay_weekly_runs(spark, *folders), "run_date", "card_pos", "cards")
        == ADDED
    )
    assert read_added_bouts_and_log(spark, folders) == (BATCHES, LINES)


def test_replay_is_noop_without_fetches(spark, tmp_path):
    for table_name in ("index_pages", "card_pages", "fight_pages", "fights_raw"):
        add_input_file(tmp_path, table_name, [])
    assert replay_weekly_runs(spark, str(tmp_path), str(tmp_path)).collect() == []
    assert read_added_bouts_and_log(spark, [str(tmp_path)] * 2) == ([], [])
