"""Tests for the side output tables that jobs write in addition to their results."""

import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from boutframe.schemas import METRICS, ODDS_COLUMNS, PAGE_KINDS
from tests.helpers import assert_same_rows, values
from tests.naive import pages as naive


def test_fight_summary_rejects(written, table):
    pages = naive.get_latest_pages(table("fight_pages")).values()
    expected = [
        (page["url"], page["fetch_id"], reason)
        for page in pages
        if (reason := naive.fight_failure_reason(page))
    ]
    assert values(
        written("fight_summary", "fight_summary_rejects"), "url", "fetch_id", "reason"
    ) == sorted(expected)
    assert expected


def test_round_stats_rejects(written, result, table):
    urls_without_rounds = naive.get_latest_pages(table("fight_pages")).keys() - {
        row["fights"] for row in result("round_stats")
    }
    assert values(written("round_stats", "round_stats_rejects"), "url") == sorted(
        zip(urls_without_rounds)
    )


def test_stream_quarantines_all_invalid_fetches(written, table):
    invalid_fetch_ids = [
        page["fetch_id"]
        for page in table("fight_pages")
        if page["html"] is None or naive.fight_failure_reason(page)
    ]
    assert values(
        written("stream_fight_upserts", "latest_summaries_quarantine"), "fetch_id"
    ) == sorted(zip(invalid_fetch_ids))


def test_quarantined_and_loaded_records_have_no_gaps_or_overlap(written, result):
    quarantined = values(
        written("load_fights_csv", "delivered_fights_quarantine"),
        "file_name",
        "record_no",
    )
    record_keys = {
        *quarantined,
        *(
            (f"{row['file_id']}.csv", row["record_no"])
            for row in result("load_fights_csv")
        ),
    }
    assert quarantined and len(record_keys) == len(quarantined) + len(
        result("load_fights_csv")
    )
    assert all(
        record_no == 1 or (file_name, record_no - 1) in record_keys
        for file_name, record_no in record_keys
    )


def test_merged_odds_are_published_as_csv(result, output_dir):
    expected = [
        [row[name] or "NA" for name in ODDS_COLUMNS] for row in result("load_odds_csv")
    ]
    published = []
    for path in Path(output_dir("load_odds_csv")).glob("delivered_odds_csv/*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            published += list(csv.reader(file))[1:]
    assert sorted(published) == sorted(expected)


def test_violation_counts(written, result):
    expected = Counter(row["rule_name"] for row in result("history_violations"))
    assert values(
        written("history_violations", "violation_counts"), "rule_name", "bouts"
    ) == sorted(expected.items())


def test_style_cluster_centroids(written, result, table):
    metrics_by_fighter = {}
    for row in table("fighter_fights"):
        if None not in (counts := [row[name] for name in METRICS]):
            metrics_by_fighter.setdefault(row["fighter"], []).append(counts)
    means_by_cluster = {}
    for row in result("fighter_style_clusters"):
        means_by_cluster.setdefault(row["style_no"], []).append(
            np.mean(metrics_by_fighter[row["fighter"]], axis=0)
        )
    expected = [
        {"style_no": style, "fighters": len(means)}
        | dict(zip(METRICS, np.mean(means, axis=0).tolist(), strict=True))
        for style, means in means_by_cluster.items()
    ]
    assert_same_rows(written("fighter_style_clusters", "style_centres"), expected)


@pytest.mark.parametrize("kind", PAGE_KINDS)
def test_current_pages_are_partitioned_by_kind(result, output_dir, table, kind):
    result("compact_page_store")
    (partition_dir,) = Path(output_dir("compact_page_store")).glob(
        f"current_pages/*/kind={kind}"
    )
    stored = [
        row
        for row in pq.read_table(partition_dir).to_pylist()
        if row["html"] is not None
    ]
    assert values(stored, "url", "html") == values(
        naive.get_latest_pages(table(f"{kind}_pages")).values(), "url", "html"
    )
