"""Test that keyed table lookups return all matching rows and prune unrelated partitions and row groups."""

import pyarrow.parquet as pq
import pytest

from boutframe.plans.page_store import get_current_pages
from boutframe.schemas import ODDS_COLUMNS
from boutframe.sources import keyed, store
from boutframe.sources.keyed_pages import KeyedPages
from tests.helpers import (
    add_input_file,
    get_file_mtimes,
    make_input_df,
    unreadable,
    values,
)
from tests.made_up_site import fetch


def find_files_without_values(table_dir, column, lookup_values):
    files = table_dir.glob("*/*/*/*.parquet")
    return [
        file
        for file in files
        if set(pq.ParquetFile(file).read([column])[column].to_pylist()).isdisjoint(
            lookup_values
        )
    ]


def test_url_lookup_prunes_unrelated_partitions(spark, tmp_path, monkeypatch):
    add_input_file(
        tmp_path, "fight_pages", [fetch(f"fight/{i}", f"page {i}") for i in range(1000)]
    )
    pages = KeyedPages(spark, str(tmp_path), "fight", bucket_rows=16)
    pages.catch_up(str(tmp_path))
    urls = [f"fight/{i}" for i in range(100, 112)] + ["never fetched"]
    lookup_df = make_input_df(
        spark, "fight_pages", ({"url": url} for url in urls)
    ).select("url")

    unrelated_files = find_files_without_values(
        tmp_path / "fight_pages_by_url", "url", urls
    )
    missing_url_bucket = (
        lookup_df.filter("url = 'never fetched'")
        .selectExpr("shiftrightunsigned(xxhash64(url), 58)")
        .first()[0]
    )
    unrelated_files = [
        file
        for file in unrelated_files
        if file.parent.name != f"bucket={missing_url_bucket}"
    ]
    assert len(unrelated_files) >= 64 - len(urls)
    with unreadable(unrelated_files):
        for max_pushed_keys in (100, 5):
            monkeypatch.setattr(keyed, "MAX_PUSHED_KEYS", max_pushed_keys)
            actual = values(
                get_current_pages(pages.pages.candidates, lookup_df), "html"
            )
            assert actual == [(f"page {i}",) for i in range(100, 112)]
        assert get_current_pages(pages.pages.candidates, lookup_df.limit(0)).isEmpty()


@pytest.fixture
def history(spark, tmp_path):
    table = keyed.KeyedTable(
        spark, str(tmp_path), "odds", ODDS_COLUMNS, list(ODDS_COLUMNS), bucket_rows=500
    )
    table.append_new(
        make_input_df(spark, "odds_raw", ({"card": str(i)} for i in range(4000)))
    )
    return table


def test_append_detects_existing_rows_without_reading_other_partitions(
    spark, tmp_path, history
):
    mtimes_before = get_file_mtimes(tmp_path)
    unrelated_files = find_files_without_values(tmp_path / "odds", "card", ["7", "8"])
    assert len(unrelated_files) >= 6
    with unreadable(unrelated_files):
        history.append_new(
            make_input_df(
                spark, "odds_raw", [{"card": "7"}, {"card": "8"}, {"card": "8"}]
            )
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_bloom_filters_skip_all_row_groups_for_new_keys(spark, history):
    candidates_df = history.candidates(
        make_input_df(spark, "odds_raw", ({"card": f"new {i}"} for i in range(200)))
    )
    assert candidates_df.collect() == []
    scan_metrics = (
        candidates_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
    )
    assert (
        scan_metrics.apply("numFiles").value(),
        scan_metrics.apply("numOutputRows").value(),
    ) == (8, 0)


def test_small_batches_are_deduplicated_and_compacted_within_their_tier(
    spark, tmp_path, history, monkeypatch
):
    monkeypatch.setattr(store, "WRITES_PER_TIER", 3)
    (large_batch_dir,) = history.folders()
    hash_collision_rows = [
        {"card": "0"},
        {"fighter_a": "0"},
        {"fighter_b": "0"},
        {"fighter_b_odds": "0"},
        {},
    ]
    for size in range(2, 6):
        history.append_new(
            make_input_df(spark, "odds_raw", hash_collision_rows[:size] * 2)
        )
    assert history.folders()[0] == large_batch_dir and len(history.folders()) == 3
    assert history.read().count() == history.read().distinct().count() == 4004
