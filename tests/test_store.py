"""Tests for atomic table writes and for scratch table location and cleanup."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from boutframe.scratch import materialize, release, releases_steps, get_scratch_root
from boutframe.sources import store
from boutframe.sources.store import (
    AppendTable,
    MergeTable,
    SnapshotTable,
    last_write_wins,
)
from tests.helpers import values


def failing_rows(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "if(id = 3, raise_error('stopped'), id) AS id"
    )


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    base_dir = str(tmp_path / "odd [name] {x}")
    SnapshotTable(spark, base_dir, "numbers").replace(spark.range(2), "first")
    with pytest.raises(PySparkException):
        SnapshotTable(spark, base_dir, "numbers").replace(failing_rows(spark), "second")

    table = SnapshotTable(spark, base_dir, "numbers")
    assert (table.last_label(), table.read().count()) == ("first", 2)
    table.replace(table.read().union(spark.range(5, 6)))
    assert values(table.read(), "id") == [(0,), (1,), (5,)]


def test_append_without_success_marker_is_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "numbers")
    table.append(spark.range(2))
    version = table.version()
    table.append(spark.range(10, 12))
    Path(table.newest_folder(), "_SUCCESS").unlink()
    assert (table.version(), table.read().count(), table.read(skip=1).count()) == (
        version,
        2,
        0,
    )

    table.append(spark.range(20, 21))
    assert values(table.read(), "id") == [(0,), (1,), (20,)]


def test_auto_compaction_limits_directory_count_and_preserves_rows_and_labels(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "numbers")
    table.append(spark.range(-100_000, 0, 1, 1), "start")
    initial_dir = table.newest_folder()
    for batch in range(50):
        table.append(spark.range(batch * 200, (batch + 1) * 200, 1, 1), f"batch{batch}")
        assert len(table.folders()) <= store.WRITES_PER_TIER + 4

    table = AppendTable(spark, str(tmp_path), "numbers")
    assert table.folders()[0] == initial_dir and len(table.read().inputFiles()) == len(
        table.folders()
    )
    assert table.labels() == ["start", *(f"batch{batch}" for batch in range(50))]
    assert values(table.read(skip=4), "id") == list(zip(range(600, 10_000)))
    assert (table.read().count(), table.read(skip=51).count()) == (110_000, 0)


def test_compaction_preserves_version_and_allows_deleting_superseded_directories(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), "numbers")
    for label in "abc":
        table.append(spark.range(2), label)
    version = table.version()
    append_dirs = table.folders()
    for _ in range(2):
        table.compact()
        assert table.superseded() == append_dirs
    for append_dir in append_dirs:
        shutil.rmtree(append_dir.removeprefix("file:"))
    assert (table.version(), table.labels(), len(table.read().inputFiles())) == (
        version,
        list("abc"),
        1,
    )
    table.append(spark.range(7, 8))
    assert values(table.read(skip=2), "id") == [(0,), (1,), (7,)]


@pytest.mark.parametrize(
    "damaged",
    ["SELECT * FROM {rows} WHERE id > 0", "SELECT id + 1 AS id, _write FROM {rows}"],
)
def test_compaction_that_drops_or_alters_rows_is_not_committed(
    spark, tmp_path, monkeypatch, damaged
):
    table = AppendTable(spark, str(tmp_path), "numbers")
    table.append(spark.range(3))
    monkeypatch.setattr(
        AppendTable, "_writer", lambda _, df: spark.sql(damaged, rows=df).write
    )
    with pytest.raises(OSError, match="does not hold the rows"):
        table.compact()
    assert (values(table.read(), "id"), table.superseded()) == ([(0,), (1,), (2,)], [])


def test_upserts_survive_compaction(spark, tmp_path):
    table = MergeTable(
        spark, str(tmp_path), "latest", last_write_wins("id"), max_writes=3
    )
    expected = {}
    for batch in range(6):
        table.upsert(
            spark.range(batch, batch + 2, 1, 1).selectExpr("id", f"{-batch} AS value")
        )
        expected |= {batch: -batch, batch + 1: -batch}
    assert dict(table.read().collect()) == expected
    assert len(table.read().inputFiles()) <= 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path), "absent").read()


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(1)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_scratch_root(cluster_session)


def test_release_deletes_scratch_tables_but_ignores_other_dataframes(spark, tmp_path):
    source_df = SnapshotTable(spark, str(tmp_path), "given").replace(spark.range(3))
    scratch_df = materialize(source_df)
    scratch_files = [Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()]
    release(source_df, scratch_df.select("id"))
    assert source_df.count() == scratch_df.count() == 3
    release(scratch_df)
    assert scratch_files and not any(path.exists() for path in scratch_files)


def test_decorated_function_releases_only_its_own_unreferenced_scratch_tables(spark):
    scratch_dfs = [materialize(spark.range(3))]

    @releases_steps
    def materialize_twice(df):
        scratch_dfs.append(first_df := materialize(df))
        scratch_dfs.append(second_df := materialize(first_df))
        return "nested", (second_df.filter("id > 0"),)

    _, (result_df,) = releases_steps(
        lambda: materialize_twice(materialize_twice(scratch_dfs[0])[1][0])
    )()
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file:")).exists() for df in scratch_dfs
    ]
    assert (files_exist, result_df.count()) == ([True, False, False, False, True], 2)
