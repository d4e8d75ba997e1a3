"""Helpers for building small test inputs and comparing results."""

import os
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from boutframe.schemas import TABLE_SCHEMAS, Columns

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _to_arrow_table(columns: Columns, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records),
        pa.schema({col: _ARROW_TYPES[dtype] for col, dtype in columns.items()}),
    )


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(TABLE_SCHEMAS[table_name], records))


def add_input_file(input_dir: Path, table_name: str, records: Iterable[dict]) -> None:
    """Append the records to an input table as a new Parquet file."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(TABLE_SCHEMAS[table_name], records),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def to_records(rows: DataFrame | Iterable[dict]) -> list[dict]:
    return rows.toArrow().to_pylist() if isinstance(rows, DataFrame) else list(rows)


def values(rows: DataFrame | Iterable[dict], *columns: str) -> list[tuple]:
    """Return the selected columns as sorted tuples, nulls first."""
    tuples = [tuple(row[name] for name in columns) for row in to_records(rows)]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def omit_columns(row: dict, *columns: str) -> dict:
    return {name: value for name, value in row.items() if name not in columns}


def assert_same_rows(
    actual: DataFrame | Iterable[dict],
    expected: DataFrame | Iterable[dict],
    rel: float = 1e-9,
):
    """Assert that the rows match in any order, including duplicates, with relative tolerance ``rel`` for floats."""

    def sort_key(row: dict) -> tuple:
        fields = sorted(row.items())
        non_floats = [
            repr(value) for _, value in fields if not isinstance(value, float)
        ]
        return non_floats, [value for _, value in fields if isinstance(value, float)]

    actual = sorted(to_records(actual), key=sort_key)
    expected = sorted(to_records(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys()
        if actual_row != expected_row:
            approx_floats = {
                k: pytest.approx(v, rel=rel)
                for k, v in expected_row.items()
                if isinstance(v, float)
            }
            assert (
                actual_row == expected_row | approx_floats
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, for detecting writes."""
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily zero out the files, preserving size and mtime, so that any code reading them fails."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}
    assert originals

    def overwrite_files(is_blank: bool) -> None:
        for file, (content, stat) in originals.items():
            file.write_bytes(bytes(len(content)) if is_blank else content)
            os.utime(file, ns=(stat.st_atime_ns, stat.st_mtime_ns))

    overwrite_files(is_blank=True)
    try:
        yield
    finally:
        overwrite_files(is_blank=False)


@contextmanager
def spark_settings(spark: SparkSession, settings: dict):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
