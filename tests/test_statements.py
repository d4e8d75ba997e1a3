"""Tests that each job with a SQL statement matches DuckDB's result for that statement."""

from pathlib import Path

import duckdb
import pytest

from boutframe.catalog import JOBS
from boutframe.schemas import TABLE_SCHEMAS
from boutframe.statements import load_statements
from tests.helpers import add_input_file, assert_same_rows
from tests.odd_rows import generate_edge_case_rows

STATEMENTS = load_statements()


def run_statement(input_dir: str, name: str) -> list[dict]:
    conn = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(input_dir, f"{table}.parquet")
        conn.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    relation = conn.sql(STATEMENTS[name])
    columns = relation.columns
    return [dict(zip(columns, row, strict=True)) for row in relation.fetchall()]


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_sample_tables(input_dir, result, name):
    expected = run_statement(input_dir, name)
    assert list(result(name)[0]) == list(expected[0])
    assert_same_rows(result(name), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_cases_with_large_groups_split(
    spark, odd_dir, split_everything, name
):
    assert_same_rows(JOBS[name](spark, odd_dir), run_statement(odd_dir, name))


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    edge_case_dir = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS:
        add_input_file(edge_case_dir, name, generate_edge_case_rows(name))
    return str(edge_case_dir)


@pytest.mark.parametrize(
    "name", ["compact_history", "key_page_stores", "safe_map_rows"]
)
def test_maintenance_jobs_handle_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        add_input_file(tmp_path, table, [])
    assert JOBS[name](spark, str(tmp_path)).collect() == []
