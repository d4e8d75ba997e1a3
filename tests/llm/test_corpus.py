"""Tests for shared null and duplicate handling, and for size-based broadcast joins."""

import pyarrow as pa
import pytest

from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    deduplicate_by_id,
    store,
)
from boutframe.session import MAX_BROADCAST_BYTES
from tests.helpers import spark_settings, values


def test_deduplication_keeps_max_row_per_id_and_drops_null_ids(table_of):
    rows = [
        (1, "a", "z"),
        (1, "b", "x"),
        (1, "b", "y"),
        (None, "c", "x"),
        (2, None, None),
    ]
    docs = table_of(rows, doc_id=pa.int64(), text=pa.string(), greatest=pa.string())
    assert values(deduplicate_by_id(docs), "doc_id", "text", "greatest") == [
        (1, "b", "y"),
        (2, None, None),
    ]
    assert values(select_document_texts(docs), "doc_id", "text") == [(1, "b"), (2, "")]


@pytest.mark.parametrize(
    ("note", "row_bytes"),
    [
        ("id", 32),
        ("repeat('é', 500)", 1_040),
        ("sequence(1, 100)", 848),
        ("array(struct(id, 'ab'), NULL)", 130),
    ],
)
def test_broadcasts_only_when_uncompressed_size_is_within_limit(spark, note, row_bytes):
    docs = spark.range(9).toDF("doc_id")
    lookup = store(spark.range(4).selectExpr("id AS doc_id", f"{note} AS note"))
    for limit, expect_broadcast in ((4 * row_bytes, True), (4 * row_bytes - 1, False)):
        with spark_settings(spark, {MAX_BROADCAST_BYTES: limit}):
            plan = (
                join_with_auto_broadcast(docs, lookup)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
        assert ("Broadcast" in plan) == expect_broadcast
