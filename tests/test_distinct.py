"""Tests that hash-based deduplication returns exactly the distinct rows."""

import pytest

from boutframe.operators.distinct import distinct_rows
from boutframe.session import MAX_BROADCAST_KEYS
from tests.helpers import assert_same_rows, spark_settings


@pytest.mark.parametrize("bitmap_words", [0, 1000])
def test_removes_duplicates_and_keeps_hash_collisions(spark, bitmap_words):
    # Spark's hash functions skip nulls, so the first two rows collide.
    edge_cases = [
        ("x", None),
        (None, "x"),
        (None, None),
        (None, None),
        *[("hot", "hot")] * 50,
    ]
    df = spark.createDataFrame(
        edge_cases + [(str(i % 180), "") for i in range(200)], "a string, b string"
    )
    with spark_settings(spark, {MAX_BROADCAST_KEYS: bitmap_words}):
        assert_same_rows(distinct_rows(df.coalesce(2)), df.distinct())


def test_empty_input_returns_no_rows(spark):
    assert distinct_rows(spark.range(0)).collect() == []
