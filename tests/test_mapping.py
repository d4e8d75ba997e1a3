"""Test mapping user-defined functions over columns. Errors raised by these functions are intentional."""

import sys

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from boutframe.operators.mapping import flat_map_rows, safe_map_rows, safe_apply
from boutframe.plans.schedules import rounds_fought
from tests.helpers import values


@pytest.fixture
def texts(spark):
    return spark.sql(
        "FROM VALUES (1, 'a b'), (2, ''), (3, NULL), (4, 'c'), (4, 'c') AS texts(id, text) SELECT *"
    )


def test_flat_map_preserves_input_columns_and_respects_keep_empty(texts):
    def tokenize(text, start):
        return text and [
            {"word": word, "place": position}
            for position, word in enumerate(text.split(), start)
        ]

    args = (texts, tokenize, ["text", F.col("id") * 10], "word string, place int")
    expected = [
        (1, "a b", "a", 10),
        (1, "a b", "b", 11),
        (4, "c", "c", 40),
        (4, "c", "c", 40),
    ]
    assert values(flat_map_rows(*args), "id", "text", "word", "place") == expected
    expected[2:2] = [(2, "", None, None), (3, None, None, None)]
    assert (
        values(flat_map_rows(*args, keep_empty=True), "id", "text", "word", "place")
        == expected
    )
    assert flat_map_rows(texts.limit(0), *args[1:]).collect() == []


def test_flat_map_propagates_exceptions(texts):
    with pytest.raises(PythonException, match="TypeError"):
        flat_map_rows(
            texts, lambda text: [(len(text),)], ["text"], "size int"
        ).collect()


def test_safe_map_isolates_failures_per_row(spark):
    def inject_faults(row_id):
        yield (row_id,)
        faults = {
            1: lambda: [][0],
            2: sys.exit,
            3: lambda: 2**40,
            4: lambda: "text",
            5: lambda: sys.exit("\ud800"),
        }
        yield (faults.get(row_id, lambda: -row_id)(),)

    mapped_df = safe_map_rows(
        spark.range(1, 50, 1, 1), inject_faults, ["id"], "value int"
    )
    actual = values(
        mapped_df.withColumn("error", F.substring_index("error", ":", 1)),
        "id",
        "value",
        "error",
    )
    assert actual[:2] == [(1, None, "IndexError"), (2, None, "SystemExit")]
    assert all(value is None and error for _, value, error in actual[2:5])
    assert actual[5:] == [
        (row_id, value, None) for row_id in range(6, 50) for value in (-row_id, row_id)
    ]


def test_safe_map_does_not_treat_empty_output_as_error(texts):
    mapped_df = safe_map_rows(
        texts, lambda text: zip(text.split()), ["text"], "word string"
    )
    actual = values(
        mapped_df.withColumn("failed", F.isnotnull("error")), "id", "word", "failed"
    )
    assert actual == [
        (1, "a", False),
        (1, "b", False),
        (3, None, True),
        (4, "c", False),
        (4, "c", False),
    ]


def test_safe_apply_calls_function_once_per_row(spark):
    call_count = spark.sparkContext.accumulator(0)
    outcomes_df = spark.range(4).select(
        safe_apply(lambda x: call_count.add(1) or 6 // x, ["id"], "int").alias(
            "outcome"
        )
    )
    assert values(
        outcomes_df.filter("outcome.error IS NULL").select("outcome.result"), "result"
    ) == [(2,), (3,), (6,)]
    assert call_count.value == 4


def test_safe_map_rejects_column_name_collisions(texts):
    with pytest.raises(ValueError, match="error, text"):
        safe_map_rows(texts, list, ["text"], "TEXT string, error string")


@pytest.mark.parametrize(
    ("bout", "rounds"),
    [
        (("1 Rnd + OT (12-3)", 2, "04:35:00"), [(1, 720), (2, 275)]),
        (("Unlimited Rnd (10)", 1, "0:07"), [(1, 7)]),
        (("No Time Limit", None, None), []),
        (("3 Rnd (5-5-5)\n", 1, "1:00"), []),
        (("1 Rnd (100)", 1, "1:00"), []),
    ],
)
def test_rounds_fought(bout, rounds):
    assert rounds_fought(*bout) == rounds


def test_failed_bouts_are_written_to_rejects_table(result, written):
    failed_rows = values(
        (row for row in result("safe_map_rows") if row["failed"]), "row_id", "error"
    )
    assert (
        failed_rows
        and values(written("safe_map_rows", "round_lengths_rejects"), "row_id", "error")
        == failed_rows
    )
