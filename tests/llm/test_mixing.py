"""Tests for source mixing against iteratively redistributed targets and the guarantees of systematic sampling."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from boutframe.llm.mixing import emit_mix, plan_mix, repeating_weights
from boutframe.llm.prefix_sums import with_prefix_sums
from tests.helpers import assert_same_rows, to_records, spark_settings, values
from tests.llm.naive import naive_mixture_targets

RNG = random.Random(0)
COUNTS = {"": 3, "B": 40, "a": 400, "blank": 0, "é": 30, "￿": 2, "😀": 60, None: 25}
ROWS = [
    (source, "w " * RNG.randint(1, 60))
    for source, count in COUNTS.items()
    for _ in range(count)
]
ROWS += [
    ("blank", None),
    ("blank", ""),
    ("a", " \t\r\n"),
    ("a", "no\xa0break\vtwo"),
    ("😀", "w\n" * 30_000),
]
WEIGHTS = dict(zip(COUNTS, [5, 2, 1] * 3, strict=False))


@pytest.fixture
def corpus_of(table_of):
    """Return a corpus factory that adds a duplicate row, a null-ID row and columns that collide with internal names."""

    def build_corpus(rows):
        rows_with_ids = [
            (doc_id, *row)
            for doc_id, row in [
                *enumerate(rows),
                *zip([0, None], rows[:1] * 2, strict=False),
            ]
        ]
        df = table_of(
            rows_with_ids, doc_id=pa.int64(), source=pa.string(), text=pa.string()
        )
        return df.selectExpr(
            "*",
            *(
                f"7 AS {name}"
                for name in ("size", "weight", "origin", "copy", "copies")
            ),
        )

    return build_corpus


@pytest.fixture
def weights_of(table_of):
    return lambda weights: table_of(
        list(weights), source=pa.string(), weight=pa.float64()
    )


def group_by_source(plan):
    groups = defaultdict(list)
    for row in to_records(plan):
        groups[row["source"]].append(row)
    return groups


def test_sampling_error_per_source_is_bounded_by_longest_document(corpus_of):
    docs = corpus_of(ROWS)
    weights = repeating_weights(docs, (5, 2, 1))
    assert dict(weights.collect()) == WEIGHTS
    plan = plan_mix(docs, weights)
    plan_rows = to_records(plan)
    assert values(plan_rows, "doc_id", "size") == list(
        enumerate(len((text or "").encode().split()) for _, text in ROWS)
    )

    groups = group_by_source(plan_rows)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in groups.items()
    }
    targets = naive_mixture_targets(sizes, WEIGHTS, budget=1.5, max_copies=2)
    assert {targets[source] == 2 * size for source, size in sizes.items()} == {
        True,
        False,
    }
    for source, rows in groups.items():
        assert values(rows, "source_size", "target") == [
            (sizes[source], pytest.approx(targets[source]))
        ] * len(rows)
        assert abs(sum(row["taken"] for row in rows) - targets[source]) <= max(
            row["size"] for row in rows
        )
        rate = targets[source] / (sizes[source] or 1)
        for max_size in {row["size"] for row in rows}:
            copies = [row["copies"] for row in rows if 0 < row["size"] <= max_size]
            assert abs(sum(copies) - rate * len(copies)) < 1 and set(copies) <= {
                math.floor(rate),
                math.ceil(rate),
            }

    expected = [
        (row["doc_id"], copy, ROWS[row["doc_id"]][1])
        for row in plan_rows
        for copy in range(row["copies"])
    ]
    assert values(emit_mix(docs, plan), "doc_id", "copy", "text") == sorted(expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark, corpus_of, weights_of):
    docs = corpus_of(ROWS)
    weights = weights_of(WEIGHTS.items())
    baseline = to_records(plan_mix(docs, weights, budget=0.4))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": 7}):
        assert_same_rows(plan_mix(docs.repartition(5), weights, budget=0.4), baseline)
    assert values(
        plan_mix(docs, weights, budget=0.4, seed=1), "doc_id", "copies"
    ) != values(baseline, "doc_id", "copies")


def test_budget_above_all_caps_assigns_max_copies_to_weighted_sources(
    corpus_of, weights_of
):
    weights = weights_of(
        [
            ("a", 1),
            ("a", 1),
            ("B", 0),
            ("é", None),
            (None, 3),
            ("absent", 9),
            ("", float("nan")),
        ]
    )
    doc_counts = Counter(
        (row["source"], row["copies"])
        for row in to_records(plan_mix(corpus_of(ROWS), weights, 9, 3))
    )
    assert {key: count for key, count in doc_counts.items() if key[1]} == {
        ("a", 3): 401,
        (None, 3): 25,
    }


@pytest.mark.parametrize("rows", [[], [("a", None), (None, "")]])
def test_corpus_without_words_yields_empty_sample(corpus_of, rows):
    plan = plan_mix(corpus_of(rows), repeating_weights(corpus_of(rows), (1,)))
    assert values(plan, "doc_id", "target", "taken") == [
        (doc_id, 0, 0) for doc_id in range(len(rows))
    ]


def test_prefix_sums_carry_across_range_partitions_of_skewed_group(spark):
    df = spark.range(300).selectExpr("id", "if(id % 10 < 7, NULL, id % 10) AS kind")
    prefix_sums_df = with_prefix_sums(df, ["kind"], [F.desc("id")], before=F.col("id"))
    actual = to_records(prefix_sums_df.withColumn("task", F.spark_partition_id()))
    running_totals = Counter()
    for row in sorted(actual, key=lambda row: -row["id"]):
        assert row["before"] == running_totals[row["kind"]]
        running_totals[row["kind"]] += row["id"]
    assert (
        len(actual) == 300
        and max(Counter(row["task"] for row in actual).values()) < 130
    )
