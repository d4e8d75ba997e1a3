"""Tests for the line similarity join against a brute-force comparison of each line with all earlier lines."""

import random
from fractions import Fraction
from functools import reduce
from operator import xor

import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from boutframe.llm import line_dedup
from boutframe.llm.corpus import store
from tests.helpers import spark_settings, values
from tests.llm.made_up_text import apply_random_edits, generate_text


def naive_line_dedup(texts, threshold):
    seen_word_sets, rows = [], []
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), []
        for line_no, line in enumerate(lines):
            if words := set(line.lower().split()):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen_word_sets
                ):
                    removed.append(line_no)
                seen_word_sets.append(words)
        deduplicated_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        rows.append((doc_id, deduplicated_text, len(lines), len(removed), removed, 7))
    return rows


@pytest.fixture
def steps(monkeypatch):
    """Record the input and materialised DataFrames of each `store` call made by the operator."""
    calls = []

    def spy_store(df):
        calls.append((df, store(df)))
        return calls[-1][1]

    monkeypatch.setattr(line_dedup, "store", spy_store)
    return calls


@pytest.mark.parametrize(
    ("threshold", "with_sketches"), [("0.8", True), ("0.5", True), ("0.8", False)]
)
def test_line_deduplication_matches_brute_force_without_python_udfs(
    docs_of, steps, monkeypatch, threshold, with_sketches
):
    if (
        not with_sketches
    ):  # Without sketches, the prefix join alone must find every match
        pairs_by_sketch = line_dedup._pairs_by_sketch
        monkeypatch.setattr(
            line_dedup,
            "_pairs_by_sketch",
            lambda *args: pairs_by_sketch(*args).limit(0),
        )
    rng = random.Random(threshold)
    lines = [generate_text(rng.randint(1, 40), seed) for seed in range(60)]
    for seed in range(300):
        lines.append(apply_random_edits(rng.choice(lines), rng.randint(0, 5), seed))
    lines += [
        " ".join(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(100)
    ]
    rng.shuffle(lines)
    texts = ["m n o p\n\nM  n\to p q\r\n \nm n o z\n", None, "", "\n\n"]
    texts += [
        generate_text(20_000, 7),
        apply_random_edits(generate_text(20_000, 7), 9, 1),
    ]
    texts += [
        "\n".join(lines[start : start + 10]) for start in range(0, len(lines), 10)
    ]

    deduplicated_df = line_dedup.remove_repeated_lines(docs_of(texts), float(threshold))
    actual = values(
        deduplicated_df,
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "removed_lines",
        "line",
    )
    assert actual == naive_line_dedup(texts, Fraction(threshold))
    plans = " ".join(
        df._jdf.queryExecution().optimizedPlan().toString()
        for df, _ in [*steps, (deduplicated_df, None)]
    )
    assert not any(name in plans for name in ("Python", "Pandas", "Arrow"))


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(docs_of, steps):
    line = generate_text(80, 1)
    texts = [
        line,
        *(apply_random_edits(line, seed % 3, seed) for seed in range(1, 1_500)),
    ]
    assert line_dedup.find_repeated_lines(docs_of(texts)).count() == len(texts) - 1
    assert sum(
        stored_df.count()
        for _, stored_df in steps
        if "other_doc_id" in stored_df.columns
    ) < 10 * len(texts)


def test_empty_input_returns_no_rows(docs_of):
    assert line_dedup.remove_repeated_lines(docs_of([])).collect() == []


def test_word_rarity_lookup_is_not_inlined_in_plan_or_copied_per_row(
    docs_of, monkeypatch
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def spy_write_parquet(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    assert values(
        line_dedup.find_repeated_lines(docs_of(["a b c\nd e", "c b a"])),
        "doc_id",
        "line_no",
    ) == [(1, 0)]
    assert max(map(len, plans)) < 100_000
    assert not any("AS rarity#" in plan for plan in plans)


def test_bitmap_covers_all_words_and_uses_lambda_only_for_tail_of_long_lines(
    docs_of, steps
):
    lines = [[f"wörd{i}" for i in range(size)] for size in (1, 63, 64, 65, 300)]
    line_dedup.find_repeated_lines(
        docs_of(["\t" + " ".join(words * 2) + "\n \r" for words in lines])
    )
    ((input_df, signatures_df),) = (
        step for step in steps if "low_bits" in step[1].columns
    )

    actual = values(signatures_df, "doc_id", "low_bits", "high_bits")
    for words, (_, low, high) in zip(lines, actual, strict=True):
        expected = 0
        for word in words:
            expected ^= 1 << (xxhash.xxh64_intdigest(word.encode(), 42) >> 8 & 127)
        assert (high % 2**64, low % 2**64) == divmod(expected, 2**64)
    plan = input_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == plan.count("aggregate(slice(words#") == 2


def test_line_comparison_reuses_shuffle_for_both_join_sides(spark, docs_of, steps):
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        assert values(
            line_dedup.find_repeated_lines(docs_of(["a b c\nd e", "c b a"])),
            "doc_id",
            "line_no",
        ) == [(1, 0)]
        comparison_df = next(df for df, _ in steps if "is_copy" in df.columns)
        assert (
            "ReusedExchange"
            in comparison_df._jdf.queryExecution().executedPlan().toString()
        )


@pytest.mark.parametrize(("shared", "expected"), [(23, []), (24, [(1, 0)])])
def test_prefix_filter_counts_words_before_first_match_despite_bitmap_collisions(
    spark, shared, expected
):
    def make_signature(doc_id, words):
        bitmap = reduce(xor, (1 << word % 128 for word in words))
        return doc_id, 0, len(words), bitmap, 0, False, words[: len(words) // 5 + 1]

    shared_words = list(range(266, 266 + shared))
    rows = [
        make_signature(0, [1, 2, *shared_words, 387]),
        make_signature(1, [129, 130, *shared_words, 388]),
    ]
    schema = "doc_id long, line_no int, size int, low_bits long, high_bits long, settled boolean, prefix array<long>"
    pairs = line_dedup._find_candidates_by_prefix(
        spark.createDataFrame(rows, schema), Fraction(4, 5), F.lit(True)
    )
    assert values(pairs, "doc_id", "other_doc_id") == expected
