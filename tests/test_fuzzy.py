"""Tests that the fuzzy join returns exactly the same pairs as a brute-force comparison."""

import random

import pytest

from boutframe.operators import fuzzy
from boutframe.operators.fuzzy import (
    build_candidate_blocks,
    fuzzy_join,
    find_fuzzy_pairs,
    find_nearest_rows,
)
from boutframe.session import MAX_BLOCK_PAIRS
from tests.helpers import spark_settings, values
from tests.naive import matching

LETTERS = "abé \N{BOXING GLOVE}"


def add_typos(rng, text, max_edits=3):
    for _ in range(rng.randint(0, max_edits)):
        pos = rng.randint(0, len(text))
        letter = rng.choice(LETTERS)
        inserted = letter + text[pos:]
        deleted = text[pos + 1 :]
        replaced = letter + text[pos + 1 :]
        text = text[:pos] + rng.choice(
            [inserted, deleted, replaced, text[pos : pos + 2][::-1] + text[pos + 2 :]]
        )
    return text


def keys(spark, column, texts):
    return spark.createDataFrame(
        [(text,) for text in texts], f"{column} string"
    ).coalesce(2)


def assert_finds_all_matches(spark, left_keys, right_keys, metric="osa", limit=2):
    actual_df = find_fuzzy_pairs(
        keys(spark, "a", left_keys),
        keys(spark, "b", right_keys),
        "a",
        "b",
        metric=metric,
        max_dist=limit,
    )
    expected = matching.find_fuzzy_matches(
        left_keys, right_keys, swaps=metric == "osa", limit=limit
    )
    assert values(actual_df, "a", "b", "distance") == sorted(
        (a, *match) for a in expected for match in expected[a].items()
    )


@pytest.mark.parametrize("metric", ["osa", "levenshtein"])
def test_finds_all_matches_across_key_lengths(spark, metric):
    rng = random.Random(1)
    left_keys = [
        "".join(rng.choices(LETTERS, k=length))
        for length in range(40)
        for _ in range(8)
    ]
    assert_finds_all_matches(
        spark,
        [*left_keys, None],
        [add_typos(rng, key) for key in left_keys * 8] + [None],
        metric,
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 4])
def test_finds_all_matches_across_distance_limits(spark, limit):
    rng = random.Random(limit)
    left_keys = [
        "".join(rng.choices(LETTERS, k=length))
        for length in range(45)
        for _ in range(3)
    ]
    assert_finds_all_matches(
        spark,
        left_keys,
        [add_typos(rng, key, limit + 2) for key in left_keys * 8],
        limit=limit,
    )


def test_skewed_blocks_preserve_all_matches_within_three_edits(spark):
    rng = random.Random(5)
    left_keys = [
        "Unknown Fighter " + "".join(rng.choices("abcdefghijklm", k=rng.randint(4, 20)))
        for _ in range(80)
    ]
    with spark_settings(spark, {MAX_BLOCK_PAIRS: 10_000}):
        assert_finds_all_matches(
            spark, left_keys, [add_typos(rng, key, 4) for key in left_keys * 5], limit=3
        )


def test_skewed_blocks_preserve_all_matches(spark, split_everything):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(100)]
    left_keys = [
        pattern.format(name)
        for name in names
        for pattern in ("Unknown Fighter {}", "{} Unknown Fighter")
    ]
    right_keys = [add_typos(rng, key) for key in left_keys * 5]
    assert_finds_all_matches(
        spark, left_keys + right_keys[::10], right_keys + left_keys
    )


def test_common_prefix_does_not_create_oversized_blocks(spark):
    rng = random.Random(3)
    matchups_df = keys(
        spark,
        "key",
        [
            "Unknown Fighter " + "".join(rng.choices("abcdefghij", k=16))
            for _ in range(2000)
        ],
    )
    with spark_settings(spark, {MAX_BLOCK_PAIRS: 10_000}):
        blocks_df = build_candidate_blocks(matchups_df, matchups_df, "key", "key")
    block_sizes_df = blocks_df.groupBy("block").pivot("is_left", [True, False]).count()
    assert (
        max(left * right for _, left, right in block_sizes_df.fillna(0).collect())
        <= 10_000
    )


def test_long_common_prefix_has_bounded_block_fanout(spark):
    rng = random.Random(4)
    opponents = ["".join(rng.choices("abcdefghijklmnopqrst", k=6)) for _ in range(1000)]
    matchups_df = keys(
        spark, "key", [f"{'A Very Long Name ' * 4}{opponent}" for opponent in opponents]
    )
    with spark_settings(spark, {MAX_BLOCK_PAIRS: 10_000}):
        blocks_df = build_candidate_blocks(matchups_df, matchups_df, "key", "key")
    # Two left and eight right segments fall within the common prefix. Re-blocking a key once per segment emits
    # the 22 deletion variants of its opponent name, plus five segments on the right side.
    assert blocks_df.count() <= len(opponents) * (3 + 2 * 22 + 8 * (22 + 5))


def test_join_preserves_duplicates_and_respects_equi_join_keys(spark):
    left_df = spark.createDataFrame(
        [
            (1, "Ann Cruz"),
            (1, "Ann Cruz"),
            (2, "Ann Cruz"),
            (None, "Ann Cruz"),
            (1, None),
        ],
        "day int, a string",
    )
    right_df = spark.createDataFrame(
        [(1, "Ann Curz"), (1, "Ann Curz"), (None, "Ann Cruz"), (1, "ann CRUZ")],
        "day int, b string",
    )
    unmatched = [(None, "Ann Cruz", None), (1, None, None), (2, "Ann Cruz", None)]
    joined = values(
        fuzzy_join(left_df, right_df, "a", "b", how="left", on=["day"]),
        "day",
        "a",
        "distance",
    )
    assert [row for row in joined if row[2] is None] == unmatched
    assert [row for row in joined if row[2] is not None] == [(1, "Ann Cruz", 1)] * 4


def test_short_suffixes_are_not_expanded_to_all_deletion_variants(spark):
    matchups_df = spark.range(10_000).selectExpr(
        "'Unknown Fighter ' || left(md5(string(id)), 12) AS key"
    )
    # Up to three deletions would produce nearly 300 variants of each opponent name.
    assert (
        build_candidate_blocks(matchups_df, matchups_df, "key", "key", edits=3).count()
        <= 10_000 * 70
    )


@pytest.mark.parametrize(
    ("texts_per_shard", "shuffles_pieces"), [(100, False), (10, True)]
)
def test_segments_are_shuffled_only_when_day_exceeds_shard_size(
    spark, monkeypatch, capsys, texts_per_shard, shuffles_pieces
):
    monkeypatch.setattr(fuzzy, "_TEXTS_PER_SHARD", texts_per_shard)
    rng = random.Random(6)
    left_rows = [
        (day, "".join(rng.choices(LETTERS, k=20)))
        for day in range(20)
        for _ in range(10)
    ]
    right_rows = [
        (day + rng.randint(0, 1), add_typos(rng, key)) for day, key in left_rows * 3
    ]
    dfs = spark.createDataFrame(left_rows, "day int, a string"), spark.createDataFrame(
        right_rows, "day int, b string"
    )
    actual_df = find_fuzzy_pairs(*dfs, "a", "b", on=["day"])
    actual_df.explain()
    assert ("hashpartitioning(block" in capsys.readouterr().out) == shuffles_pieces
    matches = matching.find_fuzzy_matches(
        [a for _, a in left_rows], [b for _, b in right_rows]
    )
    expected = [
        (day, a, b, edits)
        for day, a in left_rows
        for b, edits in matches.get(a, {}).items()
        if (day, b) in right_rows
    ]
    assert values(actual_df, "day", "a", "b", "distance") == sorted(expected)


def make_skewed_days_df(spark):
    """Return left and right DataFrames with duplicates and nulls, plus their expected matches.

    Day 0 is skewed, with over 100 rows across both sides; every other day has fewer.
    """
    rng = random.Random(7)
    names = [
        (day, "".join(rng.choices("abcdefghijklmnop", k=20)))
        for day in [0] * 25 + [1, 2, 3, None] * 5
    ]
    left_rows = [
        (day, add_typos(rng, key), rng.choice([None, 1, 2, 3]))
        for day, key in names * 4
    ] + [(1, None, 1)]
    right_rows = [*names * 2, *((4, key) for _, key in names), (0, None)]
    left_df = spark.createDataFrame(left_rows, "day int, a string, price int").coalesce(
        2
    )
    right_df = spark.createDataFrame(right_rows, "day int, b string").coalesce(2)
    matches = matching.find_fuzzy_matches(
        [a for _, a, _ in left_rows], [b for _, b in right_rows]
    )
    pairs = [
        (day, a, b, edits, price)
        for day, a, price in left_rows
        for b, edits in matches.get(a, {}).items()
    ]
    return (
        left_df,
        right_df,
        [
            pair
            for pair in pairs
            if pair[0] is not None and (pair[0], pair[2]) in right_rows
        ],
    )


def test_skewed_day_does_not_disable_sharding_for_other_days(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(fuzzy, "_TEXTS_PER_SHARD", 100)
    left_df, right_df, pairs = make_skewed_days_df(spark)
    actual_df = find_fuzzy_pairs(left_df, right_df, "a", "b", on=["day"])
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "shard#" in plan and "hashpartitioning(block" in plan
    assert values(actual_df, "day", "a", "b", "distance") == sorted(
        {pair[:4] for pair in pairs}
    )


@pytest.mark.parametrize("fetched_pairs_per_text", [-1, 10**9])
def test_selects_nearest_row_and_breaks_ties_by_smallest_value(
    spark, monkeypatch, fetched_pairs_per_text
):
    monkeypatch.setattr(fuzzy, "_TEXTS_PER_SHARD", 100)
    monkeypatch.setattr(fuzzy, "_FETCHED_PAIRS_PER_TEXT", fetched_pairs_per_text)
    left_df, right_df, pairs = make_skewed_days_df(spark)
    worst_first = sorted(pairs, key=lambda pair: (pair[3], pair[4] or 0), reverse=True)
    best_matches = {
        (day, b): (day, b, edits, price) for day, _, b, edits, price in worst_first
    }
    actual_df = find_nearest_rows(left_df, right_df, "a", "b", ["price"], on=["day"])
    assert values(actual_df, "day", "b", "distance", "price") == sorted(
        best_matches.values()
    )


def test_surrogate_ids_preserve_all_matches(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "_FETCHED_PAIRS_PER_TEXT", 10**9)
    rng = random.Random(8)
    left_keys = [
        "".join(rng.choices(LETTERS, k=length))
        for length in range(50)
        for _ in range(4)
    ]
    assert_finds_all_matches(
        spark, left_keys, [add_typos(rng, key) for key in left_keys * 8]
    )


@pytest.mark.parametrize(
    ("letters", "by_numbers"), [("abcdefghijklmnopqrstuvwxyz", True), ("ab", False)]
)
def test_block_join_uses_surrogate_ids_unless_too_many_candidate_pairs(
    spark, capsys, letters, by_numbers
):
    rng = random.Random(9)
    left_df, right_df = (
        keys(spark, name, ["".join(rng.choices(letters, k=18)) for _ in range(2000)])
        for name in "ab"
    )
    find_fuzzy_pairs(left_df, right_df, "a", "b").explain()
    (join_line,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if "SortMergeJoin [block" in line
    )
    assert ("left_number" in join_line) == by_numbers
