"""Fuzzy joins on strings within edit distance k. Finds every match without cross joining large groups.

Each left string is indexed by k + 1 segments, taken from both ends inwards and separated by one character so that a
transposition cannot affect two. At least one segment survives k edits, and a right string probes every position it
may have shifted to. Strings that share a segment form a block, which turns the search into an equi-join (based on
Li, Deng, Wang and Feng, "Pass-Join", PVLDB 2011).

A very common segment produces a skewed block. Its strings are stripped of that segment and trimmed by the lengths of
the prefix and suffix that most of them share. Neither step increases the distance between matching strings, so they
are re-blocked on the remainder as long as that is cheaper than comparing them. Remainders too short to segment form
their own block. If that is skewed too, they are blocked on their deletion neighborhood (all variants with up to k
deletions). Only the strings are materialized, never their exploded rows. As k grows, segments get shorter and deletion
variants multiply, so k should be small relative to the string length.

A string belongs to many blocks but need not be shuffled once per block. If matches are restricted to a group that fits
in one task, its strings are shuffled once and blocked locally. Otherwise the block join uses numeric IDs, and strings
are joined back only for the few candidate pairs that pass the character parity and length filters.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.distance import (
    MAX_DISTANCE,
    character_parity_bitmap,
    common_prefix_length,
    levenshtein_distance,
    osa_distance,
)
from boutframe.scratch import materialize
from boutframe.session import (
    MAX_BLOCK_PAIRS,
    MAX_BROADCAST_KEYS,
    get_shuffle_partitions,
    get_size_limit,
)

DISTANCE_FUNCTIONS = {"osa": osa_distance, "levenshtein": levenshtein_distance}

# Intermediate columns used during blocking:
#   rank      left side only; breaks ties between strings at the same distance
#   block     hash of the segments that the string has been blocked on so far
#   rest      remainder of the string after stripping the parts shared within its skewed blocks
#   width     length of the latest segment; 0 if the remainder is too short
#   is_first  whether the first segment was used at every level; exact matches are paired only in that block

_REMOVE_SEGMENT_SQL = "overlay(rest, '', start, width)"
_PARITY_DISTANCE_SQL = "bit_count(left_parity ^ right_parity)"

_SEGMENT_WIDTHS = (0, 2, 3, 4, 5, 7, 10, 16, 32)
"""Allowed segment lengths. A right string probes every width a match could have, so larger widths are spaced out."""

_SKEWED_BLOCK_FRACTION = 1 / 100
"""Fraction of the pair limit below which a block is never split."""

_PER_ROW_PAIR_FRACTION = 1 / 250_000
"""Fraction of the pair limit that splitting a block must save for each row it adds."""

_SAMPLES_PER_SIDE = 20
"""Expected number of sampled strings per side for a block at the skew threshold."""

_TEXTS_PER_SHARD = 250_000
"""Approximate number of strings that one task can block and sort in memory."""

_FETCHED_PAIRS_PER_TEXT = 2
"""Candidate pairs per string above which joining strings back costs more than shuffling them to all their blocks."""

_LENGTH_MODULUS = 16
"""A string's ID (``number``) is congruent to its length modulo this value."""


def find_fuzzy_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    on: Sequence[str] = (),
    metric: str = "osa",
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the distinct key pairs within ``max_dist`` edits, as ``(*on, left_key, right_key, distance)``.

    The ``on`` columns must match exactly, and nulls never match. Each input is read once. A right key
    costs about twice as much as a left key, so pass the DataFrame with more keys as ``left``.
    """
    texts_df = _union_join_keys(left, right, left_key, right_key, on)
    pair_dfs = _search_pairs(
        materialize(texts_df, compact=True) if on else texts_df, on, metric, max_dist
    )
    columns = (
        *on,
        f"left_text AS {left_key}",
        f"right_text AS {right_key}",
        "distance",
    )
    return reduce(DataFrame.union, (pairs.selectExpr(*columns) for pairs in pair_dfs))


def find_nearest_rows(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    rank_cols: Sequence[str],
    on: Sequence[str] = (),
    metric: str = "osa",
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the nearest left row for each matched right key, as ``(*on, right_key, distance, *rank_cols)``.

    Keys match as in :func:`find_fuzzy_pairs`. Ties are broken by ascending ``rank_cols``, which are carried with the
    keys to avoid a join back to ``left``. Both inputs are read several times, so materialize expensive ones first.
    """

    def select_nearest(pairs: DataFrame) -> DataFrame:
        nearest_df = pairs.groupBy(*_get_group_columns(pairs, on), "right_text").agg(
            F.min(F.struct("distance", "rank")).alias("best")
        )
        return nearest_df.select(
            *on, F.col("right_text").alias(right_key), "best.distance", "best.rank.*"
        )

    pair_dfs = _search_pairs(
        _union_join_keys(left, right, left_key, right_key, on, rank_cols),
        on,
        metric,
        max_dist,
    )
    return reduce(DataFrame.union, map(select_nearest, pair_dfs))


def fuzzy_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    on: Sequence[str] = (),
    metric: str = "osa",
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Join rows whose keys are within ``max_dist`` edits, and add a ``distance`` column.

    With ``how="left"``, each unmatched left row is kept once. The inputs may share only the ``on`` columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A fuzzy join is 'inner' or 'left', not {how!r}")
    matches_df = right.join(
        find_fuzzy_pairs(left, right, left_key, right_key, on, metric, max_dist),
        [*on, right_key],
    )
    return left.join(matches_df, [*on, left_key], how)


def build_candidate_blocks(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    on: Sequence[str] = (),
    edits: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per distinct key (``text``) and ``block``. Any two matching keys share at least one block."""
    return _assign_blocks_with_ids(
        _numbered(_union_join_keys(left, right, left_key, right_key, on), on), on, edits
    )


def _union_join_keys(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    on: Sequence[str],
    rank_cols: Sequence[str] = (),
) -> DataFrame:
    """Union the non-null join keys of both inputs as ``(*on, text, is_left, rank)``, keeping duplicates."""
    rank = F.struct(*rank_cols) if rank_cols else F.lit(0)
    left_df = left.select(
        *on,
        F.col(left_key).alias("text"),
        F.lit(True).alias("is_left"),
        rank.alias("rank"),
    )
    right_df = right.select(
        *on, F.col(right_key).alias("text"), F.lit(False).alias("is_left")
    )
    return left_df.unionByName(right_df, allowMissingColumns=True).dropna(
        subset=[*on, "text"]
    )


def _search_pairs(
    texts_df: DataFrame, on: Sequence[str], metric: str, edits: int
) -> list[DataFrame]:
    """Return distinct ``(*on, left_text, right_text, distance, rank)`` matches, as DataFrames with disjoint groups.

    The input is read several times if ``on`` is not empty.
    """
    if not on:
        return [_search_by_ids(texts_df, on, metric, edits)]
    group_sizes_df = texts_df.groupBy(*on).agg(F.count("*").alias("texts"))
    fits_in_shard = F.col("texts") <= _TEXTS_PER_SHARD
    num_shardable_texts, num_large_groups = group_sizes_df.agg(
        F.zeroifnull(F.sum(F.when(fits_in_shard, F.col("texts")))),
        F.count_if(~fits_in_shard),
    ).first()
    if not num_large_groups:
        return [_search_in_shards(texts_df, num_shardable_texts, on, metric, edits)]
    large_groups_df = F.broadcast(
        materialize(group_sizes_df.filter(~fits_in_shard).select(*on))
    )
    return [
        _search_in_shards(
            texts_df.join(large_groups_df, list(on), "left_anti"),
            num_shardable_texts,
            on,
            metric,
            edits,
        ),
        _search_by_ids(
            texts_df.join(large_groups_df, list(on), "left_semi"), on, metric, edits
        ),
    ]


def _search_in_shards(
    texts_df: DataFrame, count: int, on: Sequence[str], metric: str, edits: int
) -> DataFrame:
    """Find matches by partitioning each group into one ``shard``. Steps keyed on it need no further shuffle."""
    spark = texts_df.sparkSession
    prepared_df, split_blocks_df, has_short_remainders = _split_skewed_blocks(
        texts_df, on, edits
    )
    if (
        not has_short_remainders
    ):  # Short remainders would produce too many deletion variants for one task
        num_shards = max(
            min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
            count // _TEXTS_PER_SHARD,
        )
        prepared_df = prepared_df.withColumn(
            "shard", F.pmod(F.hash(*on), F.lit(num_shards))
        )
        prepared_df = prepared_df.repartitionById(num_shards, F.col("shard"))
    deduplicated_df = prepared_df.groupBy(prepared_df.drop("rank").columns).agg(
        F.min("rank").alias("rank")
    )
    blocked_df = _assign_blocks(
        deduplicated_df.withColumn("parity", character_parity_bitmap(F.col("text"))),
        split_blocks_df,
        has_short_remainders,
        edits,
    )
    return _compare_in_blocks(blocked_df, on, metric, edits)


def _search_by_ids(
    texts_df: DataFrame, on: Sequence[str], metric: str, edits: int
) -> DataFrame:
    """Find matches by pairing the IDs of unequal strings, then joining the strings back. Exact matches skip the search."""
    keys = _numbered(texts_df, on)
    blocked_df = _assign_blocks_with_ids(keys, on, edits)
    sampling_interval = _get_sampling_interval(keys)
    if (
        _find_candidate_id_pairs(_sample(blocked_df, sampling_interval), edits).count()
        * sampling_interval**2
        > keys.count() * _FETCHED_PAIRS_PER_TEXT
    ):
        return _compare_in_blocks(blocked_df, on, metric, edits)
    # Filter up front. A later join would push this filter into only one of the two scans, preventing exchange reuse.
    non_null_df = keys.filter(F.isnotnull("text"))
    candidates_df = (
        _find_candidate_id_pairs(blocked_df, edits)
        .join(
            non_null_df.selectExpr(
                "number AS left_number", *on, "text AS left_text", "rank"
            ),
            "left_number",
        )
        .join(
            non_null_df.selectExpr("number AS right_number", *on, "text AS right_text"),
            ["right_number", *on],
        )
    )
    exact_matches_df = keys.filter("on_left AND on_right").selectExpr(
        *on, "text AS left_text", "text AS right_text", "rank", "0 AS distance"
    )
    return _filter_by_distance(candidates_df, on, metric, edits).unionByName(
        exact_matches_df
    )


def _numbered(texts_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Deduplicate strings per group, adding side flags, the minimum rank, ``parity`` and a unique ID (``number``)."""
    side_flags = F.expr("any(is_left) AS on_left"), F.expr(
        "any(NOT is_left) AS on_right"
    )
    keys = texts_df.groupBy(*on, "text").agg(*side_flags, F.min("rank").alias("rank"))
    text_id = (
        F.monotonically_increasing_id() * _LENGTH_MODULUS
        + F.length("text") % _LENGTH_MODULUS
    )
    return materialize(
        keys.withColumns(
            {"number": text_id, "parity": character_parity_bitmap(F.col("text"))}
        ),
        compact=True,
    )


def _assign_blocks_with_ids(
    keys: DataFrame, on: Sequence[str], edits: int
) -> DataFrame:
    explode_sides_sql = (
        "explode(array_distinct(array(on_left, NOT on_right))) AS is_left"
    )
    return _assign_blocks(
        *_split_skewed_blocks(
            keys.selectExpr("* EXCEPT (on_left, on_right)", explode_sides_sql),
            on,
            edits,
        ),
        edits,
    )


def _assign_blocks(
    texts_df: DataFrame,
    split_blocks_df: DataFrame | None,
    has_short_remainders: bool,
    edits: int,
) -> DataFrame:
    """Explode the strings from :func:`_split_skewed_blocks` into one row per block, excluding blocks that were split."""
    blocked_df = _block_by_segments(texts_df, edits).drop("start")
    if has_short_remainders:
        deletion_blocks_df = texts_df.filter("width = 0").withColumn(
            "block", F.explode(F.expr(_deletion_blocks_sql(edits)))
        )
        blocked_df = blocked_df.unionByName(deletion_blocks_df)
    return (
        blocked_df
        if split_blocks_df is None
        else blocked_df.join(split_blocks_df, "block", "left_anti")
    )


def _get_group_columns(rows: DataFrame, on: Sequence[str]) -> list[str]:
    return ["shard", *on] if "shard" in rows.columns else list(on)


def _pair_within_blocks(
    blocked_df: DataFrame, group_cols: Sequence[str], name: str, *extra_left_cols: str
) -> DataFrame:
    """Join the left and right rows of each block, selecting ``parity`` and the named column from both sides."""
    # A 32-bit hash makes every shuffled row smaller, and collisions only add a few comparisons.
    blocked_df = blocked_df.withColumn("block", F.hash("block"))
    join_keys = ["block", *group_cols]
    left_df = blocked_df.filter("is_left").selectExpr(
        "parity AS left_parity", *join_keys, f"{name} AS left_{name}", *extra_left_cols
    )
    right_df = blocked_df.filter("NOT is_left").selectExpr(
        "parity AS right_parity", *join_keys, f"{name} AS right_{name}"
    )
    # Force a sort-merge join. Size estimates ignore the exploded rows, so Spark could wrongly choose a broadcast.
    return right_df.join(left_df.hint("shuffle_merge"), join_keys)


def _find_candidate_id_pairs(blocked_df: DataFrame, edits: int) -> DataFrame:
    """Return ``(left_number, right_number)`` for unequal strings in a block that pass the parity and length filters."""
    length_diff_sql = "least(pmod({0}, {1}), pmod(-({0}), {1}))".format(
        "left_number - right_number", _LENGTH_MODULUS
    )
    candidates_df = _pair_within_blocks(blocked_df, (), "number").filter(
        f"""if({_PARITY_DISTANCE_SQL} > {2 * edits}, false,
               if(left_number = right_number, false, {_PARITY_DISTANCE_SQL} + {length_diff_sql} <= {2 * edits}))"""
    )
    return candidates_df.select("left_number", "right_number")


def _compare_in_blocks(
    blocked_df: DataFrame, on: Sequence[str], metric: str, edits: int
) -> DataFrame:
    """Find matches by comparing strings directly within each block."""
    group_cols = _get_group_columns(blocked_df, on)
    # An insertion or deletion flips one parity bit, not two. Lengths are computed only if the parity check passes.
    length_diff_sql = "abs(length(left_text) - length(right_text))"
    candidates_df = _pair_within_blocks(
        blocked_df, group_cols, "text", "rank", "is_first"
    ).filter(
        f"""if({_PARITY_DISTANCE_SQL} > {2 * edits}, false,
               if(left_text = right_text, is_first, {_PARITY_DISTANCE_SQL} + {length_diff_sql} <= {2 * edits}))"""
    )
    return _filter_by_distance(candidates_df, group_cols, metric, edits)


def _filter_by_distance(
    pairs: DataFrame, group_cols: Sequence[str], metric: str, edits: int
) -> DataFrame:
    # Explode drops pairs over the distance limit like a filter, but is not pushed down into the join's inner loop.
    distance = DISTANCE_FUNCTIONS[metric](
        F.col("left_text"), F.col("right_text"), edits
    )
    distance_within_limit = F.explode(F.array_compact(F.array(distance)))
    matches_df = pairs.withColumn("distance", distance_within_limit)
    return matches_df.groupBy(*group_cols, "left_text", "right_text", "distance").agg(
        F.min("rank").alias("rank")
    )


def _get_sampling_interval(texts_df: DataFrame) -> int:
    return max(
        1,
        int(
            (
                get_size_limit(texts_df.sparkSession, MAX_BLOCK_PAIRS)
                * _SKEWED_BLOCK_FRACTION
            )
            ** 0.5
            / _SAMPLES_PER_SIDE
        ),
    )


def _sample(texts_df: DataFrame, sampling_interval: int) -> DataFrame:
    """Sample strings by hash. Sampling affects only the execution strategy, never the results."""
    return texts_df.filter(f"hash(text) % {sampling_interval} = 0")


def _split_skewed_blocks(
    texts_df: DataFrame, on: Sequence[str], edits: int
) -> tuple[DataFrame, DataFrame | None, bool]:
    """Return the strings with an extra row per skewed block, those blocks, and whether any holds short remainders."""
    if edits < 0:
        raise ValueError("The limit on edits must not be negative.")
    spark = texts_df.sparkSession
    max_pairs = get_size_limit(spark, MAX_BLOCK_PAIRS)
    sampling_interval = _get_sampling_interval(texts_df)
    initial_block_cols = {
        "block": F.xxhash64(F.lit(0), *on),
        "rest": F.col("text"),
        "width": F.lit(None).cast("int"),
        "is_first": F.lit(True),
    }
    levels, split_block_dfs, num_split_blocks, has_short_remainders = (
        [texts_df.withColumns(initial_block_cols)],
        [],
        0,
        False,
    )

    def broadcast_if_small(blocks_df: DataFrame) -> DataFrame:
        return blocks_df.hint(
            "broadcast"
            if num_split_blocks <= get_size_limit(spark, MAX_BROADCAST_KEYS)
            else "shuffle_merge"
        )

    while True:
        sample_df = _sample(levels[-1], sampling_interval).select(
            "text", "is_left", *initial_block_cols
        )
        blocked_sample_df = _block_by_segments(sample_df.distinct(), edits)
        skewed_df = _find_skewed_blocks(
            blocked_sample_df, sampling_interval, max_pairs, edits
        )
        estimated_pairs, num_skewed_blocks, min_width = skewed_df.agg(
            F.zeroifnull(F.sum("pairs")), F.count("*"), F.min("width")
        ).first()
        if estimated_pairs <= max_pairs:
            break
        num_split_blocks, has_short_remainders = (
            num_split_blocks + num_skewed_blocks,
            has_short_remainders or min_width == 0,
        )
        blocked_sample_df = blocked_sample_df.join(
            broadcast_if_small(skewed_df.select("block")), "block", "left_semi"
        )
        affixes_df = materialize(_find_common_affixes(blocked_sample_df))
        stripped_df = _strip_common_affixes(
            _block_by_segments(levels[-1], edits), broadcast_if_small(affixes_df)
        )
        levels.append(materialize(stripped_df, compact=True))
        split_block_dfs.append(affixes_df.select("block"))
    all_split_blocks_df = (
        broadcast_if_small(reduce(DataFrame.union, split_block_dfs))
        if split_block_dfs
        else None
    )
    return (
        reduce(DataFrame.unionByName, levels),
        all_split_blocks_df,
        has_short_remainders,
    )


def _block_by_segments(texts_df: DataFrame, edits: int) -> DataFrame:
    """Return one row per segment of ``rest``. A too-short remainder gets one empty segment, and none at later levels."""
    segment_ids, positions = zip(*_probes(edits), strict=True)
    starts_sql = f"""
        CASE WHEN width > 0 AND is_left THEN array({", ".join(positions[: edits + 1])})
             WHEN width > 0 THEN array({", ".join(positions)})
             ELSE array(1) END"""
    block_hash_sql = f"xxhash64(block, width, array({', '.join(map(str, segment_ids))})[probe], substr(rest, start, width))"
    return (
        texts_df.filter("width IS DISTINCT FROM 0")
        .selectExpr("* EXCEPT (width)", "length(rest) AS size")
        .selectExpr("*", f"explode({_segment_widths_sql(edits)}) AS width")
        .selectExpr("*", f"posexplode({starts_sql}) AS (probe, start)")
        .withColumns(
            {
                "block": F.expr(block_hash_sql),
                "is_first": F.expr("is_first AND probe = 0"),
            }
        )
        .drop("size", "probe")
    )


def _segment_widths_sql(edits: int) -> str:
    """Build SQL for the segment widths. Segments and gaps must fit the left string; the right may differ in length."""

    def build_width_index_sql(size_sql: str) -> str:
        when_clauses = [
            f"WHEN {size_sql} < {width * (edits + 1) + edits} THEN {index}"
            for index, width in enumerate(_SEGMENT_WIDTHS)
            if index
        ]
        return f"CASE {' '.join(when_clauses)} ELSE {len(_SEGMENT_WIDTHS)} END"

    first, last = (
        build_width_index_sql(f"size {sign} if(is_left, 0, {edits})") for sign in "-+"
    )
    return f"slice(array{_SEGMENT_WIDTHS}, {first}, {last} - {first} + 1)"


def _probes(edits: int) -> list[tuple[int, str]]:
    """Return the index and start position SQL of each segment, followed by the shifted positions a right string probes.

    Segments alternate between the two ends, and one end has fewer edits than segments. Counting from that end, some
    unchanged segment n is preceded by at most n edits, so it has shifted by at most n positions.
    """
    start_templates = ("1 + {} * (width + 1)", "size - width + 1 - {} * (width + 1)")
    base_probes = [
        (segment, start_templates[segment % 2].format(segment // 2))
        for segment in range(edits + 1)
    ]
    shifts = [
        (segment, shift)
        for segment in range(edits + 1)
        for shift in range(-(segment // 2), segment // 2 + 1)
        if shift
    ]
    return base_probes + [
        (segment, f"{base_probes[segment][1]} + {shift}") for segment, shift in shifts
    ]


def _deletion_blocks_sql(edits: int) -> str:
    """Build SQL to hash each deletion variant of ``rest``. Deleting past the end is a no-op, which covers fewer edits."""
    variants_sql = "array(rest)"
    for _ in range(edits):
        delete_char_sql = "left_over -> transform(sequence(1, length(left_over) + 1), at -> overlay(left_over, '', at, 1))"
        variants_sql = (
            f"array_distinct(flatten(transform({variants_sql}, {delete_char_sql})))"
        )
    return f"transform({variants_sql}, left_over -> xxhash64(block, left_over))"


def _find_skewed_blocks(
    sample_df: DataFrame, sampling_interval: int, max_pairs: int, edits: int
) -> DataFrame:
    """Return ``(block, width, pairs)`` for skewed blocks whose pair count justifies the rows that a split would add."""
    variant_count_sql = f"pow(length(rest) + 1, {edits}) / factorial({edits})"
    added_rows_sql = f"CASE WHEN width = 0 THEN {variant_count_sql} WHEN is_left THEN {edits + 1} ELSE {2 * len(_probes(edits))} END"
    block_sizes_df = sample_df.groupBy("block", "width").agg(
        F.expr(
            f"greatest(count_if(is_left) * {sampling_interval}D, 1) * greatest(count_if(NOT is_left) * {sampling_interval}D, 1) AS pairs"
        ),
        F.expr(f"sum({added_rows_sql}) * {sampling_interval} AS new_rows"),
    )
    is_worth_splitting = (
        F.col("pairs") > F.col("new_rows") * max_pairs * _PER_ROW_PAIR_FRACTION
    )
    return block_sizes_df.filter(
        is_worth_splitting
        & (F.col("pairs") > max(max_pairs * _SKEWED_BLOCK_FRACTION, 1))
    ).drop("new_rows")


def _find_common_affixes(blocked_df: DataFrame) -> DataFrame:
    """Estimate the lengths of the prefix (``head``) and suffix (``tail``) shared by most strings in each block."""

    def sample_remainders(seed: str) -> Column:
        return F.array(
            *(
                F.expr(
                    f"min_by({_REMOVE_SEGMENT_SQL}, hash(block, '{seed}', {n}, text))"
                )
                for n in range(3)
            )
        )

    def median_affix_length(transform: Callable[[Column], Column]) -> Column:
        return F.sort_array(
            F.zip_with(
                "some",
                "others",
                lambda a, b: common_prefix_length(transform(a), transform(b)),
            )
        )[1]

    return (
        blocked_df.groupBy("block")
        .agg(*(sample_remainders(name).alias(name) for name in ("some", "others")))
        .select(
            "block",
            median_affix_length(lambda text: text).alias("head"),
            median_affix_length(F.reverse).alias("tail"),
        )
    )


def _strip_common_affixes(blocked_df: DataFrame, shared: DataFrame) -> DataFrame:
    """Keep the rows in blocks from :func:`_find_common_affixes`, and strip the segment and affixes from ``rest``."""
    stripped_sql = (
        f"substr({_REMOVE_SEGMENT_SQL}, head + 1, length(rest) - width - head - tail)"
    )
    return blocked_df.join(shared, "block").selectExpr(
        "* EXCEPT (rest, start, head, tail)", f"{stripped_sql} AS rest"
    )
