"""Line deduplication with an exact set-similarity join (PPJoin; Xiao et al., WWW 2008), using only Spark expressions.

Each line is treated as a set of words and is removed if its Jaccard similarity to an earlier line meets the
threshold. With words sorted by ascending frequency, any two such lines share a word in their prefixes, so prefix
words are the join key. Length and positional filters and a parity bitmap (Sandes et al., 2017) prune most pairs
inside the join, and the remaining candidates are verified against the actual words.

A large cluster of duplicates would blow up the join, so each line is first verified against the earliest line that
shares a sketch with it. A line matched this way is flagged ``settled`` and dropped from the probe side. It stays on
the index side, unless the earlier line has an identical word set and can therefore represent it.

Throughout this module, ``least`` is the minimum Jaccard similarity as a fraction.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    deduplicate_by_id,
    setting,
    repartition_if_small,
    store,
)
from boutframe.operators.joins import lookup

_FREQUENCY_BUCKETS = 1 << 18
_FAST_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
_HASH_JOIN_THRESHOLD_CONF = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
_PARTITION_BYTES_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_BITS = 56
_SKETCH_WORDS, _SKETCH_LETTERS = 3, 30
_SPELT_OUT_WORDS, _PASSED_WORDS = 64, 8

_LINE_KEYS = ["doc_id", "line_no"]
_BITMAP_COLUMNS = ["low_bits", "high_bits"]
_LINE_SUMMARY_COLUMNS = [*_LINE_KEYS, "size", *_BITMAP_COLUMNS]
_OTHER_IS_EARLIER = (
    "(other_doc_id < doc_id OR other_doc_id = doc_id AND other_line_no < line_no)"
)
_HAMMING_DISTANCE = (
    "(bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits))"
)


def remove_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, passes: int = 2
) -> DataFrame:
    """Remove the lines found by :func:`find_repeated_lines`, and add ``n_lines``, ``n_removed`` and ``removed_lines``.

    Remaining lines are unchanged, and a document may end up empty. A null text becomes an empty string and counts
    as one blank line. Other columns are preserved unless they collide with the three added columns. Empty input
    returns no rows. Null and duplicate ids are handled by :func:`~boutframe.llm.corpus.deduplicate_by_id`. Lines
    and texts are compared without truncation.
    """
    docs = deduplicate_by_id(
        docs.drop("n_lines", "n_removed", "removed_lines").fillna("", "text")
    )
    repeated_lines = _find_repeated_lines(
        docs.select("doc_id", "text"), threshold, passes
    )
    removals = store(
        repeated_lines.groupBy("doc_id").agg(
            F.sort_array(F.collect_list("line_no")).alias("removed_lines")
        )
    )
    docs_with_removals = join_with_auto_broadcast(docs, removals, how="left")
    remaining_lines_expr = "transform(array_except(sequence(0, size(text) - 1), removed_lines), line_no -> text[line_no])"
    return (
        docs_with_removals.withColumns(
            {
                "text": F.split("text", "\n"),
                "removed_lines": F.coalesce("removed_lines", F.array()),
            }
        )
        .withColumns(
            {
                "n_lines": F.size("text").cast("long"),
                "n_removed": F.size("removed_lines").cast("long"),
            }
        )
        .withColumn("text", F.array_join(F.expr(remaining_lines_expr), "\n"))
    )


def find_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, passes: int = 2
) -> DataFrame:
    """Return ``(doc_id, line_no, other_doc_id, other_line_no)``, pairing each repeated line with one earlier match.

    Lines are ordered by document id, then by zero-based line number. An earlier line can match even if it is itself
    a duplicate. Words are split on spaces, tabs and carriage returns and compared in lower case; a line with no words
    never matches. The join keys are processed in ``passes`` batches, which reduces disk usage by that factor.
    """
    return _find_repeated_lines(select_document_texts(docs), threshold, passes)


def _find_repeated_lines(texts: DataFrame, threshold: float, passes: int) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    spark = texts.sparkSession
    min_similarity = Fraction(threshold).limit_denominator()
    lines = repartition_if_small(texts).select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    has_word = (F.col("line") >= "!") | F.col("line").rlike(
        r"[^ \t\r]"
    )  # The first byte usually avoids the regex
    frequency_table = _build_frequency_table(lines)
    with setting(
        spark, "parquet.enable.dictionary", "false"
    ):  # Hashes are mostly unique
        signatures = store(
            _compute_signatures(lines.filter(has_word), frequency_table, min_similarity)
        )

    # With one earliest line per sketch, a hash join beats sort-merge. Spark picks it only if all partitions are small.
    with setting(spark, _HASH_JOIN_THRESHOLD_CONF, "16m"), setting(
        spark, _PARTITION_BYTES_CONF, "8m"
    ):
        sketch_candidates = store(_pairs_by_sketch(signatures, min_similarity))
    sketch_matches = _verify_candidates(sketch_candidates, texts, min_similarity)
    flagged_signatures = _drop_duplicate_lines(signatures, sketch_matches)
    prefix_candidates = [
        store(
            _find_candidates_by_prefix(
                flagged_signatures, min_similarity, F.col("word") % passes == i
            )
        )
        for i in range(passes)
    ]
    return sketch_matches.union(
        _verify_candidates(
            reduce(DataFrame.union, prefix_candidates).distinct(), texts, min_similarity
        )
    ).drop("is_copy")


def _split_words(line_col: str) -> Column:
    """Split a line into lower-case words. Consecutive separators produce empty strings."""
    has_tab_or_cr = rf"contains({line_col}, '\t') OR contains({line_col}, '\r')"  # Faster than a no-op replace
    return F.expr(
        rf"split(lower(if({has_tab_or_cr}, replace(replace({line_col}, '\t', ' '), '\r', ' '), {line_col})), ' ')"
    )


def _build_frequency_table(lines: DataFrame) -> DataFrame:
    """Materialise a single array holding the log word frequency of each hash bucket across all lines.

    The table has a fixed size, so expressions can index into it, which avoids a join with one row per word. Words
    are counted without normalisation, and some collide in a bucket. This makes the frequency order approximate,
    but the filters are exact under any order.
    """
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    counts = words.groupBy(
        F.xxhash64("word").bitwiseAND(_FREQUENCY_BUCKETS - 1).alias("slot")
    ).count()
    packed_entry = F.expr("int(slot * 128 + least(127, floor(3 * log2(count))))")
    empty_buckets = f"array_except(sequence(0, {_FREQUENCY_BUCKETS - 1} * 128, 128), transform(used, entry -> entry - entry % 128))"
    levels_expr = f"transform(sort_array(used || {empty_buckets}), entry -> tinyint(entry % 128)) AS levels"
    with setting(
        lines.sparkSession, _FAST_MAP_BITS_CONF, str(_FREQUENCY_BUCKETS.bit_length())
    ):  # Fit all buckets
        return store(
            counts.agg(F.collect_list(packed_entry).alias("used")).selectExpr(
                levels_expr
            )
        )


def _compute_signatures(
    lines: DataFrame, frequency_table: DataFrame, least: Fraction
) -> DataFrame:
    """Return each line's keys, set size, bitmap, ``prefix`` (its rarest words as integers) and ``sketches``."""

    def to_sort_key(word_hash: Column) -> Column:
        log_frequency = F.col("rarity")[
            word_hash.bitwiseAND(_FREQUENCY_BUCKETS - 1).cast("int")
        ].cast("long")
        sort_key = F.shiftleft(log_frequency, _HASH_BITS).bitwiseOR(
            F.shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )
        return F.coalesce(
            sort_key, F.lit(0)
        )  # Arrays of non-nullable elements sort much faster

    hashes = F.array_except(
        F.transform(_split_words("line"), lambda word: F.xxhash64(word)),
        F.array(F.xxhash64(F.lit(""))),
    )
    words = F.sort_array(F.transform(hashes, to_sort_key))
    prefix_size = f"int(size(words) * {least.denominator - least.numerator}L div {least.denominator} + 1)"
    # Most near duplicates share the line's start or end, or the words after the prefix, since typos sort first.
    end_hashes = F.array(
        *(F.xxhash64(_slice_line_end(start)) for start in (1, -_SKETCH_LETTERS))
    )
    after_prefix = f"slice(words, {prefix_size}, {_SKETCH_WORDS})"
    # A literal would be embedded in every copy of the plan. Spark inlines the scalar subquery at the column's only use.
    with_frequencies = lines.withColumn("rarity", frequency_table.scalar())
    return with_frequencies.select(
        *_LINE_KEYS, words.alias("words"), end_hashes.alias("ends")
    ).selectExpr(
        *_LINE_KEYS,
        "size(words) AS size",
        *map(_bitmap_expr, _BITMAP_COLUMNS),
        f"slice(words, 1, {prefix_size}) AS prefix",
        f"array_union(ends, array(xxhash64(words), xxhash64({after_prefix}))) AS sketches",
    )


def _slice_line_end(start: int) -> Column:
    """Slice the start or end of a line. Slicing by character scans the whole line, so try a byte slice first."""
    byte_slice = F.substring(F.col("line").cast("binary"), start, _SKETCH_LETTERS).cast(
        "string"
    )
    char_slice = F.substring("line", start, _SKETCH_LETTERS)
    return F.when(F.length(byte_slice) == _SKETCH_LETTERS, byte_slice).otherwise(
        char_slice
    )


def _word_bit_expr(word: str, half: str) -> str:
    """Build SQL for the bit a word toggles in the 128-bit bitmap, or 0 if that bit is in the other half."""
    return f"shiftleft(shiftright({'~' if half == 'low_bits' else ''}{word}, 6) & 1, int({word} & 63))"


def _bitmap_expr(half: str) -> str:
    """Build SQL for one half of a line's parity bitmap.

    Spark interprets lambdas but compiles other expressions, so the leading words are unrolled and only the tail of
    a long line goes through a lambda.
    """
    unrolled_bits = (
        f"coalesce({_word_bit_expr(f'get(words, {i})', half)}, 0L)"
        for i in range(_SPELT_OUT_WORDS)
    )
    tail_words = f"slice(words, {_SPELT_OUT_WORDS + 1}, size(words))"
    tail_bits = f"aggregate({tail_words}, 0L, (bits, word) -> bits ^ {_word_bit_expr('word', half)})"
    return f"{' ^ '.join(unrolled_bits)} ^ if(size(words) > {_SPELT_OUT_WORDS}, {tail_bits}, 0L) AS {half}"


def _suffix_bitmap(half: str) -> Column:
    """Return one bitmap half without the words before ``position``, removing at most the first ``_PASSED_WORDS``."""
    skipped_bits = (
        f"if(position > {i}, {_word_bit_expr(f'get(prefix, {i})', half)}, 0L)"
        for i in range(_PASSED_WORDS)
    )
    return F.expr(" ^ ".join([half, *skipped_bits]))


def _candidate_filter_expr(
    least: Fraction, distance_expr: str = _HAMMING_DISTANCE
) -> str:
    """Build SQL for the length and bitmap filters. Each differing bit implies a word that is in only one line."""
    numerator, denominator = least.as_integer_ratio()
    return (
        f"{denominator}L * least(size, other_size) >= {numerator}L * greatest(size, other_size)"
        f" AND {denominator + numerator}L * ({distance_expr}) <= {denominator - numerator}L * (size + other_size)"
    )


def _add_other_prefix(rows: DataFrame, *excluded_columns: str) -> DataFrame:
    return rows.toDF(
        *(
            name if name in excluded_columns else f"other_{name}"
            for name in rows.columns
        )
    )


def _pairs_by_sketch(signatures: DataFrame, least: Fraction) -> DataFrame:
    """Return at most one candidate per line: the closest by Hamming distance among its sketches' earliest lines."""
    sketches = signatures.select(
        F.explode("sketches").alias("sketch"), *_LINE_SUMMARY_COLUMNS
    )
    groups = sketches.groupBy("sketch").agg(
        F.min(F.struct(*_LINE_SUMMARY_COLUMNS)).alias("earliest"),
        F.count("*").alias("lines"),
    )
    earliest_lines = _add_other_prefix(
        groups.filter("lines > 1").select("sketch", "earliest.*"), "sketch"
    )
    pairs = lookup(sketches, earliest_lines, "sketch").filter(
        f"{_OTHER_IS_EARLIER} AND {_candidate_filter_expr(least)}"
    )
    best_candidate = F.expr(
        f"min(struct({_HAMMING_DISTANCE}, other_doc_id, other_line_no))"
    ).alias("other")
    return (
        pairs.groupBy(*_LINE_KEYS)
        .agg(best_candidate)
        .select(*_LINE_KEYS, "other.other_doc_id", "other.other_line_no")
    )


def _drop_duplicate_lines(
    signatures: DataFrame, sketch_matches: DataFrame
) -> DataFrame:
    """Drop lines whose sketch match has an identical word set, and flag the other matched lines as ``settled``.

    The flags are joined as bitmasks, with 64 lines per row.
    """
    block = F.expr("line_no div 64").alias("block")
    line_bit = "shiftleft(1L, line_no % 64)"
    masks = F.expr(f"bit_or({line_bit}) AS settled"), F.expr(
        f"bit_or(if(is_copy, {line_bit}, 0)) AS copies"
    )
    flags = store(sketch_matches.groupBy("doc_id", block).agg(*masks))
    with_flags = join_with_auto_broadcast(
        signatures.select("*", block), flags, ["doc_id", "block"], "left"
    ).fillna(0, ["settled", "copies"])
    return with_flags.filter(f"copies & {line_bit} = 0").withColumn(
        "settled", F.expr(f"settled & {line_bit} != 0")
    )


def _find_candidates_by_prefix(
    flagged_signatures: DataFrame, least: Fraction, pass_filter: Column
) -> DataFrame:
    """Self-join on prefix words to find the pairs that pass all filters and whose later line is still unmatched."""
    numerator, denominator = least.as_integer_ratio()
    postings = (
        flagged_signatures.select(
            *_LINE_SUMMARY_COLUMNS,
            "settled",
            "prefix",
            F.posexplode("prefix").alias("position", "word"),
        )
        .filter(pass_filter)
        .withColumns({half: _suffix_bitmap(half) for half in _BITMAP_COLUMNS})
        .selectExpr(
            "word",
            *_LINE_SUMMARY_COLUMNS,
            "settled",
            "size - position AS rest",
            "get(prefix, position - 1) AS previous",
        )
    )
    # The longer of two unmatched lines probes, so the indexed line can use a shorter prefix. A line that is already
    # matched may be longer or shorter than its probe, so it needs its full prefix.
    probes = postings.filter("NOT settled").drop("settled")
    indexed = _add_other_prefix(
        postings.filter(
            f"settled OR {denominator + numerator}L * rest >= {2 * numerator}L * size"
        ),
        "word",
    )
    other_is_shorter = (
        f"(other_size < size OR other_size = size AND {_OTHER_IS_EARLIER})"
    )
    positional_filter = f"{denominator + numerator}L * least(rest, other_rest) >= {numerator}L * (size + other_size)"
    order_filter = f"if(other_settled, {_OTHER_IS_EARLIER}, {other_is_shorter})"
    previous_word_differs = "(previous = other_previous) IS NOT TRUE"
    # Words before a pair's first shared word are all mismatches. Count them directly, since their bits can cancel out.
    n_skipped = f"least(size - rest, {_PASSED_WORDS}) + least(other_size - other_rest, {_PASSED_WORDS})"
    filters = (
        positional_filter,
        _candidate_filter_expr(least, f"{_HAMMING_DISTANCE} + {n_skipped}"),
        order_filter,
        previous_word_differs,
    )
    pairs = probes.join(indexed, "word").filter(" AND ".join(filters))
    later_keys = [
        f"if({_OTHER_IS_EARLIER}, {name}, other_{name}) AS {name}"
        for name in _LINE_KEYS
    ]
    earlier_keys = [
        f"if({_OTHER_IS_EARLIER}, other_{name}, {name}) AS other_{name}"
        for name in _LINE_KEYS
    ]
    return pairs.selectExpr(*later_keys, *earlier_keys).distinct()


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, least: Fraction
) -> DataFrame:
    """Return each line's earliest candidate that meets the Jaccard threshold, fetching only the lines in ``pairs``."""
    line_keys = pairs.select(*_LINE_KEYS).union(
        pairs.select("other_doc_id", "other_line_no")
    )
    line_numbers_by_doc = store(
        line_keys.groupBy("doc_id").agg(F.collect_set("line_no").alias("numbers"))
    )
    lines = store(
        join_with_auto_broadcast(texts, line_numbers_by_doc)
        .select("doc_id", "numbers", F.split("text", "\n").alias("lines"))
        .select("doc_id", "lines", F.explode("numbers").alias("line_no"))
        .selectExpr(*_LINE_KEYS, "lines[line_no] AS line")
    )
    # Rename the columns only after the second join, so Spark can reuse one shuffle of the lines for both joins.
    join_condition = F.expr(
        "other.doc_id = other_doc_id AND other.line_no = other_line_no"
    )
    joined = (
        pairs.join(lines, _LINE_KEYS)
        .alias("pair")
        .join(lines.alias("other"), join_condition)
    )
    line_pairs = joined.selectExpr("pair.*", "other.line AS other_line")
    is_same_text = F.col("line") == F.col("other_line")
    word_sets = {
        name: F.array_except(_split_words(name), F.array(F.lit("")))
        for name in ("line", "other_line")
    }
    overlaps = line_pairs.withColumns(
        {name: F.when(~is_same_text, words) for name, words in word_sets.items()}
    ).withColumns(
        {
            "shared": F.array_size(F.array_intersect(*word_sets)),
            "sizes": F.array_size("line") + F.array_size("other_line"),
        }
    )
    numerator, denominator = least.as_integer_ratio()
    is_similar = (
        f"coalesce({denominator + numerator}L * shared >= {numerator}L * sizes, true)"
    )
    match_struct = "struct(other_doc_id, other_line_no, coalesce(2 * shared = sizes, true) AS is_copy)"
    earliest_matches = overlaps.groupBy(*_LINE_KEYS).agg(
        F.expr(f"min(if({is_similar}, {match_struct}, NULL)) AS other")
    )
    return store(
        earliest_matches.filter("other IS NOT NULL").select(*_LINE_KEYS, "other.*")
    )
