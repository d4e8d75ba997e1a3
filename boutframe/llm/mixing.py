"""Mix sources to target weights using systematic sampling (Madow, 1949).

The documents of a source are assigned consecutive intervals, each as long as the document's expected copy count.
The intervals are shifted by a single random offset, and a document is sampled once per integer in its interval.
Its copy count is therefore always the expected count rounded down or up, so it is never oversampled by chance.

Documents are sorted by size so that adjacent rounding errors cancel out. A source's sampled word count then differs
from its target by at most the size of its longest document, regardless of the number of documents.

Neither sources nor documents are collected to the driver: source targets are also computed with prefix sums.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    source_key,
    repartition_if_small,
    store,
)
from boutframe.llm.prefix_sums import with_prefix_sums
from boutframe.scratch import releases_steps

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPY_COUNT_TYPE = "decimal(18, 12)"  # Decimal sums are exact, so results do not depend on partitioning


@releases_steps
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every document, with sizes in words.

    A total of ``budget`` times the corpus word count is allocated according to the ``(source, weight)`` rows. Each
    target is capped at ``max_copies`` times the source size, and the excess is redistributed to other sources by
    weight. Texts are counted without truncation. The result is deterministic for given rows and seed; the seed also
    breaks ties between documents of equal size.

    A null source is treated as a separate source. A source without a positive weight is not sampled, and multiple
    weights for one source are summed. A null or blank text has size 0 and is never sampled. Empty input returns no
    rows. Null ids, duplicate ids and other columns are handled as in
    :func:`~boutframe.llm.corpus.select_document_texts`.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "The budget must not be negative, and a document must be allowed at least one copy."
        )
    texts = repartition_if_small(
        deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), "source", "text"))
    )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(_WORD_PATTERN))).cast("long")
    doc_sizes = store(texts.select("doc_id", source_key(), word_count.alias("size")))
    targets = _compute_source_targets(doc_sizes, weights, budget, max_copies)

    expected_copies = (
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0)
        .cast(_COPY_COUNT_TYPE)
    )
    with_expected_copies = join_with_auto_broadcast(
        doc_sizes, targets, "origin"
    ).withColumn("expected", expected_copies)
    sort_keys = ["size", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    intervals = with_prefix_sums(
        store(with_expected_copies), ["origin"], sort_keys, before=F.col("expected")
    )

    start = F.col("before").cast("decimal(30, 12)") + _sampling_offset(seed)
    copies = (F.floor(start + F.col("expected")) - F.floor(start)).cast("int")
    plan = intervals.select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )
    return plan.withColumn("taken", F.col("copies") * F.col("size"))


def emit_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from :func:`plan_mix`, adding a zero-based ``copy`` index.

    All columns are preserved, except that an existing ``copy`` column is replaced.
    """
    copy_indices = F.sequence(F.lit(0), F.col("copies") - 1).alias("copy")
    sampled = store(plan.filter("copies > 0").select("doc_id", copy_indices))
    return join_with_auto_broadcast(
        deduplicate_by_id(docs.drop("copy")), sampled
    ).withColumn("copy", F.explode("copy"))


@releases_steps
def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = store(docs.select(F.col("source").cast("string")).distinct())
    indexed_sources = with_prefix_sums(
        sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("place") % len(pattern)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Return ``(origin, source_size, target)``, where ``target = min(weight * scale, cap)`` for a shared scale factor.

    Sources reach their caps in order of size-to-weight ratio. Capping the first k sources and allocating the remaining
    budget by weight underestimates the scale unless k is exactly right, so the true scale is the maximum over all k.
    """
    word_counts = doc_sizes.select("origin", "size", F.lit(0.0).alias("weight"))
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").select(
        source_key(), F.lit(0), "weight"
    )
    totals = (
        word_counts.union(valid_weights)
        .groupBy("origin")
        .sum("size", "weight")
        .toDF("origin", "source_size", "weight")
    )
    sources = store(totals.withColumn("cap", F.col("source_size") * max_copies))
    total_words, total_weight = sources.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()

    saturation_order = [F.col("cap") / F.col("weight"), "origin"]
    sum_columns = {"capped_words": F.col("cap"), "capped_weight": F.col("weight")}
    cumulative_totals = with_prefix_sums(
        sources.filter("weight > 0"), [], saturation_order, **sum_columns
    )
    remaining_weight = F.greatest(total_weight - F.col("capped_weight"), "weight")
    scale = (
        cumulative_totals.agg(
            F.max((budget * total_words - F.col("capped_words")) / remaining_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "origin", "source_size", F.least(F.col("weight") * scale, "cap").alias("target")
    )


def _sampling_offset(seed: int) -> Column:
    """Return a pseudorandom offset in [0, 1), derived from the seed and the source."""
    source_hash = F.pmod(F.xxhash64("origin.source", F.lit(seed)), F.lit(10**12))
    return (source_hash.cast("decimal(12, 0)") * F.expr("0.000000000001")).cast(
        _COPY_COUNT_TYPE
    )
