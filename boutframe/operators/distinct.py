"""Deduplication for wide tables in which most rows are unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.scratch import materialize, releases_steps
from boutframe.session import MAX_BROADCAST_KEYS, get_size_limit


@releases_steps
def distinct_rows(rows: DataFrame) -> DataFrame:
    """Return a materialized ``rows.distinct()``, shuffling only row hashes and candidate duplicates.

    Duplicate hashes are broadcast as a bitmap of bounded size. False positives are compared on all columns, just
    like true duplicates, so the result is exact.
    """
    num_bits = 64 * max(get_size_limit(rows.sparkSession, MAX_BROADCAST_KEYS), 1)

    def word_index(digest: Column) -> Column:
        return F.shiftright(F.pmod(digest, num_bits), 6)

    def bit_mask(digest: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(digest, 64).cast("int")
        )

    rows, row_hash, duplicate_hash = (
        materialize(rows, compact=True),
        F.xxhash64(*rows.columns),
        F.col("digest"),
    )
    duplicates = rows.groupBy(row_hash.alias("digest")).count().filter("count > 1")
    bitmap = materialize(
        duplicates.groupBy(word_index(duplicate_hash).alias("_word")).agg(
            F.bit_or(bit_mask(duplicate_hash)).alias("_bits")
        )
    )
    in_bitmap = (word_index(row_hash) == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask(row_hash)) != 0
    )
    unique_df, candidate_df = (
        rows.join(F.broadcast(bitmap), in_bitmap, how)
        for how in ("left_anti", "left_semi")
    )
    return materialize(unique_df.union(candidate_df.distinct()), compact=True)
