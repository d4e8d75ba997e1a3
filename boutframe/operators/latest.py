"""Selects the latest rows. Partial aggregation runs before the shuffle, so skewed keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.session import MAX_BROADCAST_KEYS, get_size_limit


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key."""
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")


def latest_for_keys(
    rows: DataFrame, keys_df: DataFrame, order: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`latest_per_key` to the keys in ``keys_df``, also grouping by the ``per`` columns.

    Other rows are filtered at the scan to avoid shuffling them. Small key sets are broadcast directly. Larger ones
    are broadcast as a bitmap of their hashes, with as many 64-bit words as the broadcast key limit. The exact join
    then runs last, once any skewed key has been deduplicated.
    """
    keys = keys_df.columns
    broadcast_limit = get_size_limit(rows.sparkSession, MAX_BROADCAST_KEYS)
    if (num_keys := keys_df.count()) > broadcast_limit:
        keys_df = keys_df.distinct()
        num_keys = keys_df.count()
    if num_keys <= broadcast_limit:
        return latest_per_key(
            rows.join(F.broadcast(keys_df), keys, "left_semi"), [*keys, *per], order
        )
    if broadcast_limit:
        bit_index_sql = f"pmod(xxhash64({', '.join(keys)}), {64 * broadcast_limit})"
        word_index = F.expr(f"{bit_index_sql} div 64")
        bit_mask = F.expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
        bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (word_index == F.col("_word")) & (
            F.col("_bits").bitwiseAND(bit_mask) != 0
        )
        rows = rows.join(F.broadcast(bitmap_df), is_bit_set, "left_semi")
    return latest_per_key(rows, [*keys, *per], order).join(keys_df, keys, "left_semi")


def latest_with_ties(rows: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``. Spark pushes that value down into the second scan."""
    return rows.filter(F.col(column) == rows.agg(F.max(column)).scalar())
