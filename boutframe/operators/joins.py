"""Lookup and anti join helpers for cases where a naive join does not scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from boutframe.session import get_shuffle_partitions


def lookup(
    df: DataFrame,
    aggregated_df: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join to a DataFrame that was just aggregated by the join key, preserving skew join optimization.

    AQE splits a skewed join only if both sides come directly from a shuffle. The aggregated side is already
    partitioned by the key and would skip that shuffle, so a no-op coalesce discards its known partitioning.
    """
    return df.join(
        aggregated_df.coalesce(get_shuffle_partitions(df.sparkSession)), on, how
    )


def find_missing_rows(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the distinct rows of a materialized batch missing from a much larger history, using null-safe equality.

    An anti join can broadcast only the history side. Running a semi join first lets Spark broadcast
    a small batch instead, so the history is scanned but not shuffled.
    """
    join_conditions = [
        history_df[name].eqNullSafe(batch_df[name]) for name in batch_df.columns
    ]
    return batch_df.subtract(history_df.join(batch_df, join_conditions, "left_semi"))
