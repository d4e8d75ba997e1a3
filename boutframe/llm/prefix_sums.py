"""Prefix sums within groups of any size, from a single row to the whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.llm.corpus import store
from boutframe.session import get_shuffle_partitions


def with_prefix_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    **value_cols: Column
) -> DataFrame:
    """Add a column per keyword argument with its exclusive prefix sum within the group.

    Summing a literal 1 gives zero-based row numbers. The input is scanned twice, so it should be materialised. Null
    keys form their own group, and with no ``group_cols`` the whole table is one group. ``order`` must have no ties.

    Rows are range-partitioned evenly by group and order, and each partition is summed independently. Only its first
    group can continue from an earlier partition, so at most one carry per partition is broadcast.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Range boundaries are sampled, so materialise the partitions to keep both reads and any task retries consistent.
    partitioned = store(
        rows.repartitionByRange(num_partitions, *group_cols, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keyed = partitioned.withColumn(
        "_group", F.struct(F.lit(0).alias("_all"), *group_cols)
    )

    preceding_ranges = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = F.struct(
        *(F.sum(name).over(preceding_ranges).alias(name) for name in value_cols)
    )
    carries = (
        keyed.groupBy("_group", "_range")
        .agg(*(F.sum(value).alias(name) for name, value in value_cols.items()))
        .select(
            "_group",
            "_range",
            F.when(F.count("*").over(preceding_ranges) > 0, carry).alias("_carry"),
        )
        .filter("_carry IS NOT NULL")
    )
    preceding_rows = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = {
        name: F.zeroifnull(F.col("_carry")[name])
        + F.zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in value_cols.items()
    }
    with_carries = keyed.repartitionById(num_partitions, "_range").join(
        F.broadcast(carries), ["_group", "_range"], "left"
    )
    return with_carries.select(
        *rows.columns, *(total.alias(name) for name, total in prefix_sums.items())
    )
