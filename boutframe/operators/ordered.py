"""Skew-tolerant lags and running aggregates.

A window function processes each group in a single task, so one skewed key can stall the job. Skewed groups are
therefore range-partitioned into consecutive slices. Each slice evaluates the window independently and combines
the result with a small carry-over state from the preceding slices. All other groups use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boutframe.scratch import materialize
from boutframe.session import MAX_GROUP_ROWS, get_shuffle_partitions, get_size_limit


def find_skewed_keys(df: DataFrame, key: str, sizes: DataFrame | None = None) -> list:
    """Return the keys, including null, with more rows than the configured limit and the average shuffle partition.

    There are fewer skewed keys than shuffle partitions, so only that many of the largest groups are collected.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    large_key = F.when(
        F.col("count") > get_size_limit(spark, MAX_GROUP_ROWS), F.struct(key)
    )
    sizes = df.groupBy(key).count() if sizes is None else sizes
    group_sizes_df = sizes.groupBy(large_key.alias("large")).agg(
        F.sum("count").alias("size")
    )
    groups = group_sizes_df.orderBy(F.desc("size")).take(
        num_partitions + 1
    )  # all small groups share one row
    total_rows = sum(size for _, size in groups)
    return [
        large_key[key]
        for large_key, size in groups
        if large_key is not None and size * num_partitions > total_rows
    ]


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame grouped by one key column and ordered within each group.

    Create it with :meth:`of`, add columns with the ``with_`` methods, and get the result with :meth:`rows`.
    """

    key: str
    order: Sequence[Column | str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[Column | str],
        sizes: DataFrame | None = None,
    ) -> Self:
        """Group ``df`` by ``key``. ``order`` must have no ties within a group, and ``df`` is scanned more than once.

        Pass the precomputed ``count`` per key as ``sizes`` to save one scan.
        """
        skewed_keys = find_skewed_keys(df, key, sizes)
        if not skewed_keys:
            return cls(key, order, df)
        non_null_keys = [value for value in skewed_keys if value is not None]
        is_skewed = F.when(F.isnull(key), None in skewed_keys).otherwise(
            F.col(key).isin(non_null_keys)
        )
        sorted_df = (
            df.filter(is_skewed)
            .repartitionByRange(get_shuffle_partitions(df.sparkSession), key, *order)
            .sortWithinPartitions(key, *order)
            .withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_place": F.monotonically_increasing_id(),
                }
            )
        )
        # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
        return cls(key, order, df.filter(~is_skewed), materialize(sorted_df))

    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop("_slice", "_place"))

    def rows_with_table_sums(
        self, totals: DataFrame | None = None, **exprs: Column
    ) -> DataFrame:
        """Return the rows with global running sums in key order, nulls first. Summing 1 gives row numbers.

        Each group's running sum is offset by the total of all preceding keys. Only the group totals are
        processed in a single task and broadcast, so the key must have bounded cardinality, such as a date.
        Pass precomputed ``totals`` to save one scan.
        """
        preceding_window = Window.orderBy(self.key).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_cols = [
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
            for name in exprs
        ]
        if totals is None:
            totals = (
                self.rows()
                .groupBy(self.key)
                .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
            )
        offsets_df = totals.select(
            F.col(self.key).alias("_group"), F.struct(*offset_cols).alias("_offset")
        )
        return (
            self.with_running_sums(**exprs)
            .rows()
            .join(F.broadcast(offsets_df), F.col(self.key).eqNullSafe(F.col("_group")))
            .withColumns({name: F.col("_offset")[name] + F.col(name) for name in exprs})
            .drop(*offsets_df.columns)
        )

    def with_lags(self, column: str, max_lag: int = 1) -> Self:
        """Add ``{column}_lag1`` through ``{column}_lag{max_lag}``, the column's lagged values within each group."""
        lag_offsets = {
            f"{column}_lag{offset}": offset for offset in range(1, max_lag + 1)
        }
        group_window = self._in_group()
        whole_df = self.whole.withColumns(
            {
                name: F.lag(column, n).over(group_window)
                for name, n in lag_offsets.items()
            }
        )
        if self.sliced is None:
            return replace(self, whole=whole_df)

        desc_window = Window.partitionBy(self.key, "_slice").orderBy(F.desc("_place"))
        tails_df = self.sliced.withColumn(
            "_rank", F.row_number().over(desc_window)
        ).filter(F.col("_rank") <= max_lag)
        tail_window = Window.partitionBy(self.key).orderBy("_place")
        carry_df = tails_df.withColumns(
            {
                "_carry": F.array(
                    *(F.lag(column, n).over(tail_window) for n in range(max_lag))
                ),
                "_next_slice": F.lead("_slice").over(tail_window),
            }
        ).filter(F.col("_rank") == 1)

        slice_window = self._in_slice()
        row_num = F.row_number().over(slice_window)
        lag_cols = {
            name: F.when(row_num > n, F.lag(column, n).over(slice_window)).otherwise(
                F.get("_carry", n - row_num)
            )
            for name, n in lag_offsets.items()
        }
        return replace(
            self, whole=whole_df, sliced=self._continue_slices(carry_df, lag_cols)
        )

    def with_running_sums(self, **exprs: Column) -> Self:
        """Add a per-group running sum of each named expression, including the current row."""
        return self._with_running(F.sum, lambda a, b: F.coalesce(a + b, a, b), exprs)

    def with_running_maxima(self, **exprs: Column) -> Self:
        """Add a per-group running maximum of each named expression, including the current row."""
        return self._with_running(F.max, F.greatest, exprs)

    def _with_running(
        self,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        exprs: dict[str, Column],
    ) -> Self:
        group_window = _cumulative_window(self._in_group())
        whole_df = self.whole.withColumns(
            {name: aggregate(expr).over(group_window) for name, expr in exprs.items()}
        )
        if self.sliced is None:
            return replace(self, whole=whole_df)

        carry_window = Window.partitionBy(self.key).orderBy("_slice")
        carry = F.struct(
            *(
                aggregate(name).over(_cumulative_window(carry_window)).alias(name)
                for name in exprs
            )
        )
        carry_df = (
            self.sliced.groupBy(self.key, "_slice")
            .agg(*(aggregate(expr).alias(name) for name, expr in exprs.items()))
            .withColumns(
                {"_carry": carry, "_next_slice": F.lead("_slice").over(carry_window)}
            )
        )
        slice_window = _cumulative_window(self._in_slice())
        running_cols = {
            name: combine(F.col("_carry")[name], aggregate(expr).over(slice_window))
            for name, expr in exprs.items()
        }
        return replace(
            self, whole=whole_df, sliced=self._continue_slices(carry_df, running_cols)
        )

    def _continue_slices(
        self, carry_df: DataFrame, columns: dict[str, Column]
    ) -> DataFrame:
        """Add columns that may reference ``_carry``, the state carried over from the group's previous slice."""
        # Each slice boundary splits at most one group, so there is at most one row per shuffle partition.
        state_df = carry_df.filter(F.col("_next_slice").isNotNull()).select(
            F.col(self.key).alias("_group"), "_next_slice", "_carry"
        )
        join_cond = F.col(self.key).eqNullSafe(F.col("_group")) & (
            F.col("_slice") == F.col("_next_slice")
        )
        # Repartition explicitly: rows with the same key compress so well that AQE would coalesce the slices.
        sliced_df = self.sliced.repartition(
            get_shuffle_partitions(state_df.sparkSession), self.key, "_slice"
        )
        return (
            sliced_df.join(F.broadcast(state_df), join_cond, "left")
            .withColumns(columns)
            .drop(*state_df.columns)
        )

    def _in_group(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(*self.order)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, "_slice").orderBy("_place")


def number_rows(
    df: DataFrame, key: str, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by a bounded-cardinality ``key`` (nulls first), then ``order``."""
    sizes = materialize(df.groupBy(key).count())
    return OrderedGroups.of(df, key, order, sizes).rows_with_table_sums(
        sizes.toDF(key, name), **{name: F.lit(1)}
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
