"""Test that sliced windows match native Spark windows regardless of slice boundaries."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boutframe.operators.ordered import OrderedGroups, number_rows, find_skewed_keys
from tests.helpers import assert_same_rows


def sample_rows(spark, group_sizes):
    rng = random.Random(0)
    keys = [key for key, size in group_sizes.items() for _ in range(size)]
    rows = [
        (key, time, rng.choice([None, None, -3, 1, 8]))
        for time, key in enumerate(rng.sample(keys, len(keys)))
    ]
    return spark.createDataFrame(rows, "key string, time int, value int").coalesce(2)


@pytest.mark.parametrize(
    "sizes",
    [{"hot": 200, None: 150, "a": 2, "b": 1}, {"shorter slices than the lag": 9}, {}],
    ids=["two hot keys", "tiny slices", "no rows"],
)
def test_sliced_windows_match_native_windows(spark, split_everything, sizes):
    df = sample_rows(spark, sizes)
    value_col = F.col("value")
    groups = OrderedGroups.of(df, "key", [F.desc("time")])
    assert (groups.sliced is not None) == bool(sizes)

    window = Window.partitionBy("key").orderBy(F.desc("time"))
    expected_df = df.withColumns(
        {
            f"value_lag{offset}": F.lag(value_col, offset).over(window)
            for offset in (1, 2, 3)
        }
        | {
            "total": F.sum(value_col).over(window),
            "peak": F.max(value_col).over(window),
        }
    )
    assert_same_rows(
        groups.with_lags("value", 3)
        .with_running_sums(total=value_col)
        .with_running_maxima(peak=value_col)
        .rows(),
        expected_df,
    )

    numbered_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy("key", F.desc("time")))
    )
    assert_same_rows(number_rows(df, "key", [F.desc("time")], "number"), numbered_df)


def test_only_groups_larger_than_an_average_partition_are_sliced(
    spark, split_everything
):
    df = sample_rows(
        spark, {"hot": 300, None: 200} | {f"key {i}": 10 for i in range(40)}
    )
    assert find_skewed_keys(df, "key") == ["hot", None]
    slice_counts = (
        OrderedGroups.of(df, "key", ["time"]).sliced.groupBy("_slice").count().collect()
    )
    assert max(size for _, size in slice_counts) <= 900 / 8
