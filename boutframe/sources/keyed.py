"""Append-only tables that support key lookups without a full scan.

Each write is partitioned by the leading bits of the key's hash digest, using more bits for larger writes. Within a
partition, rows are sorted by the digest, which also has a Parquet Bloom filter. This lets Spark prune partitions,
skip row groups that lack the lookup keys, and read only a few pages from the remaining row groups.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from boutframe.operators.distinct import distinct_rows
from boutframe.operators.joins import find_missing_rows
from boutframe.schemas import Columns, to_ddl
from boutframe.scratch import materialize, releases_steps
from boutframe.sources import files
from boutframe.sources.store import AppendTable

MAX_BUCKET_BITS = 16
"""Limits each write to 65,536 partitions, which also bounds the size of the partition filter."""
MAX_PUSHED_KEYS = 10_000
"""Maximum number of digests to push down to Parquet. Larger lookups scan whole partitions."""


class KeyedTable(AppendTable):
    """An :class:`AppendTable` hash-partitioned by ``keys``, with about ``bucket_rows`` rows per partition."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        columns: Columns,
        keys: Sequence[str],
        bucket_rows: int = 1_000_000,
    ):
        super().__init__(spark, output_dir, name, columns)
        self.columns = columns
        self.keys = list(keys)
        self.bucket_rows = bucket_rows

    def candidates(self, lookup_keys: DataFrame) -> DataFrame:
        """Return all rows matching ``lookup_keys`` under null-safe equality. May include false positives."""
        level_dirs = [
            path
            for folder in self.folders()
            for path in files.find(self.spark, folder, "bits=*")
        ]
        bits_by_dir = {
            level_dir: int(level_dir.rpartition("=")[2]) for level_dir in level_dirs
        }
        digests_df = lookup_keys.select(self._digest()).distinct()
        if not bits_by_dir or not (
            digests := [digest for (digest,) in digests_df.take(MAX_PUSHED_KEYS + 1)]
        ):
            return self.spark.createDataFrame([], to_ddl(self.columns)).limit(0)

        max_bits = max(bits_by_dir.values())
        can_push_down = len(digests) <= MAX_PUSHED_KEYS
        if can_push_down:
            buckets = {digest % 2**64 >> 64 - max_bits for digest in digests}
        else:
            buckets = {
                bucket
                for (bucket,) in digests_df.select(_bucket_id(max_bits))
                .distinct()
                .collect()
            }

        def read_partitions(level_dir: str) -> DataFrame:
            reader = self.spark.read.schema(
                f"{to_ddl(self.columns)}, key_digest bigint, bucket int"
            )
            level_buckets = {
                bucket >> max_bits - bits_by_dir[level_dir] for bucket in buckets
            }
            return reader.parquet(files.literal_glob(level_dir)).filter(
                _is_in("bucket", level_buckets)
            )

        pruned_df = reduce(DataFrame.union, map(read_partitions, level_dirs))
        return (
            pruned_df.filter(_is_in("key_digest", digests))
            if can_push_down
            else pruned_df
        ).select(*self.columns)

    @releases_steps
    def append_new(
        self, rows: DataFrame, label: str = "", even_if_none: bool = False
    ) -> None:
        """Deduplicate the rows and append those not already in the table, using null-safe equality.

        If the table exists and no rows are new, the write is skipped. Set ``even_if_none`` to record the label anyway.
        """
        new_rows = distinct_rows(rows.select(*self.columns))
        if table_exists := self.exists():
            new_rows = materialize(
                find_missing_rows(self.candidates(new_rows), new_rows)
            )
        if even_if_none or not table_exists or not new_rows.isEmpty():
            self.append(new_rows, label)

    def _digest(self) -> Column:
        return F.xxhash64(
            *(F.col(key).cast(self.columns[key]) for key in self.keys)
        ).alias("key_digest")

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        row_count = rows.count()
        bits = min(
            MAX_BUCKET_BITS, (max(row_count - 1, 0) // self.bucket_rows).bit_length()
        )
        bucketed_df = rows.select("*", self._digest()).select(
            "*", F.lit(bits).alias("bits"), _bucket_id(bits)
        )
        bloom_filter_options = {
            "parquet.bloom.filter.enabled#key_digest": True,
            "parquet.bloom.filter.expected.ndv#key_digest": 1 + (row_count >> bits),
            "parquet.bloom.filter.fpp#key_digest": 0.01 / MAX_PUSHED_KEYS,
            "parquet.bloom.filter.max.bytes": 8 << 20,
        }
        # Rebalancing splits skewed partitions across tasks. Digests do not compress, so drop them before the
        # shuffle and recompute them afterwards.
        rebalanced_df = bucketed_df.drop("key_digest").hint("rebalance", "bucket")
        sorted_df = rebalanced_df.select("*", self._digest()).sortWithinPartitions(
            "bits", "bucket", "key_digest"
        )
        return sorted_df.write.options(**bloom_filter_options).partitionBy(
            "bits", "bucket"
        )


def _bucket_id(bits: int) -> Column:
    leading_bits = F.shiftrightunsigned(
        F.shiftrightunsigned("key_digest", 1), 63 - bits
    )  # Shifting by 64 is a no-op
    return leading_bits.cast("int").alias("bucket")


def _is_in(column: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate without the per-value JVM call that ``isin`` makes."""
    return F.expr(f"{column} IN ({', '.join(map(str, values))})")
