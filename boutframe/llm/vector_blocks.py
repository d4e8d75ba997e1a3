"""Integer vectors stored in Hilbert-ordered Parquet blocks, with zone maps for bounding inner products.

The Hilbert curve preserves locality, so a block of consecutive vectors has a small bounding box. Its zone map
stores the min and max of each dimension and of the label. Rows are range-partitioned into equal shards by curve
position and id, so even a vector that accounts for a third of the table is spread across many shards.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, get_string_buffers
from boutframe.llm.corpus import store
from boutframe.scratch import releases_steps

_ZONE_MAP_FIELDS = {
    "least": pa.binary(),
    "greatest": pa.binary(),
    "least_label": pa.int64(),
    "greatest_label": pa.int64(),
}
_CONTENT_FIELDS = {
    "vec_ids": pa.list_(pa.int64()),
    "labels": pa.list_(pa.int64()),
    "vectors": pa.binary(),
}
_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.int32()} | _ZONE_MAP_FIELDS | _CONTENT_FIELDS
)
_KEY_BITS = 128


class VectorEncoding(NamedTuple):
    """Fixed-length binary encoding of vectors, using the narrowest integer type that fits their values."""

    dimensions: int
    dtype: np.dtype

    def unpack(self, packed: pa.Array) -> np.ndarray:
        """Decode binary values into a matrix with one row per vector."""
        return (
            get_string_buffers(packed)[0].view(self.dtype).reshape(-1, self.dimensions)
        )


class BlockIndex(NamedTuple):
    """A materialized table with one row per ``(shard, block)``. Zone maps can be read without scanning vectors."""

    table: DataFrame
    shards: int
    packing: VectorEncoding

    def zone_maps(self) -> DataFrame:
        return self.table.select("shard", "block", *_ZONE_MAP_FIELDS)

    def blocks(self) -> DataFrame:
        return self.table.select("shard", "block", *_CONTENT_FIELDS)

    def rows(self) -> DataFrame:
        """Explode the blocks into one ``(shard, vec_id, label, vector)`` row per packed vector."""
        vector_bytes = self.packing.dimensions * self.packing.dtype.itemsize
        exploded = self.table.select("*", F.posexplode("vec_ids").alias("at", "vec_id"))
        vector_expr = (
            f"substring(vectors, at * {vector_bytes} + 1, {vector_bytes}) AS vector"
        )
        return exploded.selectExpr(
            "shard", "vec_id", "labels[at] AS label", vector_expr
        )


@releases_steps
def build_index(
    vectors: DataFrame, block_rows: int = 256, shard_rows: int = 65_536
) -> BlockIndex:
    """Index every row of a materialized ``(vec_id, label, vector)`` table. Shorter vectors are zero-padded."""
    values = vectors.select(F.posexplode("vector").alias("dimension", "value"))
    dimension_ranges = (
        values.groupBy("dimension").agg(F.min("value"), F.max("value")).collect()
    )
    _, mins, maxs = np.array(sorted(dimension_ranges) or [(0, 0, 0)], np.int64).T
    encoding = VectorEncoding(
        len(mins), np.min_scalar_type(-1 - max(-mins.min(), maxs.max()))
    )
    bits = min(8, max(2, _KEY_BITS // encoding.dimensions))

    def encode_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = np.zeros((len(batch), encoding.dimensions), encoding.dtype)
            has_value = (
                np.arange(encoding.dimensions)
                < batch["vector"].value_lengths().to_numpy()[:, None]
            )
            matrix[has_value] = batch["vector"].flatten().to_numpy()
            coords = np.clip(
                (matrix - mins) / (maxs - mins + 1) * (1 << bits), 0, (1 << bits) - 1
            )
            columns = {
                "position": hilbert_positions(coords.astype(np.uint8), bits),
                "vector": matrix,
            }
            packed = {
                name: pa.array([row.tobytes() for row in rows], pa.binary())
                for name, rows in columns.items()
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "label": batch["label"]} | packed
            )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, rows in enumerate(_rebatch(batches, block_rows)):
            matrix = encoding.unpack(rows["vector"])
            labels = rows["label"].to_numpy()
            zone_map = (
                matrix.min(axis=0).tobytes(),
                matrix.max(axis=0).tobytes(),
                labels.min(),
                labels.max(),
            )
            content = (rows["vec_id"].to_numpy(), labels, matrix.tobytes())
            yield to_record_batch(
                [(TaskContext.get().partitionId(), block_id, *zone_map, *content)],
                _BLOCK_SCHEMA,
            )

    encoded = store(
        vectors.mapInArrow(
            encode_vectors, "vec_id long, label long, position binary, vector binary"
        )
    )
    num_shards = max(
        vectors.sparkSession.sparkContext.defaultParallelism,
        ceil(encoded.count() / shard_rows),
    )
    ordered = encoded.repartitionByRange(
        num_shards, "position", "vec_id"
    ).sortWithinPartitions("position", "vec_id")
    table = store(
        ordered.drop("position").mapInArrow(
            build_blocks, from_arrow_schema(_BLOCK_SCHEMA)
        )
    )
    return BlockIndex(table, (table.agg(F.max("shard")).first()[0] or 0) + 1, encoding)


def hilbert_positions(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as right-padded big-endian bytes.

    Follows Skilling, "Programming the Hilbert curve" (2004): from the most significant bit down, each axis either
    reflects the first axis or swaps its lower bits with it. The interleaved bits then form a Gray code.
    """
    axes = coords.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << bit) - 1)
        for axis in axes:
            should_reflect = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(should_reflect, low_mask, swap_mask)
    gray_code = np.concatenate([axes >> bit & 1 for bit in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)


def score_bounds(
    anchors: np.ndarray, mins: np.ndarray, maxs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each anchor's inner product with any vector in each bounding box."""
    anchors, mins, maxs = (
        matrix.astype(np.float64) for matrix in (anchors, mins, maxs)
    )
    rounding_margin = 2.0**-50 * anchors.shape[1] * np.maximum(-mins, maxs)
    midpoint = anchors @ ((mins + maxs) / 2).T
    radius = np.abs(anchors) @ ((maxs - mins) / 2 + rounding_margin).T
    return midpoint - radius, midpoint + radius


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products. Inputs of up to 16 bits use float64, which is exact and much faster."""
    exact_dtype = np.float64 if anchors.itemsize <= 2 else np.int64
    return (anchors.astype(exact_dtype) @ candidates.astype(exact_dtype).T).astype(
        np.int64
    )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of exactly ``batch_size``. The last batch may be smaller."""
    remainder = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        aligned_end = len(rows) - len(rows) % batch_size
        yield from (
            rows.slice(start, batch_size) for start in range(0, aligned_end, batch_size)
        )
        remainder = [rows.slice(aligned_end)] if aligned_end < len(rows) else []
    yield from remainder
