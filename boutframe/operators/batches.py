"""Limit Arrow batch sizes, since a Python worker retains the memory of the largest batch it has processed."""

from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SLICE_BYTES = 1 << 19

_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already configures a size.

    The setting is not restored, because plans only read it at execution time. It does not affect results.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def iter_slices(rows: _Rows) -> Iterator[_Rows]:
    """Yield consecutive slices small enough to convert to Python objects. An oversized row gets its own slice."""
    if len(rows) <= 1 or rows.nbytes <= _SLICE_BYTES:
        yield rows
    else:
        yield from iter_slices(rows[: len(rows) // 2])
        yield from iter_slices(rows[len(rows) // 2 :])
