"""Small steps on numpy and Arrow arrays that several operators take inside their tasks."""

import ctypes
import gc
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which any of the columns takes a new value, 0 included."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start, ..., start + length - 1``, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices of the items, each no larger than the limit plus its last item."""
    cuts = run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
    return (slice(start, stop) for start, stop in pairwise([*cuts, len(sizes)]))


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, without a copy, and the offsets at which each starts and the last ends."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = strings.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_rows(batch: pa.RecordBatch, *columns: str, step: int = 256) -> Iterator[tuple]:
    """The values of some columns row by row. Few rows at a time become Python objects, which keeps memory low."""
    for start in range(0, len(batch), step):
        yield from zip(
            *(batch[name].slice(start, step).to_pylist() for name in columns),
            strict=True,
        )


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def release_unused_memory() -> None:
    """Return freed memory to the system. A Python worker outlives its task, and would keep its peak while idle."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
