"""Exact substring deduplication with sharded suffix arrays, built only over text that may contain duplicates.

1. Select an anchor for every window of ``min_bytes``: a content-defined substring (a mod-minimizer; Groot Koerkamp
   and Pibiri, WABI 2024). Identical windows have identical anchors, and adjacent windows usually share one.
2. Drop windows whose anchor occurs only once, since they cannot repeat. Shard the rest by the first document that
   contains their anchor. This co-locates all copies of a window and keeps a copied passage in one segment.
3. Deduplicate identical segments. Re-split shards that still have too many bytes or segments using longer anchors,
   up to whole windows, so the size of a task stays bounded however common a passage is.
4. Find the maximal repeats and all their occurrences with each shard's enhanced suffix array.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import (
    to_record_batch,
    get_string_buffers,
    iter_rows,
    run_starts,
)
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    repartition_if_small,
    store,
)
from boutframe.llm.suffix_array import EnhancedSuffixArray, sliding_uint64_view
from boutframe.operators.joins import lookup
from boutframe.scratch import release, releases_steps
from boutframe.session import get_shuffle_partitions

_WINDOWS_PER_BATCH = 1 << 16
_BYTES_PER_SUFFIX_ARRAY = (
    1 << 17
)  # small shards share a suffix array, up to about this size
_SEGMENTS_PER_SHARD = 2_048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


class _Shards(NamedTuple):
    distinct: DataFrame
    """``(shard, digest, doc_id, start, copies, bytes)``: the first occurrence of each distinct segment."""
    places: DataFrame
    """``(digest, doc_id, start, length)``: all occurrences of these segments, unique on ``(doc_id, start)``."""


@releases_steps
def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, n_bytes, spans, kept)`` for every document.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also starts in a document
    with a smaller id, or earlier in the same document. ``spans`` holds the maximal removed ranges. ``kept`` is
    binary because a range may end inside a multi-byte character. Null text is treated as empty, and empty input
    returns no rows. See :func:`~boutframe.llm.corpus.select_document_texts` for the handling of null ids, duplicate
    ids and extra columns. ``shard_bytes`` only affects the plan; a task needs about 60 times that much memory.
    """
    texts = _select_binary_texts(docs)
    passes = _build_shards(texts, min_bytes, shard_bytes)
    spans = reduce(
        DataFrame.union, (_find_duplicate_spans(shards, min_bytes) for shards in passes)
    )
    sorted_spans = spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS spans")
    )
    # No two spans share a window, so sorting by start also sorts by end.
    merged_spans = _merge_adjacent(
        "spans", "{0}.end >= {1}.start", "head.start, tail.end"
    )
    spans_by_doc = store(sorted_spans.withColumn("spans", merged_spans))
    texts_with_spans = join_with_auto_broadcast(texts, spans_by_doc, how="left")
    return texts_with_spans.mapInArrow(
        _remove_spans, from_arrow_schema(_CLEANED_SCHEMA)
    )


@releases_steps
def repeat_groups(
    docs: DataFrame, min_bytes: int = 100, shard_bytes: int = 3 << 20
) -> DataFrame:
    """Return ``(first_doc_id, first_start, length, doc_id, start)`` for every occurrence of each maximal repeat.

    A group is keyed by its first occurrence and its length in bytes. Repeats are maximal within a shard: a passage
    that spans shards, for example because part of it occurs in an even earlier document, is reported as a chain
    of overlapping groups. Input edge cases are handled as in :func:`remove_repeats`.
    """

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, suffix_array in _build_suffix_arrays(batches):
            for length, positions in _iter_repeat_occurrences(
                suffix_array, segments["copies"].to_numpy(), min_bytes
            ):
                segment_idx, offsets = suffix_array.locate(np.sort(positions))
                first_occurrence = (
                    segments["doc_id"][segment_idx[0]].as_py(),
                    segments["start"][segment_idx[0]].as_py() + offsets[0],
                )
                key_arrays = [
                    np.full(len(offsets), value, np.int64)
                    for value in (*first_occurrence, length)
                ]
                yield pa.record_batch(
                    [*key_arrays, segments["digest"].take(segment_idx), offsets],
                    [*key_cols, "digest", "offset"],
                )

    key_cols = ["first_doc_id", "first_start", "length"]
    schema = (
        "first_doc_id long, first_start long, length long, digest binary, offset long"
    )
    occurrences_by_pass = (
        _partition_and_sort_by_shard(shards.distinct)
        .mapInArrow(find_occurrences, schema)
        .join(shards.places.drop("length"), "digest")
        for shards in _build_shards(_select_binary_texts(docs), min_bytes, shard_bytes)
    )
    return reduce(DataFrame.union, occurrences_by_pass).select(
        *key_cols, "doc_id", (F.col("start") + F.col("offset")).alias("start")
    )


def _select_binary_texts(docs: DataFrame) -> DataFrame:
    return select_document_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )


def _build_shards(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> Iterator[_Shards]:
    """Yield one set of size-bounded shards per pass, with all copies of a window in the same shard."""
    if min_bytes < 9:
        raise ValueError("A repeat must have at least 9 bytes.")
    num_candidates = (min_bytes - 7) // 2
    segments = _shard_segments_by_first_document(texts, min_bytes, num_candidates)
    max_segments = None
    while True:
        segments = store(
            segments.withColumns(
                {"digest": F.unhex(F.sha2("bytes", 256)), "length": F.length("bytes")}
            )
        )
        first_occurrence = F.min(F.struct("doc_id", "start")).alias("first")
        content = F.any_value("bytes").alias("bytes")
        groups = segments.groupBy("shard", "digest").agg(
            first_occurrence, F.count("*").alias("copies"), content
        )
        distinct_segments = store(
            groups.select("shard", "digest", "first.*", "copies", "bytes")
        )
        occurrences = segments.drop("bytes")
        shard_sizes = distinct_segments.groupBy("shard").agg(
            F.sum(F.length("bytes")).alias("size"), F.count("*").alias("stretches")
        )
        # Splitting multiplies a shard's rows, and does not reduce skew if the shard is smaller than an average partition.
        if max_segments is None:
            max_segments = max(
                _SEGMENTS_PER_SHARD,
                distinct_segments.count() // get_shuffle_partitions(texts.sparkSession),
            )
        is_oversized = (F.col("size") > max(shard_bytes, min_bytes)) | (
            F.col("stretches") > max_segments
        )
        oversized = store(shard_sizes.where(is_oversized).select("shard"))
        if oversized.isEmpty():
            yield _Shards(distinct_segments, occurrences.drop("shard"))
            return
        if num_candidates == 0:
            raise RuntimeError(
                "Different windows have the same 64-bit anchor, and fill more than a shard."
            )
        distinct_segments, occurrences = (
            join_with_auto_broadcast(df, oversized, "shard", "left_anti")
            for df in (distinct_segments, occurrences)
        )
        yield _Shards(distinct_segments, occurrences.drop("shard"))
        num_candidates //= 3
        segments = _shard_segments_by_anchor(
            join_with_auto_broadcast(segments, oversized, "shard", "left_semi"),
            min_bytes,
            max(num_candidates, 1),
        )


def _shard_segments_by_first_document(
    texts: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    """Return ``(shard, doc_id, start, bytes)`` for runs of windows with repeated anchors. Only anchors are shuffled."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx, runs in _iter_anchor_runs(
                batch["bytes"], min_bytes, num_candidates
            ):
                yield pa.record_batch({"doc_id": batch["doc_id"].take(row_idx)} | runs)

    anchors = store(
        repartition_if_small(texts).mapInArrow(
            extract_anchors,
            "doc_id long, anchor long, start int, windows int, picks int",
        )
    )
    # Include the offset bucket in the shard key to spread a very long first document across shards.
    shard_key = F.xxhash64(
        F.min("doc_id"), F.expr(f"min(start) div {_WINDOWS_PER_BATCH}")
    ).alias("shard")
    repeated_anchors = (
        anchors.groupBy("anchor")
        .agg(shard_key, F.sum("picks").alias("picks"))
        .where("picks > 1")
        .drop("picks")
    )
    run = F.struct("start", (F.col("start") + F.col("windows")).alias("stop"), "shard")
    runs = (
        lookup(anchors, repeated_anchors, "anchor")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(run)).alias("runs"))
    )
    merged_runs = _merge_adjacent(
        "runs",
        "{0}.stop = {1}.start AND {0}.shard = {1}.shard",
        "head.shard, head.start, tail.stop",
    )
    candidate_docs = join_with_auto_broadcast(
        texts, store(runs.select("doc_id", merged_runs.alias("stretches")))
    )
    release(anchors)
    content_expr = (
        f"substring(bytes, start + 1, stop - start + {min_bytes - 1}) AS bytes"
    )
    segments = candidate_docs.select("doc_id", "bytes", F.inline("stretches"))
    return segments.selectExpr(
        "shard", "doc_id", "bigint(start) AS start", content_expr
    )


def _merge_adjacent(array_col: str, merge_condition: str, fields: str) -> Column:
    """Merge runs of consecutive array elements into structs of ``fields``.

    ``merge_condition`` is a SQL template over an element ``{0}`` and its successor ``{1}``. ``fields`` refers to
    the first and last elements of a run as ``head`` and ``tail``.
    """
    conditions = (
        merge_condition.format(
            f"get({array_col}, {idx})", f"get({array_col}, {idx} + 1)"
        )
        for idx in ("i - 1", "i")
    )
    heads, tails = (
        f"filter({array_col}, (item, i) -> ({condition}) IS NOT TRUE)"
        for condition in conditions
    )
    return F.expr(f"zip_with({heads}, {tails}, (head, tail) -> struct({fields}))")


def _shard_segments_by_anchor(
    segments: DataFrame, min_bytes: int, num_candidates: int
) -> DataFrame:
    """Split segments into runs of windows that share an anchor, using the anchor as the shard key."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_string_buffers(batch["bytes"])
            for row_idx, runs in _iter_anchor_runs(
                batch["bytes"], min_bytes, num_candidates
            ):
                starts = offsets[row_idx] + runs["start"]
                lengths = runs["windows"] + min_bytes - 1
                bounds = zip(starts.tolist(), lengths.tolist(), strict=True)
                subsegments = pa.array(
                    [
                        data[start : start + length].tobytes()
                        for start, length in bounds
                    ],
                    pa.binary(),
                )
                locations = {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "start": batch["start"].to_numpy()[row_idx] + runs["start"],
                }
                yield pa.record_batch(
                    {"shard": runs["anchor"]} | locations | {"bytes": subsegments}
                )

    schema = "shard long, doc_id long, start long, bytes binary"
    return segments.select("doc_id", "start", "bytes").mapInArrow(
        split_segments, schema
    )


def _iter_anchor_runs(
    texts: pa.Array, min_bytes: int, num_candidates: int
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray]]]:
    """Yield row indices and ``(anchor, start, windows, picks)`` for runs of windows with the same anchor.

    ``picks`` counts the anchor's positions within a run, which can exceed one in periodic text. With a single
    candidate position, the anchor is the whole window and each run contains one window.
    """
    data, offsets = get_string_buffers(texts)
    stops = offsets[1:] - min_bytes + 1
    boundaries = np.union1d(offsets, stops)
    for batch_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_BATCH):
        ngrams = sliding_uint64_view(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + min_bytes - 1]
        )
        anchor_starts = _pick_anchors(ngrams, min_bytes, num_candidates)
        boundary_slice = slice(
            *np.searchsorted(
                boundaries, (batch_start, batch_start + len(anchor_starts))
            )
        )
        splits = np.union1d(
            run_starts(anchor_starts), boundaries[boundary_slice] - batch_start
        )
        window_counts = np.diff(splits, append=len(anchor_starts))
        row_idx = np.searchsorted(offsets, batch_start + splits, "right") - 1
        in_bounds = batch_start + splits < stops[row_idx]
        if not in_bounds.any():
            continue
        splits = splits[in_bounds]
        window_counts = window_counts[in_bounds]
        row_idx = row_idx[in_bounds]
        anchor_hashes = _hash_substrings(
            ngrams, anchor_starts[splits], min_bytes - num_candidates + 1
        )
        run_start_idx = (
            run_starts(row_idx, anchor_hashes)
            if num_candidates > 1
            else np.arange(len(row_idx))
        )
        run_columns = {
            "start": (batch_start + splits - offsets[row_idx])[run_start_idx],
            "windows": np.add.reduceat(window_counts, run_start_idx),
            "picks": np.diff(run_start_idx, append=len(row_idx)),
        }
        yield row_idx[run_start_idx], {"anchor": anchor_hashes[run_start_idx]} | {
            name: values.astype(np.int32) for name, values in run_columns.items()
        }


def _pick_anchors(
    ngrams: np.ndarray, min_bytes: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor position, at the offset of its minimum-hash 8-gram modulo ``num_candidates``."""
    num_windows = len(ngrams) - (min_bytes - 8)
    ngrams_per_window = (min_bytes - 7) // num_candidates * num_candidates
    min_hashes = ngrams * _HASH_MULTIPLIER
    min_hashes.view(np.uint32)[::2] = np.arange(len(ngrams))
    covered = 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    starts = np.arange(num_windows, dtype=np.int32)
    offsets = min_hashes.view(np.int32)[: 2 * num_windows : 2] - starts
    return starts + offsets - offsets // num_candidates * num_candidates


def _hash_substrings(ngrams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        hashes = (hashes ^ ngrams[starts + offset]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes.view(np.int64)


def _partition_and_sort_by_shard(segments: DataFrame) -> DataFrame:
    num_partitions = get_shuffle_partitions(segments.sparkSession)
    return segments.repartition(num_partitions, "shard").sortWithinPartitions(
        "shard", "doc_id", "start"
    )


def _build_suffix_arrays(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, EnhancedSuffixArray]]:
    """Build a suffix array for each group of whole shards. Positions within a shard follow corpus order."""
    columns = ("digest", "doc_id", "start", "copies")

    def build_index(rows: list[tuple]) -> tuple[pa.RecordBatch, EnhancedSuffixArray]:
        _, texts, *values = zip(*rows, strict=True)
        return pa.record_batch(
            [pa.array(column) for column in values], columns
        ), EnhancedSuffixArray(texts)

    buffered_rows, buffered_bytes = [], 0
    rows = (
        row for batch in batches for row in iter_rows(batch, "shard", "bytes", *columns)
    )
    for _, shard_rows in groupby(rows, itemgetter(0)):
        for row in shard_rows:
            buffered_rows.append(row)
            buffered_bytes += len(row[1])
        if buffered_bytes >= _BYTES_PER_SUFFIX_ARRAY:
            yield build_index(buffered_rows)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield build_index(buffered_rows)


def _iter_repeat_occurrences(
    suffix_array: EnhancedSuffixArray, copies: np.ndarray, min_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the length and positions of each maximal repeat, including duplicated segments with no other match."""
    lengths = np.diff(suffix_array.starts, append=len(suffix_array.data)) - 1
    duplicated_segments = set(
        zip(
            lengths[copies > 1].tolist(),
            suffix_array.starts[copies > 1].tolist(),
            strict=True,
        )
    )
    for repeat in suffix_array.maximal_repeats(min_bytes):
        positions = suffix_array.suffixes[repeat.low : repeat.high]
        duplicated_segments.difference_update(
            (repeat.length, position) for position in positions.tolist()
        )
        yield repeat.length, positions
    yield from ((length, np.array([start])) for length, start in duplicated_segments)


def _find_duplicate_spans(shards: _Shards, min_bytes: int) -> DataFrame:
    """Return ``(doc_id, start, end)`` spans covering all but the first occurrence of each maximal repeat."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, suffix_array in _build_suffix_arrays(batches):
            ends = np.zeros(len(suffix_array.data), np.int32)
            for repeat in suffix_array.maximal_repeats(min_bytes):
                # The other occurrences within a child are covered by that child's longer repeat.
                for position in sorted(repeat.child_firsts)[1:]:
                    ends[position] = position + repeat.length
            is_covered = np.maximum.accumulate(ends) > np.arange(len(ends))
            starts, stops = (
                np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
            )
            segment_idx, offsets = suffix_array.locate(starts)
            doc_offsets = segments["start"].to_numpy()[segment_idx] + offsets
            doc_ids = segments["doc_id"].take(segment_idx)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": doc_offsets,
                    "end": doc_offsets + stops - starts,
                }
            )

    first_copy_spans = _partition_and_sort_by_shard(shards.distinct).mapInArrow(
        find_spans, "doc_id long, start long, end long"
    )
    # Join on (doc_id, start) to avoid skew: joining on the digest would send all copies of a segment to one task.
    later_copies = shards.places.join(shards.distinct, ["doc_id", "start"], "left_anti")
    return first_copy_spans.union(
        later_copies.selectExpr("doc_id", "start", "start + length")
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def clean_document(
        doc_id: int, text: bytes, spans: list[dict[str, int]] | None
    ) -> tuple:
        removed_ranges = [(span["start"], span["end"]) for span in spans or ()]
        retained_ranges = zip(
            [0, *(end for _, end in removed_ranges)],
            [*(start for start, _ in removed_ranges), len(text)],
            strict=True,
        )
        return (
            doc_id,
            len(text),
            removed_ranges,
            b"".join(text[start:end] for start, end in retained_ranges),
        )

    for batch in batches:
        for chunk in pa.table(batch).to_batches(1000):
            yield to_record_batch(
                [
                    clean_document(*row)
                    for row in iter_rows(chunk, "doc_id", "bytes", "spans")
                ],
                _CLEANED_SCHEMA,
            )
