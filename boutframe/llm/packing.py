"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations", ICML 2024).

Best-fit decreasing is sequential, but it depends only on lengths, and equal-length pieces are interchangeable. It
therefore runs once on the length histogram, placing equal-length pieces in bulk. Each piece is then assigned a
position from its rank among pieces of the same length. The result matches a single global pass over the corpus
rather than independent passes per shard, and the plan size depends only on the sequence length.
"""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, release_unused_memory
from boutframe.llm.corpus import select_document_texts, coalesce_splits, store
from boutframe.llm.tokens import Encoder, read_tokenizer
from boutframe.session import get_shuffle_partitions

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents, split those that are too long, and pack the pieces into as few sequences as possible.

    Returns the columns of :func:`split_into_pieces` plus ``sequence_id`` and ``offset``. Null or empty text encodes
    to just ``end_id``, and empty input returns no rows. See :func:`~boutframe.llm.corpus.select_document_texts` for
    how null ids, duplicate ids and extra columns are handled.
    """
    pieces = store(
        split_into_pieces(docs, tokenizer_path, sequence_length, end_id, with_ids)
    )
    if not with_ids:
        return assign_pieces_to_sequences(pieces, sequence_length)
    # Token ids dominate the row size, so keep them out of the sorts and on the streamed side of the hash join.
    assignments = store(
        assign_pieces_to_sequences(
            pieces.select("doc_id", "piece", "length"), sequence_length
        ).drop("length")
    )
    return pieces.join(assignments.hint("shuffle_hash"), ["doc_id", "piece"])


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise and split documents into ``(doc_id, piece, start, length, ids_crc32)`` rows, optionally with ``ids``.

    Only a document's last piece can be shorter than ``sequence_length``. The checksum is computed over the token
    ids as little-endian 32-bit integers, so a data loader can verify the ids it re-encodes.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )
    schema = (
        _PIECE_SCHEMA.append(pa.field("ids", pa.list_(pa.int32())))
        if with_ids
        else _PIECE_SCHEMA
    )

    def iter_pieces(doc_id: int, text_ids: np.ndarray) -> Iterator[tuple]:
        ids = np.append(text_ids, end_id).astype("<i4")
        for piece_index, start in enumerate(range(0, len(ids), sequence_length)):
            piece = ids[start : start + sequence_length]
            yield (doc_id, piece_index, start, len(piece), zlib.crc32(piece), piece)[
                : len(schema)
            ]

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            encoded = zip(
                batch["doc_id"].to_pylist(),
                encoder.encode_all(batch["text"]),
                strict=True,
            )
            yield to_record_batch(
                [
                    piece
                    for doc_id, ids in encoded
                    for piece in iter_pieces(doc_id, ids)
                ],
                schema,
            )
        del encoder
        release_unused_memory()

    return coalesce_splits(select_document_texts(docs)).mapInArrow(
        tokenise_and_split, from_arrow_schema(schema)
    )


def assign_pieces_to_sequences(pieces: DataFrame, sequence_length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a materialised DataFrame of ``(doc_id, piece, length)``.

    Sequence ids start at 0. Equal-length pieces are placed in a deterministic order derived from their ids.
    """
    spark = pieces.sparkSession
    # Lengths are skewed (a third of all pieces may share one), so salt each length into slices before ranking.
    salted = pieces.withColumn(
        "slice",
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(get_shuffle_partitions(spark))),
    )
    slice_counts = salted.groupBy("length", "slice").count()
    histogram = dict(pieces.groupBy("length").count().collect())
    plan_schema = pa.schema(dict.fromkeys(Placement._fields, pa.int64()))
    plan = to_record_batch(best_fit_decreasing(histogram, sequence_length), plan_schema)

    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    rank_in_slice = (
        F.row_number().over(
            Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
        )
        - 1
    )
    offsets = slice_counts.select("length", "slice", slice_offset.alias("earlier"))
    ranked = salted.join(offsets, ["length", "slice"]).withColumn(
        "rank", F.col("earlier") + rank_in_slice
    )

    with_plan = ranked.join(
        F.broadcast(spark.createDataFrame(pa.table(plan))), "length"
    )
    return with_plan.where("rank >= first_rank AND rank < first_rank + pieces").select(
        *pieces.columns,
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("filled + (rank - first_rank) % per_sequence * length").alias("offset"),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces with token ids into ``(sequence_id, ids, doc_ids, offsets)`` rows for training."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_parts)
    columns = (
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
    return sequences.selectExpr("sequence_id", *columns)


class Placement(NamedTuple):
    """A range of equal-length pieces distributed evenly over consecutive sequences with the same fill level."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    filled: int


class OpenSequences:
    """Ranges of sequence ids indexed by remaining capacity, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        if sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit range for ``length`` as ``(free_space, sequence_ids)``, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan from a length histogram, placing pieces longest first into the best-fit open sequence.

    A sequence that has just received a piece remains the best fit for the next equal-length piece, as long as it
    fits. Every sequence in a range therefore receives the same number of pieces, so the range is filled in one step.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens.")
    open_sequences = OpenSequences(capacity)
    num_sequences = 0
    plan = []
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = open_sequences.take_tightest(length)
            free_space, sequence_ids = best_fit or (
                capacity,
                range(num_sequences, num_sequences + remaining),
            )
            per_sequence = min(free_space // length, remaining)
            used = sequence_ids[: remaining // per_sequence]
            if best_fit:
                open_sequences.add(free_space, sequence_ids[len(used) :])
            else:
                num_sequences += len(used)
            open_sequences.add(free_space - per_sequence * length, used)
            plan.append(
                Placement(
                    length,
                    rank,
                    per_sequence * len(used),
                    used.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += per_sequence * len(used)
    return plan
