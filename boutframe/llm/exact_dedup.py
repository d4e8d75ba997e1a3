"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, and a sort assigns equal blocks the same integer id (their ``name``). Adjacent
ids are then repeatedly paired and assigned new ids, until each text has a single id. Ids are assigned by comparing
contents, so different texts never collide, and no shuffled row is larger than a block, regardless of text length.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.llm.arrays import get_string_buffers, concat_ranges
from boutframe.llm.corpus import select_document_texts, store
from boutframe.operators.joins import lookup

_RANK_BITS = 40


def exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept)`` for every document, keeping the largest id among duplicates.

    Null text is treated as an empty string, and empty input returns no rows. See
    :func:`~boutframe.llm.corpus.select_document_texts` for the handling of null ids, duplicate ids and extra columns.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return lookup(content_ids, groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", is_kept
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return ``(doc_id, level, name)``. Documents share a ``(level, name)`` if and only if their texts are equal."""
    symbols = _split_into_blocks(select_document_texts(docs), block_bytes)
    ranked_blocks = _rank_symbols(symbols)
    max_blocks = ranked_blocks.agg(F.max("symbols")).first()[0] or 1
    levels = [ranked_blocks]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(
            _rank_symbols(_pair_adjacent_symbols(levels[-1].filter("symbols > 1")))
        )
    content_ids_by_level = (
        level_df.filter("symbols = 1").select(
            "doc_id", F.lit(level).alias("level"), "name"
        )
        for level, level_df in enumerate(levels)
    )
    return reduce(DataFrame.union, content_ids_by_level)


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``(doc_id, place, symbols, symbol)``: block index, block count and bytes. Empty text has one block."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_string_buffers(batch["text"])
            block_counts = np.maximum(1, -(-np.diff(offsets) // block_bytes))
            row_indices = np.repeat(np.arange(len(batch)), block_counts)
            block_indices = concat_ranges(np.zeros_like(block_counts), block_counts)
            block_offsets = np.append(
                offsets[row_indices] + block_indices * block_bytes, len(data)
            )
            blocks = pa.Array.from_buffers(
                pa.large_binary(),
                len(row_indices),
                [None, pa.py_buffer(block_offsets), pa.py_buffer(data)],
            )
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "place": block_indices,
                "symbols": block_counts[row_indices],
            }
            yield pa.record_batch(columns | {"symbol": blocks.cast(pa.binary())})

    return texts.mapInArrow(
        split_batches, "doc_id long, place long, symbols long, symbol binary"
    )


def _pair_adjacent_symbols(ranked_symbols: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's symbols. A trailing unpaired id forms its own symbol."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    next_level_cols = (
        F.expr("place div 2").alias("place"),
        F.expr("(symbols + 1) div 2").alias("symbols"),
    )
    return ranked_symbols.groupBy("doc_id", *next_level_cols).agg(
        F.concat_ws(",", left, right).cast("binary").alias("symbol")
    )


def _rank_symbols(symbols: DataFrame) -> DataFrame:
    """Replace ``symbol`` with ``name``, its rank in a single distributed sort.

    The hash is used only for partitioning and ordering. The range key includes ``doc_id`` to avoid skew: copies of a
    very frequent symbol are spread across adjacent partitions, and their ranks are reconciled afterwards.
    """
    sorted_symbols = (
        symbols.withColumn("route", F.xxhash64("symbol"))
        .repartitionByRange("route", "doc_id", "place")
        .sortWithinPartitions("route", "symbol")
    )
    schema = "doc_id long, place long, symbols long, name long, edge binary"
    ranked = store(sorted_symbols.mapInArrow(_rank_partition, schema))
    boundary_symbols = (
        ranked.filter("edge IS NOT NULL")
        .groupBy("edge")
        .agg(F.collect_set("name").alias("names"))
    )
    # Safe to broadcast: only symbols at partition boundaries are included, so their number does not grow with the data.
    rank_mapping = boundary_symbols.filter("size(names) > 1").selectExpr(
        "explode(names) AS name", "array_min(names) AS first"
    )
    reconciled = ranked.filter("edge IS NULL").join(
        F.broadcast(store(rank_mapping)), "name", "left"
    )
    return reconciled.select(
        "doc_id", "place", "symbols", F.coalesce("first", "name").alias("name")
    )


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank a sorted partition's symbols, then emit a boundary row for each symbol with its first or last hash."""
    last_rank = TaskContext.get().partitionId() << _RANK_BITS
    last_symbol, first_hash = None, None
    boundary_symbols: dict[int, dict[int, bytes]] = {}
    for batch in filter(len, batches):
        symbols, hashes = batch["symbol"], batch["route"].to_numpy()
        differs_from_previous = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_new = np.append(symbols[0].as_py() != last_symbol, differs_from_previous)
        ranks = last_rank + np.cumsum(is_new)
        last_rank = int(ranks[-1])
        last_symbol = symbols[-1].as_py()
        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_symbols = {
            symbol_hash: boundary_symbols.get(symbol_hash, {})
            for symbol_hash in (first_hash, hashes[-1])
        }
        for i in np.flatnonzero(is_new & np.isin(hashes, list(boundary_symbols))):
            boundary_symbols[hashes[i]][int(ranks[i])] = symbols[i].as_py()
        passthrough_cols = {
            column: batch[column] for column in ("doc_id", "place", "symbols")
        }
        yield pa.record_batch(
            passthrough_cols
            | {"name": ranks, "edge": pa.nulls(len(batch), pa.binary())}
        )
    for symbols_by_rank in boundary_symbols.values():
        null_cols = dict.fromkeys(
            ("doc_id", "place", "symbols"), pa.nulls(len(symbols_by_rank), pa.int64())
        )
        yield pa.record_batch(
            null_cols
            | {
                "name": list(symbols_by_rank),
                "edge": pa.array(symbols_by_rank.values(), pa.binary()),
            }
        )
