"""SimHash near-duplicate detection with an anchor-point join (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

Anchors are the codewords of a covering code. Each fingerprint is indexed under its nearest (home) anchor and probes
every anchor within the covering radius plus the distance threshold. By the triangle inequality, the probes reach
the home anchors of all its neighbours, so fingerprints are only compared there.

A code over all 64 bits would need thousands of probes per fingerprint. However, two fingerprints within Hamming
distance 4 differ in at most two bits of the lower half or at most one bit of the upper half. Each half is therefore
covered separately, using the perfect Hamming code of length 31, whose 2**26 anchors have covering radius 1. This
introduces no false negatives.

With billions of fingerprints, anchor buckets still grow large. Hot anchors are split into cells using the other half
of the fingerprint: when its bits are divided into ``max_distance + 1`` bands, two neighbours match on at least one.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.llm.arrays import iter_rows
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    repartition_if_small,
    store,
)
from boutframe.operators.components import connected_components
from boutframe.operators.joins import lookup

HASH_SEED = 42
MAX_DISTANCE = 8
"""The probe count grows combinatorially with distance; at this limit, the bit-flip table has 243,000 rows."""

_CODE_BITS = 31
_SHINGLES_PER_BATCH = 100_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, fingerprint, component_id)`` for every document.

    Documents are linked if their :func:`fingerprint` values differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest ``doc_id``. Null texts and texts with no words have fingerprint
    0, which is matched like any other. Empty input returns no rows. See
    :func:`~boutframe.llm.corpus.select_document_texts` for how null ids, duplicate ids and extra columns are handled.
    Every shingle contributes, regardless of text length. ``block_size`` affects only the execution plan.
    """
    fingerprints = store(compute_fingerprints(docs, shingle_words))
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_spanning_edges(
        distinct.select("fingerprint"), max_distance, block_size
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    component = F.coalesce("component", "fingerprint")
    members = store(
        distinct.join(components, "fingerprint", "left").withColumn(
            "component", component
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    labelled = lookup(members, component_ids, "component")
    return fingerprints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, with each SimHash as a signed 64-bit integer."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [
                    fingerprint(text, shingle_words)
                    for (text,) in iter_rows(batch, "text")
                ],
                np.uint64,
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": values.view(np.int64)}
            )

    texts = repartition_if_small(select_document_texts(docs)).withColumn(
        "text", F.col("text").cast("binary")
    )
    return texts.mapInArrow(fingerprint_batches, "doc_id long, fingerprint long")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Fewer than ``shingle_words`` words form a single shingle.
    """
    if not (words := text.lower().split()):
        return 0
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), ">u8"
    )
    chunks = (
        hashes[start : start + _SHINGLES_PER_BATCH]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH)
    )
    bit_counts = sum(
        np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
        for chunk in chunks
    )
    return int.from_bytes(np.packbits(bit_counts > len(hashes) // 2).tobytes())


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = 256
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be distinct. Those indexed under a hot anchor are split into blocks of about ``block_size``,
    and each batch of probe matches is reduced to a spanning forest, so a large cluster of near duplicates is neither
    collected in one place nor expanded into all of its pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE}.")
    mask = (1 << _CODE_BITS) - 1
    words = [
        F.shiftright("fingerprint", 32 * half).bitwiseAND(mask) + (half << _CODE_BITS)
        for half in (0, 1)
    ]
    halves = (
        fingerprints.select(
            "fingerprint", F.posexplode(F.array(*words)).alias("half", "word")
        )
        .withColumn("syndrome", _syndrome(F.col("word")))
        .withColumn("home", F.expr("word ^ shiftright(shiftleft(1L, syndrome), 1)"))
    )
    anchor_index = halves.select(F.col("home").alias("anchor"), "fingerprint")
    # Each pair only needs to be compared once, at the greater of its two home anchors.
    probes = (
        halves.join(
            F.broadcast(
                _build_anchor_flip_table(fingerprints.sparkSession, max_distance)
            ),
            ["half", "syndrome"],
        )
        .withColumn("anchor", F.expr("word ^ flips"))
        .filter("anchor >= home")
        .select("anchor", "fingerprint")
    )
    if not (
        split_anchors := _find_anchors_to_split(anchor_index, max_distance, block_size)
    ).isEmpty():
        anchor_index, probes = (
            _in_cells(rows, split_anchors, max_distance)
            for rows in (anchor_index, probes)
        )
    block_counts = anchor_index.groupBy("anchor").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = (
        lookup(anchor_index, block_counts, "anchor")
        .groupBy("anchor", F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block"))
        .agg(F.collect_list("fingerprint").alias("residents"))
    )
    neighbours = F.expr(
        f"filter(residents, other -> bit_count(other ^ fingerprint) BETWEEN 1 AND {max_distance})"
    )
    matches = (
        lookup(probes, blocks, "anchor")
        .select("fingerprint", neighbours.alias("near"))
        .filter("size(near) > 0")
    )
    return matches.mapInArrow(_build_spanning_forests, "a long, b long")


def _find_anchors_to_split(
    anchor_index: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return the hot anchors for which splitting into cells at least halves the number of comparisons.

    Near duplicates share most of their cells, so anchors dominated by them do not qualify.
    """
    hot_anchors = store(
        anchor_index.groupBy("anchor")
        .count()
        .filter(F.col("count") > block_size)
        .select("anchor")
    )
    if hot_anchors.isEmpty():
        return hot_anchors
    cells = join_with_auto_broadcast(anchor_index, hot_anchors, "anchor").select(
        "anchor", F.explode(_cell_keys(max_distance)).alias("cell")
    )
    pairs_before = F.pow(F.sum("count") / (max_distance + 1), 2)
    pairs_after = F.sum(F.pow("count", 2))
    gains = (
        cells.groupBy("anchor", "cell")
        .count()
        .groupBy("anchor")
        .agg((pairs_before / pairs_after).alias("gain"))
    )
    return store(gains.filter("gain >= 2").select("anchor"))


def _in_cells(rows: DataFrame, divided: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(anchor, fingerprint)``, exploding each anchor listed in ``divided`` into its cell keys."""
    flagged = join_with_auto_broadcast(
        rows, divided.withColumn("is_divided", F.lit(True)), "anchor", "left"
    )
    anchors = F.when(F.col("is_divided"), _cell_keys(max_distance)).otherwise(
        F.array("anchor")
    )
    return flagged.select(F.explode(anchors).alias("anchor"), "fingerprint")


def _cell_keys(max_distance: int) -> Column:
    """Return an array of join keys, hashing the anchor with each band of the fingerprint's other half."""
    other_half = F.expr(
        f"if(shiftright(anchor, {_CODE_BITS}) = 0, shiftright(fingerprint, 32), fingerprint)"
    )
    masks = (
        sum(1 << bit for bit in range(band, 32, max_distance + 1))
        for band in range(max_distance + 1)
    )
    return F.array(
        *(
            F.xxhash64("anchor", F.lit(mask), other_half.bitwiseAND(mask))
            for mask in masks
        )
    )


def _syndrome(word: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the 1-based positions of a word's set bits.

    Flipping the bit at that position gives the nearest anchor.
    """
    parity_masks = [
        sum(1 << (pos - 1) for pos in range(1, _CODE_BITS + 1) if pos >> bit & 1)
        for bit in range(5)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)
        for bit, mask in enumerate(parity_masks)
    )


def _build_anchor_flip_table(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build ``(half, syndrome, flips)``: XOR masks from a word to each anchor within its half's threshold plus 1."""
    thresholds = (max_distance // 2, (max_distance - 1) // 2)
    rows = [
        {
            "half": half,
            "syndrome": reduce(xor, positions, 0),
            "flips": sum(1 << (pos - 1) for pos in positions),
        }
        for half, threshold in enumerate(thresholds)
        for num_flips in range(threshold + 2)
        for positions in combinations(range(1, _CODE_BITS + 1), num_flips)
    ]
    schema = pa.schema(
        {"half": pa.int32(), "syndrome": pa.int32(), "flips": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each fingerprint to the smallest one in its connected component within the batch."""
    for batch in batches:
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), batch["near"].value_lengths().to_numpy()
        )
        nodes, endpoints = np.unique(
            np.append(sources, batch["near"].flatten().to_numpy()), return_inverse=True
        )
        left, right = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        is_non_root = nodes != nodes[parent]
        yield pa.record_batch(
            {"a": nodes[is_non_root], "b": nodes[parent[is_non_root]]}
        )
