"""Detect benchmark contamination using greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A document and a benchmark item are compared if they share a seed (a short token n-gram). The longest common runs
are then marked as non-overlapping tiles, until only runs shorter than a seed remain. The fraction of the item covered
by tiles does not depend on their order, so passages with reordered or interrupted sentences are also detected.

The corpus is scanned once, regardless of benchmark size. The scan emits only the seed hashes that pass a Bloom filter,
and these are joined with the items' seeds. Seeds shared by many items are excluded from that join as long as they
cannot reach the coverage threshold on their own, so a common phrase does not pair every document with every item.
"""

import re
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, iter_rows, run_starts
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    select_document_texts,
    repartition_if_small,
    store,
)
from boutframe.llm.scripts import UNSPACED_SCRIPT_RANGES
from boutframe.operators.joins import lookup
from boutframe.operators.mapping import flat_map_rows
from boutframe.scratch import releases_steps

_TOKEN = re.compile(r"\w+")
_UNSPACED_CHARACTER = re.compile(f"[{UNSPACED_SCRIPT_RANGES}]")
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_HIT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "seed": pa.int64(), "doc_places": pa.list_(pa.int32())}
)
_MATCH_SCHEMA = (
    "coverage double, tiles array<struct<doc_token int, item_token int, tokens int>>"
)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, item_id, coverage)`` for every document, using :func:`leaked_items`.

    ``item_id`` is the item with the highest coverage, with ties broken by smallest id. It is null for clean documents.
    """
    top_item = F.min_by("item_id", F.struct(-F.col("coverage"), "item_id")).alias(
        "item_id"
    )
    leaks_by_doc = leaked_items(docs, benchmark, **options).groupBy("doc_id")
    summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), top_item, F.max("coverage").alias("coverage")
    )
    doc_ids = docs.select(F.col("doc_id").cast("long")).dropna().distinct()
    flagged = doc_ids.join(summary, "doc_id", "left").fillna(0, ["n_items", "coverage"])
    return flagged.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "coverage",
    )


@releases_steps
def leaked_items(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_tokens: int = 4,
    min_coverage: float = 0.5,
    filter_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``(doc_id, item_id, coverage, tiles)`` where tiles cover at least ``min_coverage`` of an item's tokens.

    Tokens are case-insensitive runs of letters and digits, or single characters in scripts without spaces. Texts are
    never truncated. Texts and items that are null or shorter than a seed never match, since so few tokens are not
    evidence of a leak; :func:`find_unmatchable_items` lists those items.

    Identical benchmark rows are deduplicated, and the result is empty if either input is. See
    :func:`~boutframe.llm.corpus.select_document_texts` for the handling of null ids, duplicate ids and extra columns
    in ``docs``. ``filter_bytes`` caps the Bloom filter size and does not affect results.
    """
    items = store(_hash_benchmark_items(benchmark, seed_tokens))
    seeds = store(items.select("item", F.posexplode("seeds").alias("place", "seed")))
    hits = _find_seed_hits(
        repartition_if_small(select_document_texts(docs)),
        seeds,
        seed_tokens,
        filter_bytes,
    )

    probe_hits = join_with_auto_broadcast(
        hits.select("doc_id", "seed"),
        store(_probes(seeds, seed_tokens, min_coverage)),
        "seed",
    )
    coverage_bounds = probe_hits.groupBy("doc_id", "item", "lacking").agg(
        F.sum("reach").alias("reach")
    )
    first_positions = store(
        seeds.groupBy("item", "seed").agg(F.min("place").alias("place"))
    )
    shared_seeds = join_with_auto_broadcast(
        coverage_bounds.where("reach >= lacking"), first_positions, "item"
    ).join(hits, ["doc_id", "seed"])
    candidate_pairs = shared_seeds.groupBy("doc_id", "item").agg(
        F.collect_list(F.struct("place", "doc_places")).alias("common")
    )

    def verify_candidate(
        item_tokens: list[int], item_places: list[int], doc_places: list[list[int]]
    ) -> Iterator[tuple]:
        tiles = _tiles_from_seeds(
            np.array(item_tokens).view(np.uint64), item_places, doc_places, seed_tokens
        )
        if (
            coverage := sum(tile.tokens for tile in tiles) / len(item_tokens)
        ) >= min_coverage:
            yield coverage, tiles

    pairs_with_tokens = join_with_auto_broadcast(
        candidate_pairs, items.drop("seeds"), "item"
    )
    matches = flat_map_rows(
        pairs_with_tokens,
        verify_candidate,
        ["tokens", "common.place", "common.doc_places"],
        _MATCH_SCHEMA,
    )
    return store(matches.select("doc_id", "item_id", "coverage", "tiles"))


def find_unmatchable_items(benchmark: DataFrame, seed_tokens: int = 4) -> DataFrame:
    """Return ``(item_id, text, tokens)`` for items that cannot match because they are shorter than a seed."""
    items = benchmark.select("item_id", F.col("text").cast("string"))
    items_with_counts = flat_map_rows(
        items, lambda text: [(len(_split_words(text or "")),)], ["text"], "tokens long"
    )
    return items_with_counts.where(F.col("tokens") < seed_tokens)


def _hash_benchmark_items(benchmark: DataFrame, seed_tokens: int) -> DataFrame:
    """Hash each distinct item into ``(item_id, item, tokens, seeds)``, where ``item`` is a surrogate key."""

    def hash_item(text: str) -> Iterator[tuple]:
        tokens = _hash_tokens(text)
        yield tokens.view(np.int64), RollingHash(tokens).windows(seed_tokens).view(
            np.int64
        )

    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna(subset="text")
    keyed_items = items.distinct().withColumn("item", F.monotonically_increasing_id())
    return flat_map_rows(
        keyed_items, hash_item, ["text"], "tokens array<long>, seeds array<long>"
    ).drop("text")


def _probes(seeds: DataFrame, seed_tokens: int, min_coverage: float) -> DataFrame:
    """Return ``(item, seed, reach, lacking)``, pruning the most frequent seeds while they cover too little for a leak.

    ``lacking`` is the number of tokens a leak must still cover using the remaining seeds, and ``reach`` is an upper
    bound on the number of tokens each of those seeds can cover.
    """

    def select_rare_seeds(
        ordered_seeds: list[int], frequencies: list[int]
    ) -> Iterator[tuple]:
        padded = np.pad(frequencies, seed_tokens - 1)
        frequency_by_token = np.lib.stride_tricks.sliding_window_view(
            padded, seed_tokens
        ).max(axis=1)
        required_tokens = max(1, int(min(min_coverage, 1) * len(frequency_by_token)))
        frequency_cutoff = np.sort(frequency_by_token)[-required_tokens]
        rare_seeds, counts = np.unique(
            np.array(ordered_seeds)[np.array(frequencies) <= frequency_cutoff],
            return_counts=True,
        )
        remaining_tokens = required_tokens - np.count_nonzero(
            frequency_by_token > frequency_cutoff
        )
        return (
            (seed, count * seed_tokens, remaining_tokens)
            for seed, count in zip(rare_seeds, counts, strict=True)
        )

    seeds_with_counts = lookup(
        seeds, seeds.groupBy("seed").agg(F.count("*").alias("uses")), "seed"
    )
    seeds_by_item = seeds_with_counts.groupBy("item").agg(
        F.sort_array(F.collect_list(F.struct("place", "seed", "uses"))).alias("all")
    )
    probes = flat_map_rows(
        seeds_by_item,
        select_rare_seeds,
        ["all.seed", "all.uses"],
        "seed long, reach long, lacking long",
    )
    return probes.drop("all")


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, seed_tokens: int, filter_bytes: int
) -> DataFrame:
    """Materialise ``(doc_id, seed, doc_places)`` for document seeds that pass a Bloom filter built from ``seeds``.

    Each seed sets three bits in a single word of the filter, so Spark can build it with one aggregation.
    """
    num_words = max(1, min(2 * seeds.count(), filter_bytes // 8))
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    nonzero_words = (
        seeds.groupBy(F.shiftrightunsigned("seed", 18) % num_words)
        .agg(F.expr(f"bit_or({bitmask_sql})"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        bloom_filter.view(np.uint64)
    )

    def find_document_hits(doc_id: int, text: str) -> Iterator[tuple]:
        hashes = RollingHash(_hash_tokens(text)).windows(seed_tokens)
        word = broadcast_filter.value[(hashes >> 18) % num_words]
        positions = np.flatnonzero(
            word >> (hashes & 63)
            & word >> (hashes >> 6 & 63)
            & word >> (hashes >> 12 & 63)
            & 1
        )
        if len(positions):
            positions = positions[np.argsort(hashes[positions], kind="stable")]
            for seed_positions in np.split(
                positions, run_starts(hashes[positions])[1:]
            ):
                yield doc_id, hashes.view(np.int64)[
                    seed_positions[0]
                ], seed_positions.tolist()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(
                [
                    hit
                    for row in iter_rows(batch, "doc_id", "text")
                    for hit in find_document_hits(*row)
                ],
                _HIT_SCHEMA,
            )

    hits = store(texts.mapInArrow(scan_partition, from_arrow_schema(_HIT_SCHEMA)))
    broadcast_filter.unpersist()
    return hits


class Tile(NamedTuple):
    """A run of tokens shared by a document and an item, given by its start offset in each and its length."""

    doc_token: int
    item_token: int
    tokens: int


class RollingHash:
    """Karp-Rabin rolling hash modulo 2**64. Prefix sums give the hash of any window in constant time."""

    def __init__(self, tokens: np.ndarray):
        self._powers = np.cumprod(np.full(len(tokens) + 1, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(np.full(len(tokens), _INVERSE_HASH_BASE, np.uint64))
        self._sums = np.cumulative_sum(tokens * inverse_powers, include_initial=True)

    def windows(self, length: int) -> np.ndarray:
        return (self._sums[length:] - self._sums[:-length]) * self._powers[length:]


def greedy_string_tiling(
    doc_tokens: np.ndarray, item_tokens: np.ndarray, min_tokens: int
) -> list[Tile]:
    """Find non-overlapping common runs of at least ``min_tokens`` tokens, longest first.

    Ties are broken by earliest start in the item, then in the document. Each pass finds the maximum match length
    by binary search and marks all tiles of that length.
    """
    hashes = RollingHash(doc_tokens), RollingHash(item_tokens)
    unmarked = np.ones(len(doc_tokens), bool), np.ones(len(item_tokens), bool)

    def iter_matches(length: int) -> Iterator[Tile]:
        """Yield unmarked matches of ``length`` in order. No marked tile is shorter, so checking endpoints is enough."""
        doc_starts, item_starts = (
            _find_unmarked_windows(mask, length) for mask in unmarked
        )
        doc_hashes = hashes[0].windows(length)[doc_starts]
        item_hashes = hashes[1].windows(length)[item_starts]
        doc_starts_by_hash = defaultdict(deque)
        for i in np.flatnonzero(np.isin(doc_hashes, item_hashes)):
            doc_starts_by_hash[doc_hashes[i]].append(int(doc_starts[i]))
        for i in np.flatnonzero(np.isin(item_hashes, doc_hashes)):
            item_start, queue = int(item_starts[i]), doc_starts_by_hash[item_hashes[i]]
            while queue and not is_unmarked(0, queue[0], length):
                queue.popleft()
            item_run = item_tokens[item_start : item_start + length]
            matching_starts = (
                start
                for start in queue
                if is_unmarked(0, start, length)
                and (doc_tokens[start:][:length] == item_run).all()
            )
            if (
                is_unmarked(1, item_start, length)
                and (doc_start := next(matching_starts, None)) is not None
            ):
                yield Tile(doc_start, item_start, length)

    def is_unmarked(side: int, start: int, length: int) -> bool:
        return unmarked[side][start] and unmarked[side][start + length - 1]

    tiles = []
    upper_bound = min(len(doc_tokens), len(item_tokens)) + 1
    while any(iter_matches(longest := min_tokens)):
        while longest + 1 < upper_bound:
            length = (longest + upper_bound) // 2
            longest, upper_bound = (
                (length, upper_bound)
                if any(iter_matches(length))
                else (longest, length)
            )
        for tile in iter_matches(upper_bound := longest):
            unmarked[0][tile.doc_token : tile.doc_token + tile.tokens] = False
            unmarked[1][tile.item_token : tile.item_token + tile.tokens] = False
            tiles.append(tile)
    return tiles


def _tiles_from_seeds(
    item_tokens: np.ndarray,
    item_places: Sequence[int],
    doc_places: Sequence[Sequence[int]],
    seed_tokens: int,
) -> list[Tile]:
    """Tile a document rebuilt from its shared seeds. No tile can span a gap, so each gap becomes one placeholder."""
    seed_offsets = np.arange(seed_tokens)
    item_token_positions = (
        np.repeat(item_places, list(map(len, doc_places)))[:, None] + seed_offsets
    )
    doc_token_positions, first_indices = np.unique(
        np.concatenate(doc_places)[:, None] + seed_offsets, return_index=True
    )
    compact_positions = np.cumsum(
        np.minimum(np.diff(doc_token_positions, prepend=doc_token_positions[0]), 2)
    )
    compact_doc = np.zeros(compact_positions[-1] + 1, np.uint64)
    compact_doc[compact_positions] = item_tokens[
        item_token_positions.ravel()[first_indices]
    ]
    tiles = greedy_string_tiling(compact_doc, item_tokens, seed_tokens)
    return [
        tile._replace(
            doc_token=int(
                doc_token_positions[np.searchsorted(compact_positions, tile.doc_token)]
            )
        )
        for tile in tiles
    ]


def _find_unmarked_windows(is_unmarked: np.ndarray, length: int) -> np.ndarray:
    prefix_sums = np.cumulative_sum(is_unmarked, include_initial=True)
    return np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)


def _hash_tokens(text: str) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, " ".join(_split_words(text)).encode().split()),
        np.uint64,
    )


def _split_words(text: str) -> list[str]:
    segmented_text = (
        text if text.isascii() else _UNSPACED_CHARACTER.sub(r" \g<0> ", text)
    )
    return _TOKEN.findall(segmented_text.casefold())
