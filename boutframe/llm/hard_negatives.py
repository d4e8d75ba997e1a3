"""Exact hard negative mining for contrastive training: find rows of another label that score just below a positive.

Positives and negatives are both found by a top-k search within a score window. The window for an anchor's positives is
unbounded, and each positive then defines the window for its negatives. Candidates are stored in
:mod:`~boutframe.llm.vector_blocks`, and a block is read for an anchor only if the score bounds computed from its zone
map by interval arithmetic overlap one of the anchor's windows.

The search starts in the anchor's own shard and expands in both directions along the space-filling curve. Once a window
has k hits, anything worse than the k-th can be pruned, so the window is narrowed before the next pass is planned. The
total number of rows emitted per window therefore grows only logarithmically with table size.

Anchors are batched, and each task processes one tile: a batch of anchors and the selected blocks of one shard. Both
are bounded in size regardless of the labels and vectors, and the task emits only the top k rows per window. Pruning
works best at low intrinsic dimensionality; vectors spread evenly over many dimensions are compared exhaustively.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from boutframe.llm.arrays import to_record_batch, run_starts
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    repartition_if_small,
    store,
)
from boutframe.llm.prefix_sums import with_prefix_sums
from boutframe.llm.vector_blocks import (
    BlockIndex,
    VectorEncoding,
    build_index,
    inner_products,
    score_bounds,
)
from boutframe.scratch import releases_steps
from boutframe.session import get_shuffle_partitions

_INT64_MAX = (1 << 63) - 1
_GROWTH_FACTOR = 8  # search radius multiplier per pass
_TILE_KEYS = ["shard", "batch"]
_ANCHOR_COLUMNS = [*_TILE_KEYS, "anchor_id", "label", "vector"]
_WINDOW_KEYS = ["anchor_id", "positive_id"]
_BLOCK_READ_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "batch": pa.int64(),
        "block": pa.int32(),
        "readers": pa.binary(),
    }
)
_HIT_SCHEMA = pa.schema(dict.fromkeys((*_WINDOW_KEYS, "vec_id", "score"), pa.int64()))


@releases_steps
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_rows: int = 256,
    shard_rows: int = 65_536,
    batch_anchors: int = 4_096,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` per training triplet.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``, and ``is_anchor`` is a predicate on id and
    label. Scores are inner products of vectors from :func:`quantise_embeddings`, ranked in descending order with ties
    broken by smallest id. An anchor's positives are the top-ranked other rows with its label. For each positive, the
    negatives are the top-ranked rows with other labels that score within ``percent_range`` (inclusive) of its score.

    If fewer rows qualify than requested, all are returned. A positive that scores below zero has no negatives, and
    empty input returns no rows. ``block_rows``, ``shard_rows`` and ``batch_anchors`` do not affect results.
    """
    if (
        min(positives, negatives) < 1
        or not 0 <= percent_range[0] <= percent_range[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one positive and one negative, within a rising range of 0 to 100 percent."
        )
    index = build_index(
        store(quantise_embeddings(embeddings, scale)), block_rows, shard_rows
    )
    selected_anchors = store(
        index.rows().where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    )
    numbered_anchors = with_prefix_sums(
        selected_anchors, [], ["shard", "anchor_id"], batch=F.lit(1)
    )
    anchors = store(
        numbered_anchors.withColumn("batch", F.expr(f"batch div {batch_anchors}"))
    )

    unbounded_window = {
        "positive_id": F.col("anchor_id"),
        "low": F.lit(-_INT64_MAX),
        "high": F.lit(_INT64_MAX),
    }
    positive_hits = best_in_windows(
        index, anchors.withColumns(unbounded_window), positives, same_label=True
    )
    positive_pairs = positive_hits.selectExpr(
        "anchor_id", "vec_id AS positive_id", "score AS positive_score"
    )

    low, high = (
        F.col("positive_score").cast("decimal(19, 0)") * percent / 100
        for percent in percent_range
    )
    bounds = {"low": F.ceil(low).cast("long"), "high": F.floor(high).cast("long")}
    windows = (
        positive_pairs.withColumns(bounds)
        .where("low <= high")
        .drop("positive_score")
        .join(anchors, "anchor_id")
    )
    negative_hits = best_in_windows(index, windows, negatives, same_label=False)
    output_cols = (
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
    return negative_hits.join(positive_pairs, _WINDOW_KEYS).selectExpr(
        *_WINDOW_KEYS, *output_cols
    )


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``(vec_id, label, vector)`` with components multiplied by ``scale`` and floored, so scores are exact.

    Rows are dropped if the label, the vector or any component is null, or if a component is not finite. Rows whose
    scaled squared norm exceeds 2**62 are also dropped, since scores would overflow. Vectors of different lengths are
    compared on their shared dimensions. Extra columns are ignored. See
    :func:`~boutframe.llm.corpus.deduplicate_by_id` for the handling of null and duplicate ids.
    """
    scaled_vector = F.transform("embedding", lambda x: x.cast("double") * scale)
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        scaled_vector.alias("vector"),
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = deduplicate_by_id(
        scaled_df.where(F.isnotnull("label") & (squared_norm <= 2.0**62)),
        "vec_id",
        "vector",
    )
    return repartition_if_small(valid_df, "vec_id").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x))
    )


@releases_steps
def best_in_windows(
    index: BlockIndex, windows: DataFrame, count: int, same_label: bool
) -> DataFrame:
    """Return ``(anchor_id, positive_id, vec_id, score, rank)`` for the top ``count`` rows scoring in ``[low, high]``.

    Each window is keyed by ``anchor_id`` and ``positive_id``, and carries the anchor's ``label``, ``vector``, ``shard``
    and ``batch``. A row whose score equals ``low`` qualifies only if its id is at most ``last_id``.
    """
    rank = F.row_number().over(
        Window.partitionBy(_WINDOW_KEYS).orderBy(F.desc("score"), "vec_id")
    )
    narrowed_bounds = {
        "low": F.coalesce("score", "low"),
        "last_id": F.coalesce("vec_id", "last_id"),
    }
    windows_agg = F.collect_list(
        F.struct("positive_id", "low", "high", "last_id")
    ).alias("windows")
    windows = windows.withColumn("last_id", F.lit(_INT64_MAX))
    top_hits = None
    searched_radius = -1
    radius = 0
    while True:
        anchors = store(
            windows.groupBy(_ANCHOR_COLUMNS).agg(windows_agg)
        )  # shuffle each vector only once per shard
        shard_range_sql = f"sequence(greatest(shard - {radius}, 0), least(shard + {radius}, {index.shards - 1}))"
        unsearched_shards = F.expr(
            f"explode(filter({shard_range_sql}, other -> abs(other - shard) > {searched_radius}))"
        )
        hits = _search_shards(
            index, anchors.withColumn("shard", unsearched_shards), count, same_label
        )
        hits = hits if top_hits is None else hits.union(top_hits.drop("rank"))
        top_hits = store(hits.withColumn("rank", rank).where(F.col("rank") <= count))
        if radius >= index.shards - 1:
            return top_hits
        kth_hits = top_hits.where(F.col("rank") == count)
        windows = (
            anchors.select(*_ANCHOR_COLUMNS, F.inline("windows"))
            .join(kth_hits, _WINDOW_KEYS, "left")
            .withColumns(narrowed_bounds)
        )
        searched_radius = radius
        radius = _GROWTH_FACTOR * max(radius, 1)


def plan_reads(index: BlockIndex, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Return ``(shard, batch, block, readers)`` for each block that may contain a row within an anchor's ``windows``.

    ``readers`` is a bitmap over the batch's anchors that search the shard, ordered by id. No block vectors are read.
    """
    encoding = index.packing

    def plan_tile(
        tile_key: tuple, tile_anchors: pa.Table, tile_zone_maps: pa.Table
    ) -> pa.Table:
        if not len(tile_zone_maps):
            return _BLOCK_READ_SCHEMA.empty_table()
        windows = _SearchWindows.of(tile_anchors, encoding)
        vector_bounds = (
            encoding.unpack(tile_zone_maps[name].combine_chunks())
            for name in ("least", "greatest")
        )
        min_scores, max_scores = score_bounds(windows.vectors, *vector_bounds)
        rows = []
        for i, zone_map in enumerate(
            tile_zone_maps.select(
                ["block", "least_label", "greatest_label"]
            ).to_pylist()
        ):
            block, min_label, max_label = zone_map.values()
            label_in_range = (min_label <= windows.label) & (windows.label <= max_label)
            passes_label_filter = (
                label_in_range
                if same_label
                else ~label_in_range | (min_label < max_label)
            )
            overlaps = (max_scores[windows.anchor, i] >= windows.low) & (
                min_scores[windows.anchor, i] <= windows.high
            )
            anchor_mask = (
                np.bincount(
                    windows.anchor[passes_label_filter & overlaps],
                    minlength=len(windows.vectors),
                )
                > 0
            )
            if anchor_mask.any():
                rows.append(
                    (
                        *(key.as_py() for key in tile_key),
                        block,
                        np.packbits(anchor_mask).tobytes(),
                    )
                )
        return pa.table(to_record_batch(rows, _BLOCK_READ_SCHEMA))

    zone_maps = index.zone_maps().join(anchors.select(_TILE_KEYS).distinct(), "shard")
    return (
        _group_by_tile(anchors)
        .cogroup(_group_by_tile(zone_maps))
        .applyInArrow(plan_tile, from_arrow_schema(_BLOCK_READ_SCHEMA))
    )


def _search_shards(
    index: BlockIndex, anchors: DataFrame, count: int, same_label: bool
) -> DataFrame:
    """Return the top ``count`` hits per window from each shard assigned to its anchor."""
    encoding = index.packing

    def search_tile(tile_anchors: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        windows = _SearchWindows.of(tile_anchors, encoding)
        window_indices, vec_ids, scores = _find_top_k_hits(
            windows, _unpack_blocks(tile_blocks, encoding), count, same_label
        )
        return pa.table(
            [
                windows.anchor_id[window_indices],
                windows.positive_id[window_indices],
                vec_ids,
                scores,
            ],
            _HIT_SCHEMA,
        )

    read_plan = store(plan_reads(index, anchors, same_label))
    blocks = join_with_auto_broadcast(index.blocks(), read_plan, ["shard", "block"])
    return (
        _group_by_tile(anchors)
        .cogroup(_group_by_tile(blocks))
        .applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
    )


def _group_by_tile(rows: DataFrame) -> GroupedData:
    """Group by tile with a fixed partition count. Tiles are small but compute-heavy, so AQE must not coalesce them."""
    aliased_df = rows.toDF(
        *rows.columns
    )  # the two sides of a cogroup must not share column references
    return aliased_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *_TILE_KEYS
    ).groupBy(_TILE_KEYS)


class _SearchWindows(NamedTuple):
    """The score windows for one task. ``anchor`` maps each window to its row index in ``vectors``."""

    anchor_id: np.ndarray
    positive_id: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    last_id: np.ndarray
    anchor: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, anchors: pa.Table, encoding: VectorEncoding) -> Self:
        anchors = anchors.sort_by("anchor_id")
        windows = anchors["windows"].combine_chunks()
        anchor_indices = windows.value_parent_indices().to_numpy()
        positive_id, low, high, last_id = (
            column.to_numpy() for column in windows.flatten().flatten()
        )
        anchor_id, label = (
            anchors[name].to_numpy()[anchor_indices] for name in ("anchor_id", "label")
        )
        vectors = encoding.unpack(anchors["vector"].combine_chunks())
        return cls(
            anchor_id, positive_id, label, low, high, last_id, anchor_indices, vectors
        )


def _unpack_blocks(
    blocks: pa.Table, encoding: VectorEncoding
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block in curve order, yield the indices of the anchors that read it and its ids, labels and vectors."""
    for block in blocks.sort_by("block").to_batches(1):
        anchor_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(block["readers"][0].as_buffer(), np.uint8))
        )
        vec_ids, labels = (
            block[name].flatten().to_numpy() for name in ("vec_ids", "labels")
        )
        yield anchor_indices, vec_ids, labels, encoding.unpack(block["vectors"])


def _find_top_k_hits(
    windows: _SearchWindows,
    blocks: Iterator[tuple[np.ndarray, ...]],
    count: int,
    same_label: bool,
) -> np.ndarray:
    """Return each top hit's window index, id and score. Windows with ``count`` hits are narrowed for later blocks."""
    low = windows.low.copy()
    last_id = windows.last_id.copy()
    hits = [np.zeros((3, 0), np.int64)]
    for anchor_indices, vec_ids, labels, vectors in blocks:
        active_windows = np.flatnonzero(np.isin(windows.anchor, anchor_indices))
        scores = inner_products(windows.vectors[anchor_indices], vectors)[
            np.searchsorted(anchor_indices, windows.anchor[active_windows])
        ]
        row, column = np.nonzero(
            (scores >= low[active_windows, None])
            & (scores <= windows.high[active_windows, None])
        )
        window_indices, candidate_ids, candidate_scores = candidates = np.stack(
            [active_windows[row], vec_ids[column], scores[row, column]]
        )
        is_eligible = (
            (labels[column] == windows.label[window_indices]) == same_label
        ) & (candidate_ids != windows.anchor_id[window_indices])
        hits.append(
            candidates[
                :,
                is_eligible
                & (
                    (candidate_scores > low[window_indices])
                    | (candidate_ids <= last_id[window_indices])
                ),
            ]
        )
        if sum(chunk.shape[1] for chunk in hits) > 2 * count * len(low):
            top_hits, ranks = _top_k_per_window(np.hstack(hits), count)
            full_windows, last_id[full_windows], low[full_windows] = top_hits[
                :, ranks == count
            ]
            hits = [top_hits]
    return _top_k_per_window(np.hstack(hits), count)[0]


def _top_k_per_window(hits: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    window_indices, vec_ids, scores = hits
    hits = hits[:, np.lexsort((vec_ids, -scores, window_indices))]
    starts = run_starts(hits[0])
    ranks = np.arange(1, len(window_indices) + 1) - np.repeat(
        starts, np.diff(starts, append=len(window_indices))
    )
    return hits[:, ranks <= count], ranks[ranks <= count]
