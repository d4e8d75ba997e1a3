"""Approximate nearest neighbour search for every point in a DataFrame.

The index is a hierarchy of landmarks, where each level is a smaller hash sample of the points than the one
below. Each point is assigned to the cell of its nearest landmark. A query descends the hierarchy, probing the
cells of its nearest landmarks to find those of the next level, and finally its neighbours. Landmark density
follows point density, so cells stay roughly balanced on clustered data and the work per point is constant.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boutframe.operators.joins import lookup
from boutframe.scratch import materialize
from boutframe.session import get_shuffle_partitions

_QUERIES_PER_TASK = 20_000
_DISTANCES_PER_MATRIX = 1 << 19

_TOP_LEVEL_FACTOR = 16
"""Maximum size of the top level, as a multiple of the landmarks a query scans on any other level.

A query is shuffled once for the top level but once per probe for other levels, which costs more than the extra
distance computations.
"""


def nearest_neighbours(
    points_df: DataFrame, count: int, cell_size: int = 256, probes: int = 16
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each ``(id, vector)`` row by Euclidean distance.

    Returns ``(id, place, neighbour, distance)``, excluding self-matches. Distances are exact; only neighbour
    selection is approximate, and increasing ``probes`` improves recall.
    """
    # Identical vectors cannot be split across cells, so deduplicate them into one site. Only the lowest
    # count + 1 ids per site are needed, because ties are broken by id.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    sites_df = materialize(
        points_df.withColumn("rank", duplicate_rank)
        .filter(F.col("rank") <= count + 1)
        .groupBy("vector")
        .agg(F.collect_list("id").alias("members"))
        .withColumn("site", F.monotonically_increasing_id())
    )
    nearest_df = _find_nearest_points(
        sites_df, count + 1, cell_size, max(probes, count + 1)
    )

    candidates_df = (
        nearest_df.select("site", F.inline("nearest"))
        .join(
            sites_df.select(
                F.col("site").alias("cell"), F.explode("members").alias("neighbour")
            ),
            "cell",
        )
        .groupBy("site")
        .agg(
            F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias(
                "candidates"
            )
        )
    )
    neighbours = F.slice(
        F.filter("candidates", lambda candidate: candidate["neighbour"] != F.col("id")),
        1,
        count,
    )
    return (
        lookup(points_df, sites_df.join(candidates_df, "site"), "vector")
        .select("id", F.posexplode(neighbours).alias("place", "other"))
        .select(
            "id",
            (F.col("place") + 1).alias("place"),
            "other.neighbour",
            "other.distance",
        )
    )


def _find_nearest_points(
    sites_df: DataFrame, count: int, cell_size: int, probes: int
) -> DataFrame:
    """Return ``(site, nearest)`` with the ``(distance, cell)`` of each site's nearest sites, including itself."""
    site_hash = F.xxhash64("vector")
    num_sites, min_hash = sites_df.agg(F.count("*"), F.min(site_hash)).first()
    top_level = int(num_sites > probes * cell_size)
    while num_sites > _TOP_LEVEL_FACTOR * probes * cell_size ** (top_level + 1):
        top_level += 1

    def search_level(routes: DataFrame, level: int, k: int) -> DataFrame:
        # The site with the minimum hash is a landmark on every level, so no level is empty.
        landmarks = routes.filter(
            (site_hash % cell_size**level == 0) | (site_hash == min_hash)
        )
        num_queries = (
            num_sites
            if level == top_level
            else min(num_sites, probes * cell_size ** (level + 1))
        )
        # A cell's landmarks are replicated to each shard; keep the total replicated rows below the query count.
        num_landmarks = (
            num_sites // cell_size**level if level == top_level else cell_size
        )
        return _search_cells(
            routes,
            landmarks,
            k,
            shards=1 + num_queries // max(_QUERIES_PER_TASK, 2 * num_landmarks),
        )

    routes = sites_df.selectExpr("site", "vector", "array(0L) AS cells")
    for level in range(top_level, 0, -1):
        nearest_df = search_level(routes, level, probes)
        routes = materialize(
            sites_df.join(nearest_df, "site").selectExpr(
                "site", "vector", "nearest.cell AS cells"
            )
        )
    return search_level(routes, 0, count)


def _search_cells(
    routes: DataFrame, landmarks: DataFrame, count: int, shards: int
) -> DataFrame:
    """Find each site's ``nearest`` landmarks across its ``cells``. Landmarks are indexed under their first cell."""
    queries_df = routes.selectExpr(
        "explode(cells) AS cell",
        f"pmod(hash(site), {shards}) AS shard",
        "site",
        "vector",
    )
    replicated_df = landmarks.selectExpr(
        "cells[0] AS home",
        f"explode(sequence(0, {shards - 1})) AS copy",
        "site AS landmark",
        "vector AS position",
    )
    num_partitions = get_shuffle_partitions(
        routes.sparkSession
    )  # fixed count: compute cost far outweighs data size
    candidates_df = (
        queries_df.repartition(num_partitions, "cell", "shard")
        .groupBy("cell", "shard")
        .cogroup(
            replicated_df.repartition(num_partitions, "home", "copy").groupBy(
                "home", "copy"
            )
        )
        .applyInArrow(
            lambda left, right: _find_nearest_candidates(left, right, count),
            "site bigint, found array<struct<distance: double, cell: bigint>>",
        )
    )
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, count)
    return candidates_df.groupBy("site").agg(nearest.alias("nearest"))


def _find_nearest_candidates(
    query_table: pa.Table, landmark_table: pa.Table, count: int
) -> pa.Table:
    if not (len(query_table) and len(landmark_table)):
        return pa.table({})
    queries = _to_matrix(query_table["vector"])
    targets = _to_matrix(landmark_table["position"])
    count = min(count, len(targets))
    half_sq_norms = (targets**2).sum(axis=1) / 2
    indices = np.empty((len(queries), count), np.int64)
    distances = np.empty((len(queries), count))
    batch_size = math.ceil(
        _DISTANCES_PER_MATRIX / max(len(targets), count * targets.shape[1])
    )
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        indices[batch] = np.argpartition(
            half_sq_norms - queries[batch] @ targets.T, count - 1, axis=1
        )[:, :count]
        distances[batch] = np.linalg.norm(
            queries[batch, None, :] - targets[indices[batch]], axis=2
        )
    cells = landmark_table["landmark"].take(indices.ravel()).combine_chunks()
    candidates = pa.StructArray.from_arrays(
        [pa.array(distances.ravel()), cells], ["distance", "cell"]
    )
    candidate_lists = pa.ListArray.from_arrays(
        np.arange(0, len(candidates) + 1, count, dtype="int32"), candidates
    )
    return pa.table({"site": query_table["site"], "found": candidate_lists})


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
