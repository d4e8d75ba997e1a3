"""Fighter similarity search and style clustering based on career statistics."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.operators.neighbours import nearest_neighbours
from boutframe.parallel import run_in_parallel
from boutframe.schemas import METRICS
from boutframe.scratch import materialize

MIN_BOUTS = 3
"""Minimum number of bouts with complete statistics required for a fighter profile."""

MIN_CONVERGED_FRACTION = 0.95
"""Minimum fraction of fighters that must be assigned to their nearest centroid."""


class StyleClusters(NamedTuple):
    fighters: DataFrame
    """Cluster assignments as ``(fighter, bouts, style_no)``."""
    centres: DataFrame
    """Fighter count and mean of every metric for each style, in counts per bout."""


def build_career_profiles(fighter_fights: DataFrame) -> DataFrame:
    """Compute each fighter's ``bouts`` count and metric means, with the standardised means in ``vector``."""
    means = materialize(
        fighter_fights.dropna(subset=["fighter", *METRICS])
        .groupBy("fighter")
        .agg(
            F.count("*").alias("bouts"),
            *(F.expr(f"avg({name}) AS {name}") for name in METRICS),
        )
        .filter(F.col("bouts") >= MIN_BOUTS)
    )
    stats = means.selectExpr(
        *(f"array(avg({name}), stddev_pop({name})) AS {name}" for name in METRICS)
    ).first()

    def standardise(name: str) -> Column:
        mean, stddev = stats[name]
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    return means.withColumn("vector", F.array(*map(standardise, METRICS)))


def similar_fighters(
    profiles: DataFrame, k: int = 5, num_probes: int = 16
) -> DataFrame:
    """Return ``(fighter, place, neighbour, distance)`` for each fighter's ``k`` nearest neighbours by profile."""
    points = profiles.select(F.col("fighter").alias("id"), "vector")
    return nearest_neighbours(points, k, probes=num_probes).withColumnRenamed(
        "id", "fighter"
    )


def cluster_styles(
    profiles: DataFrame, num_styles: int = 4, restarts: int = 3, max_iter: int = 50
) -> StyleClusters:
    """Cluster the profiles with k-means, keeping the lowest-cost model across several seeds.

    If it has not converged after ``max_iter`` iterations, refit with more iterations and a tighter tolerance.
    """
    points = profiles.withColumn("features", array_to_vector(F.col("vector")))
    assignments, tolerance, converged = (
        points.withColumn("prediction", F.lit(0)),
        0.02,
        points.isEmpty(),
    )
    while not converged:
        fit_fns = [
            KMeans(k=num_styles, seed=seed, maxIter=max_iter, tol=tolerance).fit
            for seed in range(restarts)
        ]
        models = run_in_parallel(
            profiles.sparkSession, *(partial(fit, points) for fit in fit_fns)
        )
        assignments = materialize(
            min(models, key=lambda m: m.summary.trainingCost)
            .transform(points)
            .drop("features")
        )
        converged = compute_converged_fraction(assignments) >= MIN_CONVERGED_FRACTION
        max_iter, tolerance = 4 * max_iter, tolerance / 4
    clustered = assignments.withColumn("style_no", F.col("prediction") + 1)
    centroids = clustered.groupBy("style_no").agg(
        F.count("*").alias("fighters"),
        *(F.expr(f"avg({name}) AS {name}") for name in METRICS),
    )
    return StyleClusters(clustered.select("fighter", "bouts", "style_no"), centroids)


def compute_converged_fraction(assignments: DataFrame) -> float:
    """Return the fraction of rows whose ``vector`` is nearest to its ``prediction`` cluster's mean, including ties."""
    mean_vector = F.array(*(F.avg(F.col("vector")[i]) for i in range(len(METRICS))))
    centroids = dict(assignments.groupBy("prediction").agg(mean_vector).collect())

    def squared_distance(centroid: Column) -> Column:
        return F.aggregate(
            F.zip_with("vector", centroid, lambda a, b: (a - b) ** 2),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    distances = F.transform(F.lit(list(centroids.values())), squared_distance)
    assigned_distance = F.map_from_arrays(F.lit(list(centroids)), distances)[
        F.col("prediction")
    ]
    return assignments.agg(
        F.avg((assigned_distance <= F.array_min(distances) + 1e-9).cast("int"))
    ).first()[0]
