"""Fit multiple win models in shared passes over the bouts, using the same algorithm as :func:`winner.fit`.

Each iteration scans the bouts once and aggregates a small moment matrix per model. Only those aggregates leave
the executors.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.models import winner

_PROBABILITY_EPSILON = 1e-16


class Trial(NamedTuple):
    """Parameters of a ridge model with an intercept, trained on seasons earlier than ``before``."""

    penalty: float
    before: int


def fit_trials(bouts: DataFrame, trials: Sequence[Trial]) -> dict[Trial, np.ndarray]:
    """Fit each trial by iteratively reweighted least squares (IRLS) and return its weights, intercept last."""
    weights = dict.fromkeys(trials)
    unconverged = list(weights)
    for _ in range(1 + winner.MAX_PASSES):
        active_weights, unconverged = {
            trial: weights[trial] for trial in unconverged
        }, []
        for (trial, previous), moments in zip(
            active_weights.items(), _compute_moments(bouts, active_weights), strict=True
        ):
            weights[trial] = _solve_ridge(
                moments, trial.penalty, standardise=previous is None
            )
            if (
                previous is None
                or np.abs(weights[trial] - previous).max() >= winner.TOLERANCE
            ):
                unconverged.append(trial)
        if not unconverged:
            break
    return weights


def _compute_moments(
    bouts: DataFrame, weights: dict[Trial, np.ndarray | None]
) -> np.ndarray:
    """Compute each trial's weighted Gram matrix of the features, an intercept column and the working response."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            season, labels = batch["season"].to_numpy(), batch["res"].to_numpy()
            rows = np.c_[
                batch["inputs"].flatten().to_numpy().reshape(len(batch), -1),
                np.ones(len(batch)),
                labels,
            ]
            moments = np.array(
                [
                    _compute_weighted_gram(rows[season < trial.before], w)
                    for trial, w in weights.items()
                ]
            )
            total = moments if total is None else total + moments
        if total is not None:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "amount": total.ravel()}
            )

    train_df = bouts.filter(
        F.col("season") < max(trial.before for trial in weights)
    ).select("season", "res", "inputs")
    cell_sums = (
        train_df.mapInArrow(aggregate_partition, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
        .collect()
    )
    dim = round((len(cell_sums) / len(weights)) ** 0.5)
    return np.array([value for _, value in sorted(cell_sums)]).reshape(-1, dim, dim)


def _compute_weighted_gram(rows: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    features, labels = rows[:, :-1], rows[:, -1]
    if weights is None:
        scaled = np.c_[features, np.log((labels + 0.5) / (1.5 - labels))]
    else:
        log_odds = features @ weights
        prob = np.clip(
            1 / (1 + np.exp(-log_odds)), _PROBABILITY_EPSILON, 1 - _PROBABILITY_EPSILON
        )
        variance = prob * (1 - prob)
        scaled = (
            np.c_[features, log_odds + (labels - prob) / variance]
            * np.sqrt(variance)[:, None]
        )
    return scaled.T @ scaled


def _solve_ridge(moments: np.ndarray, penalty: float, standardise: bool) -> np.ndarray:
    """Solve ridge regression from moments. The initial estimate is penalised in standardised units to match Spark."""
    moments = moments / moments[-2, -2]
    means = moments[-2]
    covariance = moments - np.outer(means, means)
    l2_penalties = np.full(len(means) - 2, penalty, float)
    if standardise and covariance[-1, -1] > 0:
        l2_penalties *= covariance.diagonal()[:-2] / np.sqrt(covariance[-1, -1])
    coefficients = np.linalg.lstsq(
        covariance[:-2, :-2] + np.diag(l2_penalties), covariance[:-2, -1]
    )[0]
    return np.append(coefficients, means[-1] - means[:-2] @ coefficients)
