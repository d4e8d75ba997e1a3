"""Tune the win model's penalty with walk-forward validation and report feature importance for the best model."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.models import winner
from boutframe.models.trials import Trial, fit_trials
from boutframe.scratch import materialize

PENALTIES = (0.001, 0.01, 0.1, 1.0)

FOLDS = 2
PERIOD_SEASONS = 2
"""Number of seasons in each validation fold and in the final holdout period, which is excluded from tuning."""


class TuningResult(NamedTuple):
    model: winner.WinModel
    report: DataFrame
    """``(kind, place, name, log_loss, loss_increase)``.

    A ``setting`` row holds the validation loss and its increase over the best setting. A ``feature`` row holds the
    best model's holdout loss with that feature ablated, and its increase over the loss with all features.
    """


def tune_and_explain(
    bouts: DataFrame,
    feature_names: Sequence[str],
    penalties: Sequence[float] = PENALTIES,
) -> TuningResult:
    """Select a penalty by expanding-window validation, then run feature ablation on the final holdout period."""
    season = F.col("season")
    seasons = list(winner.count_bouts_before_season(bouts))
    if len(seasons) < 3:
        raise ValueError(
            "Tuning needs three seasons: one each to train, validate and explain on"
        )
    period_length = min(PERIOD_SEASONS, (len(seasons) - 1) // 2)
    cutoffs = sorted(seasons[-period_length:0:-period_length][: FOLDS + 1])

    weights = fit_trials(
        bouts, [Trial(*trial) for trial in product(penalties, cutoffs[:-1])]
    )

    def score_fold(penalty: float, period: tuple[int, int]) -> DataFrame:
        start, end = period
        validation_df = bouts.filter(season.between(start, end - 1)).withColumn(
            "penalty", F.lit(penalty)
        )
        return winner.score_by_weights(
            weights[Trial(penalty, start)].tolist(), validation_df
        )

    predictions = reduce(
        DataFrame.union,
        (score_fold(*trial) for trial in product(penalties, pairwise(cutoffs))),
    )
    loss = winner.log_loss(F.col("win_prob")).alias("log_loss")
    losses = materialize(predictions.groupBy("penalty").agg(loss))
    best = losses.orderBy("log_loss", "penalty").first()
    settings = losses.withColumns(
        {
            "name": F.format_string("penalty=%s", "penalty"),
            "loss_increase": F.col("log_loss") - best.log_loss,
        }
    )

    model = winner.fit(bouts.filter(season < cutoffs[-1]), best.penalty)
    ablation_losses = winner.compute_ablation_losses(
        model, bouts.filter(season >= cutoffs[-1]), feature_names
    )
    ranked_settings = _rank_results(settings, "setting", F.asc("loss_increase"))
    return TuningResult(
        model,
        ranked_settings.union(
            _rank_results(ablation_losses, "feature", F.desc("loss_increase"))
        ),
    )


def _rank_results(results: DataFrame, kind: str, order: Column) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("kind").orderBy(order, "name"))
        .alias("place")
    )
    return results.withColumn("kind", F.lit(kind)).select(
        "kind", rank, "name", "log_loss", "loss_increase"
    )
