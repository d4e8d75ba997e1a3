"""Logistic regression for win probability, with evaluation methods that avoid look-ahead bias.

Input bouts must have the label ``res`` and the feature array ``inputs`` from :mod:`boutframe.models.features`.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import accumulate

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as WinModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.operators.ordered import OrderedGroups
from boutframe.parallel import run_in_parallel

MIN_PROBABILITY = 1e-6
"""Lower bound on predicted probabilities, so that no outcome has probability 0."""

DEFAULT_PENALTY = 0.01

TOLERANCE, MAX_PASSES = 1e-3, 25
"""Training stops when every weight changes by less than ``TOLERANCE``, or after ``MAX_PASSES`` iterations."""


def _with_feature_vector(bouts: DataFrame) -> DataFrame:
    return bouts.withColumn("features", array_to_vector(F.col("inputs")))


def require_training_data(bouts: DataFrame) -> None:
    if bouts.isEmpty():
        raise ValueError("There are no bouts to train on")


def fit(
    bouts: DataFrame, penalty: float = DEFAULT_PENALTY, symmetric: bool = False
) -> WinModel:
    """Fit a ridge model by iteratively reweighted least squares (IRLS), which needs only a few passes over the data.

    A ``symmetric`` model has no intercept, so negating the features gives exactly the complementary probability.
    """
    require_training_data(bouts)
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="res",
        regParam=penalty,
        fitIntercept=not symmetric,
        tol=TOLERANCE,
    )
    return regression.setMaxIter(MAX_PASSES).fit(
        _with_feature_vector(bouts.select("res", "inputs"))
    )


def score(model: WinModel, bouts: DataFrame) -> DataFrame:
    """Add ``win_prob``, the probability that side a wins."""
    return model.transform(_with_feature_vector(bouts)).select(
        *bouts.columns, _clip_probability("prediction").alias("win_prob")
    )


def score_by_weights(weights: Sequence[float], bouts: DataFrame) -> DataFrame:
    """Add ``win_prob`` as :func:`score` does, using explicit weights with the intercept last."""
    terms = F.zip_with(
        "inputs", F.lit(list(weights[:-1])), lambda value, weight: value * weight
    )
    log_odds = F.aggregate(terms, F.lit(weights[-1]), lambda acc, term: acc + term)
    return bouts.withColumn("win_prob", _clip_probability(1 / (1 + F.exp(-log_odds))))


def _clip_probability(prob: Column | str) -> Column:
    return F.least(F.greatest(prob, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY))


def log_loss(prob: Column) -> Column:
    """Return an aggregate expression for the mean log loss against the label ``res``."""
    return F.avg(-F.log(F.when(F.col("res") == 1, prob).otherwise(1 - prob)))


def count_bouts_before_season(bouts: DataFrame) -> dict[int, int]:
    """Map each ``season``, in ascending order, to the total number of bouts in earlier seasons."""
    season_counts = dict(sorted(bouts.groupBy("season").count().collect()))
    return dict(
        zip(season_counts, accumulate(season_counts.values(), initial=0), strict=False)
    )


def score_walk_forward(bouts: DataFrame, test_seasons: int) -> DataFrame:
    """Score each of the last ``test_seasons`` seasons with a model trained on all earlier bouts.

    The first season is never scored. ``train_bouts`` holds the size of the training set.
    """
    season = F.col("season")
    train_counts = count_bouts_before_season(bouts)

    def score_season(test_season: int) -> DataFrame:
        test_df = bouts.filter(season == test_season).withColumn(
            "train_bouts", F.lit(train_counts[test_season])
        )
        return score(fit(bouts.filter(season < test_season)), test_df)

    tasks = [
        partial(score_season, test_season)
        for test_season in list(train_counts)[1:][-test_seasons:]
    ]
    empty_df = bouts.limit(0).selectExpr("*", "0L AS train_bouts", "0D AS win_prob")
    return reduce(
        DataFrame.union, run_in_parallel(bouts.sparkSession, *tasks), empty_df
    )


def evaluate(predictions: DataFrame, by: str) -> DataFrame:
    """Compute ``bouts``, ``log_loss`` and ROC ``auc`` for each value of ``by``. Tied scores get half credit in AUC."""
    prob = F.col("win_prob")
    score_groups = predictions.groupBy(by, prob).agg(
        F.count("*").alias("bouts"),
        F.sum("res").cast("double").alias("wins"),
        log_loss(prob).alias("log_loss"),
    )
    bouts, wins = F.col("bouts"), F.col("wins")
    losses = bouts - wins
    return (
        OrderedGroups.of(
            score_groups, by, [prob], sizes=predictions.groupBy(by).count()
        )
        .with_running_sums(losses_so_far=losses)
        .rows()
        .withColumn("outranked", F.col("losses_so_far") - losses / 2)
        .groupBy(by)
        .agg(
            F.sum(bouts).alias("bouts"),
            (F.sum(F.col("log_loss") * bouts) / F.sum(bouts)).alias("log_loss"),
            F.try_divide(
                F.sum(wins * F.col("outranked")), F.sum(wins) * F.sum(losses)
            ).alias("auc"),
        )
    )


def compute_ablation_losses(
    model: WinModel, bouts: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Compute ``(name, log_loss, loss_increase)`` in a single pass, zeroing the features with each name in turn."""
    weights = F.lit(model.coefficients.toArray().tolist())
    terms = bouts.select(
        "res",
        F.zip_with("inputs", weights, lambda value, weight: value * weight).alias(
            "terms"
        ),
    )
    sum_exprs = {
        name: " + ".join(
            f"terms[{i}]" for i, other in enumerate(names) if other == name
        )
        for name in names
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in sum_exprs.items())
    effects = terms.select(
        "res",
        F.aggregate(
            "terms", F.lit(model.intercept), lambda acc, term: acc + term
        ).alias("log_odds"),
        F.expr(f"stack({len(sum_exprs)}, {stack_args}) AS (name, effect)"),
    )

    def compute_loss(log_odds: Column) -> Column:
        return log_loss(_clip_probability(1 / (1 + F.exp(-log_odds))))

    ablated_loss = compute_loss(F.col("log_odds") - F.col("effect"))
    return effects.groupBy("name").agg(
        ablated_loss.alias("log_loss"),
        (ablated_loss - compute_loss(F.col("log_odds"))).alias("loss_increase"),
    )
