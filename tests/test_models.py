"""Test model invariants: no data leakage, symmetry between sides, and probabilities strictly between 0 and 1."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from boutframe.jobs.predictions import win_model
from boutframe.models import finish, winner
from boutframe.models.features import FORM_FEATURE_NAMES
from boutframe.models.styles import compute_converged_fraction
from boutframe.models.trials import Trial, fit_trials
from boutframe.schemas import METRICS
from boutframe.scratch import materialize
from tests.helpers import add_input_file, assert_same_rows, values


@pytest.fixture(scope="module")
def bouts(spark):
    rng = random.Random(0)
    feature_diffs = [rng.gauss(0, 1) for _ in range(600)]
    rows = [
        (key, 2000 + key % 3, int(diff + rng.gauss(0, 1) > 0), [diff])
        for key, diff in enumerate(feature_diffs)
    ]
    return materialize(
        spark.createDataFrame(rows, ["fight_pk", "season", "res", "inputs"]).coalesce(1)
    )


def test_walk_forward_does_not_leak_current_or_future_season_labels(bouts):
    flipped_df = bouts.withColumn("res", F.expr("if(season = 2002, 1 - res, res)"))
    scored_df = winner.score_walk_forward(bouts, test_seasons=5)
    assert_same_rows(
        winner.score_walk_forward(flipped_df, test_seasons=5).drop("res"),
        scored_df.drop("res"),
    )
    assert set(values(scored_df, "season", "train_bouts")) == {(2001, 200), (2002, 400)}


def test_symmetric_model_probabilities_are_clipped_and_complementary(spark, bouts):
    extremes_df = spark.range(-1, 2).selectExpr("id", "array(id * 1e6) AS inputs")
    probs = values(
        winner.score(winner.fit(bouts, symmetric=True), extremes_df), "id", "win_prob"
    )
    assert probs == [
        (-1, winner.MIN_PROBABILITY),
        (0, 0.5),
        (1, 1 - winner.MIN_PROBABILITY),
    ]


def test_batched_trials_match_individually_fitted_models(bouts):
    bouts = bouts.withColumn(
        "inputs", F.expr("array(inputs[0], 5 + 9 * sin(fight_pk), fight_pk % 2)")
    ).repartition(3)
    for trial, weights in fit_trials(
        bouts, [Trial(0.001, 2001), Trial(1.0, 2002)]
    ).items():
        reference_model = winner.fit(
            bouts.filter(F.col("season") < trial.before), trial.penalty
        )
        assert weights.tolist() == pytest.approx(
            [*reference_model.coefficients, reference_model.intercept], abs=1e-10
        )


def test_auc_counts_tied_probabilities_as_half(spark):
    scored_df = spark.createDataFrame(
        [(1, 1, 0.8), (1, 1, 0.5), (1, 0, 0.5), (1, 0, 0.2)],
        ["season", "res", "win_prob"],
    )
    expected = {"season": 1, "bouts": 4, "log_loss": 0.458145365937, "auc": 0.875}
    assert_same_rows(winner.evaluate(scored_df, by="season"), [expected])


def test_auc_distinguishes_nearly_equal_probabilities(spark, split_everything):
    scored_df = spark.range(8).selectExpr(
        "1 AS season", "int(id >= 4) AS res", "0.5 + id * 1e-9 AS win_prob"
    )
    assert values(winner.evaluate(scored_df, by="season"), "auc") == [(1.0,)]


def test_detects_unconverged_clustering(spark):
    points = [
        ([float(coordinate)] * len(METRICS), cluster)
        for coordinate, cluster in ((0, 0), (1, 0), (9, 0), (10, 1))
    ]
    assert (
        compute_converged_fraction(
            spark.createDataFrame(points, ["vector", "prediction"])
        )
        == 0.75
    )


def test_fit_rejects_empty_training_set(bouts):
    with pytest.raises(ValueError, match="no bouts"):
        winner.fit(bouts.limit(0))


def test_finish_model_handles_unseen_outcome_and_weight_class(spark):
    inputs = F.array_repeat(F.col("id").cast("double"), len(FORM_FEATURE_NAMES)).alias(
        "inputs"
    )
    train_df = spark.range(20).select(
        F.expr("if(id % 3 = 0, 'ko', 'submission') AS outcome"), inputs
    )
    model = finish.fit(train_df.withColumn("weight_class", F.lit("old")))
    scored_df = finish.score(model, train_df.withColumn("weight_class", F.lit("new")))
    for probs in values(scored_df, "p_ko", "p_submission", "p_decision"):
        assert min(probs) > 0 and sum(probs) == pytest.approx(1, abs=1e-12)


def test_reuses_saved_model_when_refit_is_disabled(spark, tmp_path):
    def add_bouts(keys, year, winner_side):
        rows = [
            {
                "fight_pk": key,
                "side": side,
                "fighter": f"{key}/{side}",
                "fight_date": date(year, 1, 1),
            }
            | {"res": "W" if side == winner_side else "L"}
            for key in keys
            for side in (1, 2)
        ]
        add_input_file(tmp_path, "fighter_fights", rows)

    def predict_win_prob(**options):
        return (
            win_model(spark, str(tmp_path), str(tmp_path / "out"), **options)
            .first()
            .win_prob
        )

    add_input_file(tmp_path, "odds_raw", [])
    add_bouts([1, 2, 3], 2020, winner_side=1)
    add_bouts([4], 2020, winner_side=2)
    add_bouts([5], 2023, winner_side=2)
    assert predict_win_prob() == pytest.approx(0.75, abs=1e-3)
    add_bouts(range(6, 20), 2020, winner_side=2)
    assert predict_win_prob(refit=False) == pytest.approx(0.75, abs=1e-3)
