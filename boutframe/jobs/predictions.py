"""Jobs that train, evaluate and apply the win and finish-method models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.functions.bouts import finish_outcome
from boutframe.models import features, finish, tuning, winner
from boutframe.parallel import run_in_parallel
from boutframe.plans import betting, model_tables
from boutframe.plans.cleaning import get_bout_attributes
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.store import ModelFolder, publish_snapshots
from boutframe.sources.tables import read_table, read_tables

HOLDOUT_START = "2022-01-01"
"""Models are trained on the bouts before this date, and evaluated on the rest."""


def _build_labelled_examples(
    bouts: DataFrame, features_col: Column, label: str = "res"
) -> DataFrame:
    """Return the dated, labelled bouts with their features, materialized because fitting makes multiple passes."""
    labelled = bouts.dropna(subset=["fight_date", label])
    season = F.year("fight_date").alias("season")
    return materialize(
        labelled.select(
            "fight_pk", "fight_date", season, label, features_col.alias("inputs")
        ),
        compact=True,
    )


def _load_bouts_with_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    return model_tables.build_priced_bouts(
        *read_tables(spark, input_dir, "fighter_fights", "odds_raw")
    )


def _load_bouts_without_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    fighter_fights = read_table(spark, input_dir, "fighter_fights")
    return model_tables.with_prior_form(
        get_bout_attributes(fighter_fights), fighter_fights
    )


def win_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
    refit: bool = True,
) -> DataFrame:
    """Train and save a win model on the odds and form of pre-holdout bouts, and score the holdout set.

    If ``refit`` is false, score with the latest model saved in the output directory instead.
    """
    bouts = _build_labelled_examples(
        _load_bouts_with_odds(spark, input_dir), features.odds_and_form_features()
    )
    is_training = F.col("fight_date") < holdout_start
    model_folder = ModelFolder(
        spark, resolve_output_dir(spark, output_dir), "win_model"
    )
    if refit:
        model = winner.fit(bouts.filter(is_training))
        model_folder.replace(model)
    else:
        model = winner.WinModel.load(model_folder.newest_folder())
    return winner.score(model, bouts.filter(~is_training)).select(
        "fight_pk", "fight_date", "res", "win_prob"
    )


def walk_forward_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    test_seasons: int = 5,
) -> DataFrame:
    """Run walk-forward validation of a form-only win model by season, training each fold only on earlier seasons."""
    output_dir = resolve_output_dir(spark, output_dir)
    scored = winner.score_walk_forward(
        _build_labelled_examples(
            _load_bouts_without_odds(spark, input_dir), features.form_diff_features()
        ),
        test_seasons,
    )
    predictions = publish_snapshots(
        output_dir,
        walk_forward=scored.select(
            "fight_pk", "season", "res", "train_bouts", "win_prob"
        ),
    )
    publish_snapshots(
        output_dir, walk_forward_metrics=winner.evaluate(predictions, by="season")
    )
    return predictions


def score_upcoming_matchups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score upcoming matchups with a model that is trained on all decided bouts and invariant to side order."""

    def fit_model() -> winner.WinModel:
        decided_bouts = _load_bouts_with_odds(spark, input_dir).filter(
            F.col("res_a").isin("W", "L")
        )
        return winner.fit(
            _build_labelled_examples(decided_bouts, features.odds_and_form_features()),
            symmetric=True,
        )

    def build_matchup_features() -> DataFrame:
        matchups = model_tables.build_upcoming_matchups(
            *read_tables(spark, input_dir, "fighter_fights", "odds_raw")
        )
        columns = (*model_tables.NAME_COLUMNS, *model_tables.PRICE_COLUMNS)
        return matchups.select(
            *columns, features.odds_and_form_features().alias("inputs")
        )

    model, upcoming = run_in_parallel(spark, fit_model, build_matchup_features)
    return publish_snapshots(
        output_dir, upcoming_predictions=winner.score(model, upcoming).drop("inputs")
    )


def value_bet_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: str = HOLDOUT_START,
) -> DataFrame:
    """Backtest one-unit value bets on the holdout set with a model trained on earlier bouts, and write the totals."""
    output_dir = resolve_output_dir(spark, output_dir)
    columns = ("fight_pk", "fight_date", "res", *model_tables.PRICE_COLUMNS)
    settled_bouts = betting.filter_settled_bouts(
        _load_bouts_with_odds(spark, input_dir)
    )
    bouts = materialize(
        settled_bouts.select(
            *columns, features.odds_and_form_features().alias("inputs")
        ),
        compact=True,
    )
    is_training = F.coalesce(F.col("fight_date") < holdout_start, F.lit(False))
    scored = winner.score(
        winner.fit(bouts.filter(is_training)), bouts.filter(~is_training)
    )
    bets = publish_snapshots(
        output_dir, value_bets=betting.with_value_bets(scored.drop("inputs"))
    )
    totals = bets.selectExpr(
        "count_if(bet_side > 0) AS bets", "zeroifnull(sum(profit)) AS profit"
    )
    publish_snapshots(output_dir, value_bet_totals=totals)
    return bets


def finish_method_model(
    spark: SparkSession,
    input_dir: str,
    holdout_start: str = HOLDOUT_START,
    division_slots: int = finish.DIVISION_HASH_BUCKETS,
) -> DataFrame:
    """Predict from division and prior form whether holdout bouts end by knockout, submission or decision."""
    bouts = _load_bouts_without_odds(spark, input_dir).select(
        "fight_pk",
        "fight_date",
        "weight_class",
        finish_outcome(F.col("finish_method")).alias("outcome"),
        features.form_sum_features().alias("inputs"),
    )
    bouts = materialize(bouts.dropna(subset=["fight_date", "outcome"]))
    is_training = F.col("fight_date") < holdout_start
    model = finish.fit(bouts.filter(is_training), division_slots=division_slots)
    scored = finish.score(model, bouts.filter(~is_training))
    return scored.drop("fight_date", "weight_class", "inputs")


def tune_and_explain_win_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the win model's hyperparameters by time-ordered validation, and rank the best model's feature importances."""
    output_dir = resolve_output_dir(spark, output_dir)
    bouts = _build_labelled_examples(
        _load_bouts_with_odds(spark, input_dir), features.odds_and_form_features()
    )
    model, report = tuning.tune_and_explain(bouts, features.ODDS_AND_FORM_FEATURE_NAMES)
    ModelFolder(spark, output_dir, "tuned_win_model").replace(model)
    return publish_snapshots(output_dir, win_model_tuning=report)
