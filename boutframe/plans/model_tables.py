"""Feature tables for model training and scoring, joining each bout's odds with both fighters' form."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.functions.bouts import win_label
from boutframe.functions.distance import MAX_DISTANCE
from boutframe.functions.odds import parse_moneyline
from boutframe.operators.fuzzy import find_fuzzy_pairs
from boutframe.parallel import run_in_parallel
from boutframe.plans import form, odds
from boutframe.plans.cleaning import (
    get_bout_attributes,
    pair_fighters,
    pivot_sides,
    split_by_pairing,
)
from boutframe.schemas import METRICS
from boutframe.scratch import materialize

NAME_COLUMNS = ("fighter_a", "fighter_b")
PRICE_COLUMNS = ("fighter_a_ml", "fighter_b_ml")
EXPERIENCE_COLUMNS = ("prior_bouts_a", "prior_bouts_b")
FORM_COLUMNS = tuple(f"{metric}_{side}" for side in "ab" for metric in METRICS)

FORM_TOLERANCE = 1e-6
"""Absolute tolerance for treating two form values as equal."""


def _with_form(
    bouts: DataFrame,
    form_rows: DataFrame,
    *side_cols: str,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Add both sides' form and the ``res`` label. Form rows are wide, so they are joined last, on ``fight_pk``."""
    # Rows arrive partitioned by fighter, so partial aggregation before the shuffle would only add a needless sort.
    joined = bouts.join(
        pivot_sides(form_rows.repartition("fight_pk"), [*side_cols, "form"]), "fight_pk"
    )
    columns = [
        column
        for side in "ab"
        for column in form.unpack_metrics_sql(f"form_{side}", f"_{side}", metrics)
    ]
    return joined.withColumn("res", win_label(F.col("res_a"))).selectExpr(
        "* EXCEPT (form_a, form_b)", *columns
    )


def model_table(
    fighter_fights: DataFrame,
    odds_raw: DataFrame,
    all_ordinals: bool = False,
    chronological_ties: bool = False,
    max_dist: int = MAX_DISTANCE,
    pairs: DataFrame | None = None,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Return one row per bout and odds match, with both fighters' form and ``res`` = 1 if side a won.

    Odds matching can duplicate or drop bouts, and form can leak data from same-day bouts.
    :func:`build_point_in_time_table` avoids both. Callers can pass precomputed fighter ``pairs``, as well as
    ``spellings`` from :func:`~boutframe.plans.odds.find_matchup_spellings`.
    """
    pairs = (
        materialize(pair_fighters(fighter_fights), compact=True)
        if pairs is None
        else pairs
    )
    matched, form_rows = run_in_parallel(
        pairs.sparkSession,
        lambda: odds.match_odds(
            pairs, odds_raw, all_ordinals, max_dist=max_dist, spellings=spellings
        ),
        lambda: form.compute_packed_form(fighter_fights, chronological_ties),
    )
    # Take names and results from the form rows to keep them out of the odds-matching shuffles.
    bouts = _with_form(
        matched.select("fight_pk", *PRICE_COLUMNS), form_rows, "fighter", "res"
    )
    return bouts.select("fight_pk", "res", *NAME_COLUMNS, *PRICE_COLUMNS, *FORM_COLUMNS)


def find_corrected_bouts(
    old_fighters: DataFrame,
    old_table: DataFrame,
    new_fighters: DataFrame,
    new_table: DataFrame,
) -> DataFrame:
    """Find bouts whose division, model row count or form differs once same-day bouts are ordered chronologically."""

    def summarize(fighters: DataFrame, table: DataFrame, version: str) -> DataFrame:
        pivoted_form = pivot_sides(
            form.compute_packed_form(fighters, chronological_ties=version == "new"),
            ["form"],
        )
        bouts = get_bout_attributes(fighters).join(pivoted_form, "fight_pk")
        return bouts.join(table.groupBy("fight_pk").count(), "fight_pk", "left").select(
            "fight_pk",
            F.col("weight_class").alias(f"{version}_division"),
            F.zeroifnull("count").alias(f"{version}_model_rows"),
            F.concat("form_a", "form_b").alias(f"{version}_form"),
        )

    compared = summarize(old_fighters, old_table, "old").join(
        summarize(new_fighters, new_table, "new"), "fight_pk"
    )
    changes = f"size(filter(old_form, (value, at) -> abs(value - new_form[at]) > {FORM_TOLERANCE})) AS form_changes"
    columns = (
        "fight_pk",
        "old_division",
        "new_division",
        "old_model_rows",
        "new_model_rows",
    )
    report = compared.selectExpr(*columns, changes)
    return report.filter(
        "old_division != new_division OR old_model_rows != new_model_rows OR form_changes > 0"
    )


def with_prior_form(
    bouts: DataFrame, fighter_fights: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Add the ``res`` label and both fighters' form and bout counts from strictly before each bout's date."""
    return _with_form(
        bouts,
        form.compute_packed_form_before_date(fighter_fights, metrics),
        "prior_bouts",
        metrics=metrics,
    )


def build_priced_bouts(
    fighter_fights: DataFrame, odds_raw: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return each bout with its :func:`with_prior_form` columns and best-matching odds (null if unmatched)."""
    pairs, _ = split_by_pairing(fighter_fights)
    return with_prior_form(
        odds.match_odds_best(pairs, odds_raw), fighter_fights, metrics
    )


def build_point_in_time_table(
    fighter_fights: DataFrame, odds_raw: DataFrame
) -> DataFrame:
    """Return exactly one point-in-time row per bout. Only the ``res`` label depends on same-day or later bouts."""
    return build_priced_bouts(fighter_fights, odds_raw).select(
        "fight_pk",
        "fight_date",
        "res",
        *NAME_COLUMNS,
        *PRICE_COLUMNS,
        *EXPERIENCE_COLUMNS,
        *FORM_COLUMNS,
    )


def build_upcoming_matchups(
    fighter_fights: DataFrame, odds_raw: DataFrame
) -> DataFrame:
    """Return upcoming matchups with their odds and the current form of the closest fuzzy match for each name."""
    moneylines = [
        parse_moneyline(f"{name}_odds").alias(f"{name}_ml") for name in NAME_COLUMNS
    ]
    upcoming = odds_raw.filter(F.col("card") == odds.FUTURE_CARD).dropna(
        subset=list(NAME_COLUMNS)
    )
    matchups = upcoming.select(*NAME_COLUMNS, *moneylines).distinct()

    listed = upcoming.select(F.explode(F.array(*NAME_COLUMNS)).alias("listed"))
    nearest = F.min_by("fighter", F.struct("distance", "fighter")).alias("fighter")
    resolved = materialize(
        find_fuzzy_pairs(fighter_fights, listed, "fighter", "listed")
        .groupBy("listed")
        .agg(nearest)
    )
    # Aggregate to one row per fighter before the join so hot keys cannot cause skew, regardless of session config.
    current_form = form.compute_current_form(
        form.merge_recent_bouts(form.to_recent_bouts(fighter_fights))
    )
    form_lookup = materialize(
        resolved.join(current_form, "fighter", "left").select(
            "listed", "fighter", "bouts", *METRICS
        )
    )

    for side in "ab":
        side_cols = [
            f"{name}_{side}" for name in ("fighter", "matched", "prior_bouts", *METRICS)
        ]
        matchups = matchups.join(
            form_lookup.toDF(*side_cols), f"fighter_{side}", "left"
        )
    features = [*EXPERIENCE_COLUMNS, *FORM_COLUMNS]
    return matchups.fillna(0, features).select(
        *NAME_COLUMNS, *PRICE_COLUMNS, "matched_a", "matched_b", *features
    )
