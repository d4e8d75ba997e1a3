"""Jobs that compute fighter form features and join them with odds to build model tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.functions.distance import MAX_DISTANCE
from boutframe.plans import cleaning, form, history, model_tables, names
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.store import MergeTable, last_write_wins, publish_snapshots
from boutframe.sources.tables import read_table, read_tables


def lag_features(
    spark: SparkSession, input_dir: str, chronological_ties: bool = False
) -> DataFrame:
    """Add 45 lag columns to each fighter row: 15 metrics for each of the fighter's previous three bouts."""
    return form.build_lag_features(
        read_table(spark, input_dir, "fighter_fights"), chronological_ties
    )


def fighter_form_strict(
    spark: SparkSession, input_dir: str, chronological_ties: bool = False
) -> DataFrame:
    """Replace each metric with its mean over the fighter's previous three bouts, requiring all three values."""
    return form.compute_fighter_form_strict(
        read_table(spark, input_dir, "fighter_fights"), chronological_ties
    )


def fighter_form(
    spark: SparkSession, input_dir: str, chronological_ties: bool = False
) -> DataFrame:
    """Replace each metric with its mean over up to three of the fighter's previous bouts, or 0 for a debut."""
    return form.fighter_form(
        read_table(spark, input_dir, "fighter_fights"), chronological_ties
    )


def fighter_form_before_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute form from strictly earlier dates to prevent leakage from same-day bouts."""
    return form.compute_form_before_date(read_table(spark, input_dir, "fighter_fights"))


def fighter_form_merged_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute form from earlier dates using canonical names, so a misspelling is not treated as a new fighter."""
    fighter_fights, odds_raw = read_tables(
        spark, input_dir, "fighter_fights", "odds_raw"
    )
    aliases = materialize(names.build_alias_groups(fighter_fights, odds_raw))
    return form.compute_form_before_date(
        names.with_canonical_names(fighter_fights, aliases)
    )


def form_increment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored form table to the latest history batch and return the upserted rows.

    The first run initialises the table from all earlier batches. Later runs apply every unprocessed batch.
    """
    bouts = read_table(spark, input_dir, "fights_raw")
    latest_batch_id = history.get_latest_batch_id(bouts) or 0
    table = MergeTable(
        spark,
        resolve_output_dir(spark, output_dir),
        "form",
        last_write_wins("row_id", "side"),
    )
    if not table.exists():
        prior_bouts = bouts.filter(F.col("batch_id") < latest_batch_id)
        table.upsert(
            form.build_form_table(form.build_stable_fighter_rows(prior_bouts)),
            label=str(latest_batch_id - 1),
        )
    new_bouts = bouts.filter(F.col("batch_id") > int(table.last_label()))
    changes = materialize(form.compute_form_upserts(table.read(), bouts, new_bouts))
    table.upsert(changes.drop("change_type"), label=str(latest_batch_id))
    return changes


def model_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    all_ordinals: bool = False,
    chronological_ties: bool = False,
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Build the model table: each bout with its matched odds, both fighters' form and a win label for side a.

    Bouts without exactly one row per side cannot be modelled and are written to the ``unpaired_bouts`` table.
    """
    fighter_fights, odds_raw = read_tables(
        spark, input_dir, "fighter_fights", "odds_raw"
    )
    paired_df, unpaired_df = cleaning.split_by_pairing(fighter_fights)
    model_df = model_tables.model_table(
        fighter_fights, odds_raw, all_ordinals, chronological_ties, max_dist, paired_df
    )
    return publish_snapshots(
        output_dir, model_table=model_df, unpaired_bouts=unpaired_df
    )


def model_table_point_in_time(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a point-in-time model table with exactly one row per bout, using only data known before its date."""
    model_df = model_tables.build_point_in_time_table(
        *read_tables(spark, input_dir, "fighter_fights", "odds_raw")
    )
    return publish_snapshots(output_dir, model_table_point_in_time=model_df)


def upcoming_matchup_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build model features for upcoming matchups from their listed odds and both fighters' current form."""
    return model_tables.build_upcoming_matchups(
        *read_tables(spark, input_dir, "fighter_fights", "odds_raw")
    )
