"""Jobs that clean, reshape and maintain the raw history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.plans import cleaning, fight_pages, history, schedules
from boutframe.plans.page_store import extract_current
from boutframe.schemas import SUMMARY_COLUMNS
from boutframe.scratch import materialize, resolve_output_dir, releases_steps
from boutframe.sources.store import MergeTable, last_write_wins, publish_snapshots
from boutframe.sources.tables import read_repartitioned_pages, read_table


def clean_fights(
    spark: SparkSession, input_dir: str, keep_light_heavyweight: bool = False
) -> DataFrame:
    """Cast the raw history's columns, recompute accuracies, normalize method and division, and number bouts by date."""
    return cleaning.clean_fights(
        read_table(spark, input_dir, "fights_raw"), keep_light_heavyweight
    )


def fighter_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keep_light_heavyweight: bool = False,
) -> DataFrame:
    """Rebuild the fighter table from the raw history: two rows per bout, with offence, defence and damage."""
    bouts = clean_fights(spark, input_dir, keep_light_heavyweight)
    return publish_snapshots(output_dir, fighter_fights=cleaning.fighter_rows(bouts))


def pair_fighters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Combine each bout's two fighter rows into one, with the lookup key used to match its odds."""
    return cleaning.pair_fighters(read_table(spark, input_dir, "fighter_fights"))


def dedupe_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw history with exact duplicates removed, keeping the latest copy of each row."""
    return publish_snapshots(
        output_dir,
        deduplicated_history=history.deduplicate_history(
            read_table(spark, input_dir, "fights_raw")
        ),
    )


def upsert_corrected_fights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected statistics and overturned results into a table with one summary per fight URL."""
    table = MergeTable(
        spark,
        resolve_output_dir(spark, output_dir),
        "corrected_fights",
        last_write_wins("fights"),
    )
    if not table.exists():
        initial_summaries = history.get_latest_summaries(
            read_table(spark, input_dir, "fights_raw")
        )
        table.upsert(
            initial_summaries.select(
                "fights", F.lit("kept").alias("origin"), *SUMMARY_COLUMNS
            ),
            "start",
        )
    parsed_summaries = fight_pages.read_summaries(
        read_repartitioned_pages(spark, input_dir, "fight_pages"), extract_current
    )
    table.upsert(
        history.build_summary_upserts(
            table.read(), fight_pages.filter_valid_fetches(parsed_summaries)
        )
    )
    return table.read()


def fight_key_shift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map bout keys before the latest batch to those after it; a late-arriving card renumbers subsequent bouts."""
    return history.build_key_mapping(read_table(spark, input_dir, "fights_raw"))


def normalize_division(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each distinct bout title to its division, with and without a separate light heavyweight division."""
    return history.map_titles_to_divisions(read_table(spark, input_dir, "fights_raw"))


def side_stats_long(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the raw history to one row per bout, side and statistic, including the opponent's value."""
    return history.unpivot_statistics(read_table(spark, input_dir, "fights_raw"))


@releases_steps
def safe_map_rows(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Expand each stored bout into its rounds and their lengths. A bout that fails yields a single error row.

    Failures are also written to ``round_lengths_rejects``. To apply a custom function with the same error handling,
    see :mod:`boutframe.operators.mapping`.
    """
    rounds = materialize(
        schedules.compute_round_lengths(read_table(spark, input_dir, "fights_raw"))
    )
    rejects = rounds.filter("failed").select("row_id", "fights", "error")
    return publish_snapshots(
        output_dir, round_lengths=rounds, round_lengths_rejects=rejects
    )
