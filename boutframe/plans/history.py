"""Raw history maintenance: deduplication, upserts, key remapping and derived views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.functions.bouts import division
from boutframe.functions.dates import parse_long_date
from boutframe.operators.latest import latest_per_key
from boutframe.operators.ordered import OrderedGroups
from boutframe.schemas import BOUT_COLUMNS, COUNTS, HISTORY_COLUMNS, SUMMARY_COLUMNS


def get_latest_batch_id(history: DataFrame) -> int | None:
    return history.agg(F.max("batch_id")).first()[0]


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their IDs, keeping the latest and adding a ``copies`` count."""
    return (
        history.groupBy(*BOUT_COLUMNS)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("batch_id", "row_id").alias("batch_id"),
            F.count("*").alias("copies"),
        )
        .select(*HISTORY_COLUMNS, "copies")
    )


def get_latest_summaries(history: DataFrame) -> DataFrame:
    """Return the most recently stored summary for each fight URL."""
    return latest_per_key(
        history.select("fights", "row_id", *SUMMARY_COLUMNS), ["fights"], ["row_id"]
    ).drop("row_id")


def build_summary_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Set ``origin`` on each incoming summary: "updated" if its fight is in ``existing``, else "inserted"."""
    existing_keys = existing.select("fights", F.lit("updated").alias("origin"))
    upserts = incoming.join(existing_keys, "fights", "left").fillna(
        {"origin": "inserted"}
    )
    return upserts.select("fights", "origin", *SUMMARY_COLUMNS)


def build_key_mapping(history: DataFrame) -> DataFrame:
    """Return each bout's dense key before and after the latest batch, for tables that still use the old keys."""
    is_prior_batch = F.col("batch_id") < get_latest_batch_id(history)
    bouts = history.select(
        "row_id", "batch_id", "fights", parse_long_date("date_text").alias("fight_date")
    )
    return (
        OrderedGroups.of(bouts, "fight_date", ["row_id"])
        .rows_with_table_sums(old_pk=is_prior_batch.cast("int"), new_pk=F.lit(1))
        .withColumn("old_pk", F.when(is_prior_batch, F.col("old_pk")))
        .selectExpr(
            "row_id",
            "fights",
            "fight_date",
            "old_pk",
            "new_pk",
            "new_pk - old_pk AS key_shift",
        )
    )


def map_titles_to_divisions(history: DataFrame) -> DataFrame:
    """Return each distinct bout title with its bout count and the divisions it maps to."""
    title = F.col("title")
    titles = history.groupBy(F.col("weight_class").alias("title")).agg(
        F.count("*").alias("bouts")
    )
    return titles.withColumns(
        {
            "division": division(title),
            "fine_division": division(title, keep_light_heavyweight=True),
        }
    )


def unpivot_statistics(history: DataFrame) -> DataFrame:
    """Unpivot to one row per stored bout, side and count statistic, including the opponent's value."""
    stack_rows = [
        f"{side}, '{stat}', fighter_{side}_fighter, fighter_{side}_{stat}, fighter_{opponent_side}_{stat}"
        for side, opponent_side in ((1, 2), (2, 1))
        for stat in COUNTS
    ]
    return history.selectExpr(
        "row_id",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (side, stat, fighter, stat_value, opponent_value)",
    )
