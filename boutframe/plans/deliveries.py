"""Validation, deduplication and ordering rules for ingested CSV records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.text import before
from boutframe.operators.joins import lookup
from boutframe.schemas import ODDS_COLUMNS
from boutframe.sources.csv_reader import LoadResult

HEADER_ALIASES = {"date": "date_text", "method": "finish_method", "time": "finish_time"}
"""Maps the short headers in existing history files to their canonical column names."""

REQUIRED_HISTORY_COLUMNS = ("cards", "fights", *HEADER_ALIASES.values())
"""A history file missing any of these columns would corrupt the bout keys or form metrics."""


def assign_sides(load_result: LoadResult) -> LoadResult:
    """Assign ``side`` in file order to bouts with exactly two records in a file, and quarantine all other records."""
    join_keys = ["file_name", "record_no"]
    sides_df = (
        load_result.rows.filter(F.isnotnull("fight_pk"))
        .groupBy("file_name", "fight_pk")
        .agg(
            F.count("*").alias("records"),
            F.array(F.min("record_no"), F.max("record_no")).alias("ends"),
        )
        .filter(F.col("records") == 2)
        .selectExpr(
            "file_name", "stack(2, 1, ends[0], 2, ends[1]) AS (side, record_no)"
        )
    )
    joined_df = load_result.rows.join(sides_df, join_keys, "left")
    reason = (
        F.when(F.isnull("fight_pk"), "no_key").otherwise("unpaired").alias("reason")
    )
    unpaired_df = joined_df.filter(F.isnull("side")).select(
        *join_keys, "record", reason
    )
    return LoadResult(
        joined_df.filter(F.isnotnull("side")), load_result.quarantine.union(unpaired_df)
    )


def deduplicate_listings(records_df: DataFrame) -> DataFrame:
    """Deduplicate odds listings, keeping the first occurrence's ``(file_id, record_no)`` and a ``copies`` count."""
    first_occurrence = F.min(F.struct("file_id", "record_no")).alias("first")
    listings_df = records_df.groupBy(*ODDS_COLUMNS).agg(
        first_occurrence, F.count("*").alias("copies")
    )
    return listings_df.select(*ODDS_COLUMNS, "first.*", "copies")


def to_initial_history(records_df: DataFrame) -> DataFrame:
    """Convert history file records, which are ordered newest first, into the initial raw history batch."""
    sorted_df = records_df.orderBy(F.desc("file_name"), F.desc("record_no"))
    return sorted_df.withColumns(
        {"row_id": F.monotonically_increasing_id(), "batch_id": F.lit(0).cast("bigint")}
    )


def select_importable_bouts(
    load_result: LoadResult, history_df: DataFrame
) -> LoadResult:
    """Select records for cards not yet in the history, and quarantine records missing a card or fight URL."""
    reason = F.when(F.isnull("cards"), "no_card").when(F.isnull("fights"), "no_fight")
    invalid_df = load_result.rows.filter(reason.isNotNull()).select(
        "file_name", "record_no", "record", reason
    )
    new_df = lookup(
        load_result.rows.filter(reason.isNull()),
        history_df.select("cards").distinct(),
        "cards",
        "left_anti",
    )
    return LoadResult(new_df, load_result.quarantine.union(invalid_df))


def delivery_order() -> list[Column]:
    """Return oldest-first sort keys: numeric file stem, then file name, then descending record number."""
    return [
        before("file_name", ".").try_cast("bigint").asc(),
        F.asc("file_name"),
        F.desc("record_no"),
    ]
