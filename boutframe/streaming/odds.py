"""Streaming jobs for odds listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.plans import odds
from boutframe.plans.cleaning import pair_fighters
from boutframe.schemas import ODDS_COLUMNS
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.keyed import KeyedTable
from boutframe.sources.store import MergeTable
from boutframe.sources.tables import read_stream, read_table
from boutframe.streaming.runner import for_each_batch


def stream_odds_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming listings to the odds history, skipping duplicates of any earlier listing.

    Batches are deduplicated against the history table, whose layout lets each batch read only the parts that could
    contain its listings. Streaming deduplication would keep a second copy of the history in the state store, and
    would send every copy of a heavily duplicated listing to one task.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    history = KeyedTable(
        spark, output_dir, "odds_listings", ODDS_COLUMNS, keys=list(ODDS_COLUMNS)
    )
    listings = read_stream(spark, input_dir, "odds_raw", files_per_batch)
    for_each_batch(listings, output_dir, "odds_merge", history.append_new)
    return history.read()


def _select_best_match_per_bout(matches: DataFrame) -> DataFrame:
    best_match = F.min_by(
        F.struct(*odds.BEST_MATCH_COLUMNS), F.struct(*odds.OFFER_RANKING)
    )
    return matches.groupBy("fight_pk").agg(best_match.alias("best")).select("best.*")


def stream_odds_match(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join incoming listings to known bouts by date and fuzzy name match, keeping the best listing per bout."""
    output_dir = resolve_output_dir(spark, output_dir)
    bouts = materialize(pair_fighters(read_table(spark, input_dir, "fighter_fights")))
    table = MergeTable(spark, output_dir, "best_odds", _select_best_match_per_bout)

    def match_batch(listings: DataFrame, batch_label: str) -> None:
        dates = (
            odds.clean_odds(listings, all_ordinals=True)
            .selectExpr("odds_date AS fight_date")
            .distinct()
        )
        candidate_bouts = bouts.join(materialize(dates), "fight_date", "left_semi")
        matches = odds.match_odds_best(candidate_bouts, listings).filter(
            F.isnotnull("distance")
        )
        table.upsert(matches.select(*odds.BEST_MATCH_COLUMNS), batch_label)

    for_each_batch(
        read_stream(spark, input_dir, "odds_raw", files_per_batch),
        output_dir,
        "odds_match",
        match_batch,
    )
    return table.read()
