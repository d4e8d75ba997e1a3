"""The weekly pipeline: ingest stored pages into the raw history and refresh the downstream tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.archive import Archive
from boutframe.backfill import Backfill
from boutframe.functions.distance import MAX_DISTANCE
from boutframe.functions.odds import ODDS_SITE
from boutframe.parallel import run_in_parallel
from boutframe.plans import cleaning, ingest, model_tables, odds
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.store import publish_snapshots
from boutframe.sources.tables import read_table, read_tables

_PAGE_TABLES = ("index_pages", "card_pages", "fight_pages")


def _open_or_create_archive(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> Archive:
    """Open the output directory's archive, initializing it from the input history if it is new."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    if not archive.history.exists():
        archive.start_from(read_table(spark, input_dir, "fights_raw"))
    return archive


def _extract_new_cards(
    archive: Archive, input_dir: str
) -> tuple[ingest.IngestResult, DataFrame]:
    """Return the ingest result and run counts for unseen cards. A new archive is seeded and indexed in parallel."""
    spark = archive.spark
    pages = read_table(spark, input_dir, "index_pages"), *archive.pages(
        input_dir, "card", "fight"
    )
    seen_cards = (
        archive.index.cards()
        if archive.history.exists()
        else read_table(spark, input_dir, "fights_raw")
    )
    _, result_and_counts = run_in_parallel(
        spark,
        lambda: _open_or_create_archive(
            spark, input_dir, archive.folder
        ).index.catch_up(),
        lambda: ingest.ingest_unseen_cards(*pages, seen_cards),
    )
    return result_and_counts


def weekly_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keep_light_heavyweight: bool = False,
) -> DataFrame:
    """Ingest unseen cards, refresh the fighter table and its CSV export, and log the run."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    archive.run(
        *_extract_new_cards(archive, input_dir),
        rebuild=lambda: archive.refresh_fighters(keep_light_heavyweight)
    )
    return archive.fighters.read()


def pages_to_model_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    keep_light_heavyweight: bool = False,
    all_ordinals: bool = False,
    chronological_ties: bool = False,
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Run the weekly refresh and build the model table from its fighter table, recomputing only stale data."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    weekly_refresh(spark, input_dir, archive.folder, keep_light_heavyweight)
    odds_raw = read_table(spark, input_dir, "odds_raw")
    return archive.refresh_model_table(
        odds_raw, all_ordinals, chronological_ties, max_dist
    )


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    site: str = ODDS_SITE,
    keep_light_heavyweight: bool = False,
    all_ordinals: bool = False,
    chronological_ties: bool = False,
    max_dist: int = MAX_DISTANCE,
) -> DataFrame:
    """Run the weekly refresh, refresh the odds of the latest date's fighters, and build the model table from both."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    fighters = weekly_refresh(spark, input_dir, archive.folder, keep_light_heavyweight)
    odds_sources = read_table(spark, input_dir, "odds_raw"), *archive.pages(
        input_dir, "search", "profile"
    )
    odds_raw = archive.refresh_odds(fighters, *odds_sources, site)
    return archive.refresh_model_table(
        odds_raw, all_ordinals, chronological_ties, max_dist
    )


def correction_impact(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fighter and model tables with and without all three corrections, and list the bouts that differ.

    The corrections keep light heavyweight as a separate division, parse all ordinals in odds dates, and order same-day
    bouts chronologically. The corrected tables are written alongside the baseline ones, with the prefix ``corrected_``.
    """
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    odds_raw = read_table(spark, input_dir, "odds_raw")
    baseline_fighters = weekly_refresh(spark, input_dir, archive.folder)
    # No correction changes a bout's key, date, names or result, so both model tables can share the name matches.
    pairs = materialize(cleaning.pair_fighters(baseline_fighters), compact=True)
    shared_kwargs = {
        "pairs": pairs,
        "spellings": odds.find_matchup_spellings(pairs, odds_raw),
    }

    def build_corrected_tables() -> tuple[DataFrame, DataFrame]:
        bouts = cleaning.clean_fights(
            archive.history.read(), keep_light_heavyweight=True
        )
        fighters = publish_snapshots(
            archive.folder, corrected_fighter_fights=cleaning.fighter_rows(bouts)
        )
        table = model_tables.model_table(
            fighters,
            odds_raw,
            all_ordinals=True,
            chronological_ties=True,
            **shared_kwargs
        )
        return fighters, publish_snapshots(archive.folder, corrected_model_table=table)

    baseline_table, corrected_tables = run_in_parallel(
        spark,
        lambda: archive.refresh_model_table(odds_raw, **shared_kwargs),
        build_corrected_tables,
    )
    return publish_snapshots(
        archive.folder,
        correction_impact=model_tables.find_corrected_bouts(
            baseline_fighters, baseline_table, *corrected_tables
        ),
    )


def ingest_increment(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the bouts from unseen cards to the stored history, and return those bouts."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    ingest_result, _ = _extract_new_cards(archive, input_dir)
    archive.add(ingest_result)
    return ingest_result.bouts


def ingest_run_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run ingestion repeatedly and return the run log. Later runs only retry cards that fail persistently."""
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    for _ in range(runs):
        archive.run(*_extract_new_cards(archive, input_dir))
    return archive.run_log.read().drop("finished_at")


def replay_weekly_runs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill week by week from the pages available as of each Sunday's run, and return the added bouts.

    Every week with a fetch gets one run and one line in ``replay_log_text``. Weeks that are already logged are
    skipped, so the job can resume after an interruption and pick up new weeks incrementally.
    """
    backfill = Backfill(_open_or_create_archive(spark, input_dir, output_dir))
    backfill.catch_up(*read_tables(spark, input_dir, *_PAGE_TABLES))
    return backfill.added_bouts()


def compact_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the stored history's batches into a few files, index its cards and last IDs, and return all its rows.

    Directories that are no longer read are listed in ``superseded_folders`` for later cleanup.
    """
    archive = _open_or_create_archive(spark, input_dir, output_dir)
    archive.compact()
    folders = "\n".join(
        [*archive.history.superseded(), *archive.index.table.superseded()]
    )
    folders_df = spark.range(1).select(
        F.explode(F.split(F.lit(folders), "\n")).alias("folder")
    )
    publish_snapshots(
        archive.folder, superseded_folders=folders_df.filter("folder != ''")
    )
    return archive.history.read()


def retry_failed_fights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill bouts missing from already ingested cards, which the weekly run never reprocesses."""
    archive = _open_or_create_archive(spark, input_dir, output_dir)
    ingest_result = ingest.backfill_missing_fights(
        *archive.pages(input_dir, "card", "fight"), archive.history.read()
    )
    archive.add(ingest_result)
    return ingest_result.bouts.drop("index_url", "card_pos")


def unseen_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the cards on index pages that are missing from the history, and whether each has a stored page."""
    return ingest.unseen_cards(
        *read_tables(spark, input_dir, "index_pages", "card_pages", "fights_raw")
    )


def ingest_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every page that ingestion rejects, with the reason, without modifying the history."""
    ingest_result, _ = ingest.ingest_unseen_cards(
        *read_tables(spark, input_dir, *_PAGE_TABLES, "fights_raw")
    )
    return publish_snapshots(output_dir, unusable_pages=ingest_result.rejects)
