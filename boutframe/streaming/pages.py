"""Streaming jobs for fetched pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.archive import Archive
from boutframe.operators.latest import latest_per_key
from boutframe.plans import card_pages, fight_pages
from boutframe.plans.ingest import ingest_unseen_cards
from boutframe.schemas import FETCH_ORDER, SUMMARY_COLUMNS
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.store import MergeTable, last_write_wins
from boutframe.sources.tables import read_stream, read_table, stream_repartitioned_pages
from boutframe.streaming.runner import for_each_batch

READY_WITHIN = "INTERVAL 1 HOUR"
"""Maximum lag between first seeing a link and fetching its fight page before the page counts as delayed."""


def stream_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest new cards from each incoming index page, and return all bouts added to the history so far.

    Replaying a batch is idempotent: its cards are already in the history, so no bouts or run log entries are
    duplicated.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    archive = Archive(spark, output_dir)
    archive.start_from(read_table(spark, input_dir, "fights_raw"))
    pages = archive.pages(input_dir, "card", "fight")

    def ingest_batch(index_pages: DataFrame, batch_label: str) -> None:
        ingest_result, counts = ingest_unseen_cards(
            index_pages, *pages, archive.index.cards(), current_only=False
        )
        archive.run(ingest_result, counts, batch_label)

    initial_log_version = archive.run_log.version()
    for_each_batch(
        read_stream(spark, input_dir, "index_pages", files_per_batch),
        output_dir,
        "ingest",
        ingest_batch,
    )
    if archive.run_log.version() == initial_log_version:
        archive.log_idle_run()
    return archive.added_bouts().select(
        "cards", "date_text", "fights", *SUMMARY_COLUMNS
    )


def stream_fight_upserts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest valid summary for each fight URL, handling late, duplicate and revised pages."""
    output_dir = resolve_output_dir(spark, output_dir)
    get_latest_fetches = partial(latest_per_key, keys=["fights"], order=FETCH_ORDER)
    summaries = MergeTable(spark, output_dir, "latest_summaries", get_latest_fetches)
    quarantine = MergeTable(
        spark, output_dir, "latest_summaries_quarantine", last_write_wins("fetch_id")
    )

    def upsert_batch(parsed_pages: DataFrame, batch_label: str) -> None:
        parsed_pages = materialize(parsed_pages)
        quarantine.upsert(fight_pages.get_rejected_fetches(parsed_pages), batch_label)
        summaries.upsert(
            get_latest_fetches(fight_pages.filter_valid_fetches(parsed_pages)),
            batch_label,
        )

    pages = stream_repartitioned_pages(spark, input_dir, "fight_pages", files_per_batch)
    for_each_batch(
        fight_pages.read_summaries(pages), output_dir, "fight_upserts", upsert_batch
    )
    return summaries.read()


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("cards", "fights").agg(F.min("seen_at").alias("seen_at"))


def stream_link_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream card pages and fight pages together to track which linked fights have not been fetched yet.

    A stream-stream outer join requires a watermark, and would pair every link with every fetch of its URL.
    Instead, each batch is aggregated to first-seen timestamps, which are upserted into a stored table and joined
    there. The stream itself is stateless.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    cards = card_pages.read_cards(
        stream_repartitioned_pages(spark, input_dir, "card_pages", files_per_batch)
    )
    links = cards.select("cards", F.explode("fight_urls").alias("fights"), "fetched_at")
    fetches = read_stream(spark, input_dir, "fight_pages", files_per_batch).filter(
        F.isnotnull("html")
    )
    events = links.unionByName(
        fetches.selectExpr("url AS fights", "fetched_at"), allowMissingColumns=True
    )

    table = MergeTable(spark, output_dir, "first_sightings", _aggregate_first_seen)

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        table.upsert(_aggregate_first_seen(batch_df), batch_label)

    for_each_batch(
        events.withColumnRenamed("fetched_at", "seen_at"),
        output_dir,
        "link_sightings",
        upsert_batch,
    )

    first_listed = (
        table.read()
        .filter(F.isnotnull("cards"))
        .withColumnRenamed("seen_at", "listed_at")
    )
    first_fetched = (
        table.read()
        .filter(F.isnull("cards"))
        .selectExpr("fights", "seen_at AS first_fetched_at")
    )
    link_state = (
        F.when(F.isnull("first_fetched_at"), "waiting")
        .when(
            F.col("first_fetched_at") <= F.col("listed_at") + F.expr(READY_WITHIN),
            "ready",
        )
        .otherwise("delayed")
    )
    joined = first_listed.join(first_fetched, "fights", "left")
    return joined.select(
        "cards",
        "fights",
        "listed_at",
        "first_fetched_at",
        link_state.alias("link_state"),
    )


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count failed and unparseable fight page fetches per hour, to detect outages and page layout changes."""
    output_dir = resolve_output_dir(spark, output_dir)
    parsed_df = fight_pages.read_summaries(
        stream_repartitioned_pages(spark, input_dir, "fight_pages", files_per_batch)
    )
    reason = F.col("reason")
    hourly_metrics = parsed_df.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(reason == "no_page").alias("failed"),
        F.count_if(reason.isNull()).alias("usable"),
        F.count_if(reason != "no_page").alias("unusable"),
        (F.count_if(reason.isNull()) / F.count("*")).alias("usable_share"),
    )
    table = MergeTable(spark, output_dir, "fetch_health", last_write_wins("hour_start"))
    for_each_batch(hourly_metrics, output_dir, "fetch_health", table.upsert)
    return table.read()
