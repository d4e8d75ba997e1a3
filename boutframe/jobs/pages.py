"""Jobs that extract tables directly from stored pages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.operators import elements
from boutframe.parallel import run_in_parallel
from boutframe.plans import card_pages, fight_pages, page_store
from boutframe.schemas import LINKED_KINDS, SUMMARY_COLUMNS
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources.keyed_pages import PAGES_PER_BUCKET, KeyedPages
from boutframe.sources.store import SnapshotTable, publish_snapshots
from boutframe.sources.tables import read_repartitioned_pages, read_page_stores

DEFAULT_SELECTORS = ("a", ".ad", "nav li:first-child", "article p")


def card_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the card links from every fetch of an index page, in page order."""
    return card_pages.card_links(
        read_repartitioned_pages(spark, input_dir, "index_pages")
    )


def card_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the date text from every fetch of a card page."""
    return card_pages.card_dates(
        read_repartitioned_pages(spark, input_dir, "card_pages")
    )


def fight_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the fight links from every fetch of a card page, in page order."""
    return card_pages.fight_links(
        read_repartitioned_pages(spark, input_dir, "card_pages")
    )


def fight_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract both fighters' bout totals from every fetch of a fight page."""
    return fight_pages.fight_totals(
        read_repartitioned_pages(spark, input_dir, "fight_pages")
    )


def fight_details(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract method, round, time, format, referee, results and title from every fetch of a fight page."""
    return fight_pages.fight_details(
        read_repartitioned_pages(spark, input_dir, "fight_pages")
    )


def fight_detail_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all labelled details from every fetch of a fight page, including those not in any table schema."""
    return fight_pages.extract_detail_items(
        read_repartitioned_pages(spark, input_dir, "fight_pages")
    )


def fight_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract one full bout record from each fight URL's current page, and quarantine invalid pages."""
    pages = read_repartitioned_pages(spark, input_dir, "fight_pages")
    parsed_summaries = materialize(
        fight_pages.read_summaries(pages, page_store.extract_current)
    )
    return publish_snapshots(
        output_dir,
        fight_summary=fight_pages.filter_valid_fetches(parsed_summaries).select(
            "fights", "fetch_id", *SUMMARY_COLUMNS
        ),
        fight_summary_rejects=fight_pages.get_rejected_fetches(parsed_summaries),
    )


def round_stats(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract per-round statistics from each fight URL's current page, and quarantine invalid pages."""
    pages = read_repartitioned_pages(spark, input_dir, "fight_pages")
    parsed_rounds = materialize(
        fight_pages.read_rounds(pages, page_store.extract_current)
    )
    return publish_snapshots(
        output_dir,
        round_stats=fight_pages.filter_valid_fetches(parsed_rounds).select(
            "fights", "round_no", *SUMMARY_COLUMNS
        ),
        round_stats_rejects=fight_pages.get_rejected_fetches(parsed_rounds),
    )


def compact_page_store(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the page store to one current page per URL, partitioned by kind, and return fetch statistics per URL.

    A URL whose fetches all failed keeps a row without a page, to distinguish it from one that was never requested.
    """
    pages = page_store.union_page_kinds(read_page_stores(spark, input_dir))
    table = SnapshotTable(spark, resolve_output_dir(spark, output_dir), "current_pages")
    compacted = table.replace(page_store.compact(pages), partition_by=["kind"])
    return compacted.select(
        "kind",
        "url",
        "fetch_id",
        "fetched_at",
        "html_sha256",
        "fetches",
        "failed",
        "versions",
    )


def key_page_stores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    kinds: tuple[str, ...] = LINKED_KINDS,
    pages_per_bucket: int = PAGES_PER_BUCKET,
) -> DataFrame:
    """Bucket the current pages by URL so a refresh reads only those it needs, and list the stored pages.

    Subsequent ingests and odds refreshes into this output directory pick up new page files automatically.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    stores = {
        kind: KeyedPages(spark, output_dir, kind, pages_per_bucket) for kind in kinds
    }
    run_in_parallel(
        spark, *(partial(store.catch_up, input_dir) for store in stores.values())
    )

    def get_page_digests(store: KeyedPages) -> DataFrame:
        digests = page_store.get_current_pages(
            store.pages.read().withColumn("html", F.sha2("html", 256))
        )
        return digests.selectExpr("url", "fetch_id", "html AS html_sha256")

    return page_store.union_page_kinds(
        {kind: get_page_digests(store) for kind, store in stores.items()}
    )


def html_table_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "profile_pages",
) -> DataFrame:
    """Expand every HTML table in a page store into rows of cell text, for inspecting unsupported layouts.

    Tables that are too large to expand and pages that cannot be parsed are written to ``table_rows_rejects``.
    """
    pages = read_repartitioned_pages(spark, input_dir, table).select("fetch_id", "html")
    rows, rejects = elements.expand_table_rows(
        materialize(elements.extract_raw_tables(pages))
    )
    return publish_snapshots(output_dir, table_rows=rows, table_rows_rejects=rejects)


def html_select_nodes(
    spark: SparkSession, input_dir: str, selectors: tuple[str, ...] = DEFAULT_SELECTORS
) -> DataFrame:
    """Apply CSS selectors to arbitrary web pages, and return the text and link target of each match."""
    return elements.select_nodes(
        read_repartitioned_pages(spark, input_dir, "pages").select("page_id", "html"),
        selectors,
    )
