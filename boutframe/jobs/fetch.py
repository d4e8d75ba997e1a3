"""Fetch the pages needed by the next weekly refresh and odds refresh into the page store."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.functions.odds import ODDS_SITE
from boutframe.parallel import run_in_parallel
from boutframe.plans import card_pages, ingest, odds_pages
from boutframe.plans.page_store import (
    Pages,
    get_current_pages,
    summarize_fetches,
    fetch_status,
    union_page_kinds,
)
from boutframe.schemas import LINKED_KINDS, PAGE_COLUMNS, PAGE_KINDS
from boutframe.scratch import materialize, resolve_output_dir
from boutframe.sources import files
from boutframe.sources.keyed_pages import KeyedPages
from boutframe.sources.store import AppendTable
from boutframe.sources.tables import read_table, read_tables, table_path
from boutframe.sources.web import Fetcher, http_fetcher, offline_fetcher


class _Crawler:
    """Fetches pages in batches. Each batch is materialized before it is read, so no page is requested twice."""

    def __init__(self, stores: dict[str, Pages], fetcher: Fetcher, last_id: int):
        self.stores = stores
        self.fetcher = fetcher
        self.last_id = last_id
        self.fetched: dict[str, DataFrame] = {}

    def fetch(self, **urls_by_kind: DataFrame) -> None:
        """Fetch a batch of URLs, given as single-column DataFrames keyed by page kind."""
        urls = (
            union_page_kinds(
                {kind: df.toDF("url") for kind, df in urls_by_kind.items()}
            )
            .dropna()
            .distinct()
        )
        fetches = self.fetcher(urls).withColumn(
            "fetch_id", F.monotonically_increasing_id() + self.last_id + 1
        )
        batch = materialize(fetches)
        self.last_id = batch.agg(F.max("fetch_id")).first()[0] or self.last_id
        self.fetched |= {
            kind: batch.filter(F.col("kind") == kind) for kind in urls_by_kind
        }

    def pages(self, kind: str) -> Pages:
        """Union stored and new fetches, so a failed fetch can fall back to an older page."""
        stored = self.stores[kind]
        new = self.fetched[kind].select(*PAGE_COLUMNS)
        return (
            (lambda urls: stored(urls).unionByName(new))
            if callable(stored)
            else stored.unionByName(new)
        )


def _init_page_store(
    spark: SparkSession, input_dir: str, output_dir: str, kind: str, missing_ok: bool
) -> DataFrame:
    """Return the output page store for one page kind, copying it from the input directory on first use."""
    table_name = f"{kind}_pages"
    path = table_path(output_dir, table_name)
    if path != table_path(input_dir, table_name) and not files.find(
        spark, path, "*.parquet"
    ):
        read_table(spark, input_dir, table_name, missing_ok).write.parquet(
            path, mode="append"
        )
    return read_table(spark, output_dir, table_name, missing_ok)


def fetch_pages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    new_indexes: tuple[str, ...] = (),
    site: str = ODDS_SITE,
    connections: int = 4,
    pause_seconds: float = 1.0,
) -> DataFrame:
    """Fetch the pages that a refresh needs, and return each URL with its status before this run.

    Covers the known indexes and ``new_indexes``, their unseen cards, the fights on those cards that have a date, and
    the search and profile pages of the latest date's fighters. New fetches are appended to the output directory's
    copy of the page store, and their links are followed too. Every failure is logged to ``fetch_log`` with its reason.

    Only a ``live`` run uses the network, and it can start from an empty directory. An offline run adds no pages and
    previews the URLs that a live run would start with.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    copies = run_in_parallel(
        spark,
        *(
            partial(_init_page_store, spark, input_dir, output_dir, kind, live)
            for kind in PAGE_KINDS
        ),
    )
    stores = dict(zip(PAGE_KINDS, copies, strict=True))
    history, fighter_fights = read_tables(
        spark, input_dir, "fights_raw", "fighter_fights", missing_ok=live
    )
    fetch_log = AppendTable(spark, output_dir, "fetch_log")

    previous_fetches = (
        [*stores.values(), fetch_log.read()] if fetch_log.exists() else stores.values()
    )
    last_id = (
        reduce(DataFrame.union, (df.select("fetch_id") for df in previous_fetches))
        .agg(F.max("fetch_id"))
        .first()[0]
    )
    lookups = {
        kind: KeyedPages(spark, output_dir, kind).lookup(output_dir)
        for kind in LINKED_KINDS
    }
    pages = {kind: lookups.get(kind) or stores[kind] for kind in PAGE_KINDS}
    crawler = _Crawler(
        pages,
        http_fetcher(connections, pause_seconds) if live else offline_fetcher,
        last_id or 0,
    )

    fighters = materialize(odds_pages.get_latest_date_fighters(fighter_fights, site))
    seed_urls = spark.range(1).select(
        F.explode(F.lit(list(new_indexes)).cast("array<string>"))
    )
    crawler.fetch(
        index=seed_urls.union(stores["index"].select("url")),
        search=fighters.select("search_url"),
    )
    crawler.fetch(
        card=ingest.unseen_listings(
            get_current_pages(crawler.pages("index")), history
        ).select("cards"),
        profile=odds_pages.search_profiles(
            fighters, crawler.pages("search"), site
        ).select("profile_url"),
    )
    cards = card_pages.read_cards(
        get_current_pages(crawler.pages("card"), crawler.fetched["card"].select("url"))
    )
    crawler.fetch(
        fight=cards.filter(F.array_size("date_texts") > 0).select(
            F.explode("fight_urls")
        )
    )

    def append_to_store(kind: str) -> None:
        crawler.fetched[kind].select(*PAGE_COLUMNS).write.parquet(
            table_path(output_dir, f"{kind}_pages"), mode="append"
        )

    # Write the log first, since it prevents later runs from reusing these fetch IDs.
    fetches = reduce(DataFrame.union, crawler.fetched.values()).withColumn(
        "html_length", F.length("html")
    )
    logged_fetches = fetch_log.append(
        fetches.select("kind", "url", "fetch_id", "fetched_at", "html_length", "error")
    )
    fetch_summary = summarize_fetches(union_page_kinds(stores), "kind", "url")
    previous_status = logged_fetches.select("kind", "url").join(
        fetch_summary, ["kind", "url"], "left"
    )
    report = materialize(
        previous_status.select(
            "kind", "url", fetch_status().alias("status"), "fetch_id"
        )
    )
    if live:
        run_in_parallel(spark, *(partial(append_to_store, kind) for kind in PAGE_KINDS))
    return report
