"""Incremental ingestion: find the cards missing from the history and parse their bouts.

Only the required pages are parsed, once each. Every stage is materialized before the next one reads it, so
building the rejects or the log never reparses a page.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.operators.joins import lookup
from boutframe.plans.card_pages import card_links, read_cards
from boutframe.plans.fight_pages import read_summaries, filter_valid_fetches
from boutframe.plans.page_store import Pages, get_current_pages, summarize_fetches
from boutframe.schemas import HISTORY_COLUMNS, SUMMARY_COLUMNS
from boutframe.scratch import materialize

LINEAGE_COLUMNS = ("index_url", "card_pos", "cards", "date_text", "fight_pos", "fights")
"""Columns that trace a bout to its source pages."""


class IngestResult(NamedTuple):
    """The parsed bouts and rejected pages from ingesting a set of cards."""

    bouts: DataFrame
    """One row per card, date and valid fight, with the lineage of its first occurrence."""
    rejects: DataFrame
    """``(stage, url, reason)`` for each rejected page."""


class MaxIds(NamedTuple):
    """The maximum IDs in the history, or zeros if it is empty."""

    row_id: int
    batch_id: int


def unseen_listings(index_pages: DataFrame, seen_cards: DataFrame) -> DataFrame:
    """Return ``(cards, index_url, card_pos, listings)`` per index page and card, excluding ``seen_cards``."""
    listings = (
        card_links(index_pages)
        .filter(F.col("cards").isNotNull())
        .groupBy("cards", "index_url")
        .agg(F.min("card_pos").alias("card_pos"), F.count("*").alias("listings"))
    )
    return lookup(listings, seen_cards.select("cards").distinct(), "cards", "left_anti")


def deduplicate_card_listings(listings: DataFrame) -> DataFrame:
    """Return one row per card with its first position across all index pages and its total listing count."""
    first_position = F.min(F.struct("index_url", "card_pos"))
    cards = listings.groupBy("cards").agg(
        first_position.alias("first"), F.sum("listings").alias("listings")
    )
    return cards.select("cards", "first.*", "listings")


def unseen_cards(
    index_pages: DataFrame, card_pages: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the cards that the next ingest will attempt, each with its page's fetch ID if available."""
    fetches = summarize_fetches(card_pages, "url").selectExpr(
        "url AS cards", "fetch_id AS card_fetch_id"
    )
    return deduplicate_card_listings(
        unseen_listings(get_current_pages(index_pages), history)
    ).join(fetches, "cards", "left")


def ingest_unseen_cards(
    index_pages: DataFrame,
    card_pages: Pages,
    fight_pages: Pages,
    seen_cards: DataFrame,
    current_only: bool = True,
) -> tuple[IngestResult, DataFrame]:
    """Ingest unseen cards from the current index pages, or from all index fetches if ``current_only`` is false.

    Also returns ``(index_url, new_cards, fights_attempted, fights_stored)``, with zeros for an index page that has
    no new cards. Cards and attempts are counted once per listing, whether or not they succeed.
    """
    listings = materialize(
        unseen_listings(
            get_current_pages(index_pages) if current_only else index_pages, seen_cards
        )
    )
    cards = _join_card_pages(deduplicate_card_listings(listings), card_pages)
    fight_urls = filter_valid_fetches(cards).select(F.explode("fight_urls"))
    bouts, rejects = _ingest_linked_fights(
        cards,
        deduplicate_fight_links(filter_valid_fetches(cards)),
        get_current_pages(fight_pages, fight_urls),
    )

    unfetched = (
        summarize_fetches(index_pages, "url")
        .filter(F.isnull("fetch_id"))
        .withColumn("reason", F.lit("no_page"))
    )
    result = IngestResult(
        bouts, rejects.union(_select_rejects(unfetched, "index", "url"))
    )
    return result, _count_per_index(index_pages, listings, cards, bouts)


def backfill_missing_fights(
    card_pages: Pages, fight_pages: Pages, history: DataFrame
) -> IngestResult:
    """Backfill fights that are linked from stored cards but do not appear in the history under any card."""
    stored_cards = history.groupBy("cards").agg(F.min("index_url").alias("index_url"))
    cards = _join_card_pages(
        materialize(stored_cards.withColumn("card_pos", F.lit(None).cast("int"))),
        card_pages,
    )
    links = deduplicate_fight_links(filter_valid_fetches(cards))
    missing_links = materialize(
        lookup(links, history.select("fights").distinct(), "fights", "left_anti")
    )
    return _ingest_linked_fights(
        cards,
        missing_links,
        get_current_pages(fight_pages, missing_links.select("fights")),
    )


def to_next_batch(
    bouts: DataFrame,
    max_ids: MaxIds,
    order_by: Sequence[Column] = (),
    batch_no: Column | None = None,
) -> DataFrame:
    """Convert new bouts to history rows, assigning batch and row IDs after ``max_ids``.

    ``order_by`` should sort oldest first. Sites list the newest first, so by default the first bout listed gets
    the highest ID. Pass a 1-based ``batch_no`` to split the bouts into consecutive batches.
    """
    listing_order = ("index_url", "card_pos", "fight_pos", "date_text", "cards")
    order_by = order_by or [F.desc_nulls_last(name) for name in listing_order]
    batch_id = F.lit(max_ids.batch_id).cast("bigint") + (
        1 if batch_no is None else batch_no
    )
    ordered = bouts.withColumn("batch_id", batch_id).orderBy("batch_id", *order_by)
    return ordered.withColumn(
        "row_id", F.monotonically_increasing_id() + max_ids.row_id + 1
    ).select(*HISTORY_COLUMNS)


def deduplicate_fight_links(
    cards: DataFrame, keys: Sequence[str] = ("index_url", "card_pos", "cards")
) -> DataFrame:
    """Return one row per parsed card, date and fight, with the ``fight_pos`` of the fight's first link."""
    card_dates = cards.withColumn(
        "date_text", F.explode(F.array_distinct("date_texts"))
    )
    links = card_dates.select("*", F.posexplode("fight_urls").alias("place", "fights"))
    return links.groupBy(*keys, "date_text", "fights").agg(
        (F.min("place") + 1).alias("fight_pos")
    )


def _join_card_pages(cards: DataFrame, card_pages: Pages) -> DataFrame:
    """Join deduplicated cards to their parsed pages, setting ``reason`` if a page is missing or invalid."""
    parsed_pages = read_cards(get_current_pages(card_pages, cards.select("cards")))
    reason = (
        F.when(F.isnull("fetch_id"), "no_page")
        .when(F.zeroifnull(F.array_size("date_texts")) == 0, "no_date")
        .when(F.array_size("fight_urls") == 0, "no_links")
    )
    return materialize(
        cards.join(parsed_pages, "cards", "left").withColumn("reason", reason)
    )


def _ingest_linked_fights(
    cards: DataFrame, links: DataFrame, linked_pages: DataFrame
) -> IngestResult:
    reason = F.when(F.isnull("fetch_id"), "no_page").otherwise(F.col("reason"))
    fights = materialize(
        links.join(read_summaries(linked_pages), "fights", "left").withColumn(
            "reason", reason
        )
    )
    return IngestResult(
        bouts=filter_valid_fetches(fights).select(*LINEAGE_COLUMNS, *SUMMARY_COLUMNS),
        rejects=_select_rejects(cards, "card", "cards").union(
            _select_rejects(fights, "fight", "fights").distinct()
        ),
    )


def _select_rejects(df: DataFrame, stage: str, url_col: str) -> DataFrame:
    return df.filter(F.isnotnull("reason")).select(
        F.lit(stage).alias("stage"), F.col(url_col).alias("url"), "reason"
    )


def _count_per_index(
    index_pages: DataFrame, listings: DataFrame, cards: DataFrame, bouts: DataFrame
) -> DataFrame:
    attempts = cards.selectExpr(
        "cards", "bigint(array_size(date_texts)) * array_size(fight_urls) AS attempted"
    )
    listing_counts = listings.join(attempts, "cards").selectExpr(
        "index_url", "listings AS new_cards", "listings * attempted AS fights_attempted"
    )
    stored_counts = bouts.selectExpr("index_url", "1 AS fights_stored")
    all_counts = (
        index_pages.selectExpr("url AS index_url")
        .unionByName(listing_counts, allowMissingColumns=True)
        .unionByName(stored_counts, allowMissingColumns=True)
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in all_counts.columns[1:]]
    return all_counts.groupBy("index_url").agg(*totals)
