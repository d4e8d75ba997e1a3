"""Extract card links from index pages, and dates and fight links from card pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.functions.text import one_line
from boutframe.operators import elements, html

# Selectors for the statistics site's page markup.
CARD_LINK_SELECTOR = ".b-link_style_black"
CARD_LINKS = html.attributes(CARD_LINK_SELECTOR, "href")
DATE_ITEMS = html.texts(".b-list__box-list-item:first-child")
LINK_TARGETS = html.attributes("a", "href")
FIGHT_URL_MARKER = "fight-details"


def read_indexes(index_pages_df: DataFrame) -> DataFrame:
    """Return ``(fetch_id, fetched_at, index_url, card_urls)`` per index page. These pages rarely share a layout."""
    pages_df = elements.with_outline(
        index_pages_df.select(
            "fetch_id", "fetched_at", F.col("url").alias("index_url"), "html"
        )
    )
    return pages_df.select(
        "fetch_id",
        "fetched_at",
        "index_url",
        elements.select_elements(CARD_LINK_SELECTOR)["href"].alias("card_urls"),
    )


def read_cards(card_pages_df: DataFrame) -> DataFrame:
    """Parse each card page into ``(fetch_id, fetched_at, cards, date_texts, fight_urls)`` in a single pass."""
    pages_df = card_pages_df.select(
        "fetch_id", "fetched_at", F.col("url").alias("cards"), "html"
    )
    return html.extract(pages_df, items=DATE_ITEMS, targets=LINK_TARGETS).select(
        "fetch_id",
        "fetched_at",
        "cards",
        F.transform("items", lambda item: one_line(F.get(F.split(item, ":"), 1))).alias(
            "date_texts"
        ),
        F.filter("targets", lambda href: href.contains(FIGHT_URL_MARKER)).alias(
            "fight_urls"
        ),
    )


def card_links(index_pages_df: DataFrame) -> DataFrame:
    """Extract each index page's card links in document order, including duplicates and links without an href."""
    links_df = html.explode_numbered(
        read_indexes(index_pages_df), "card_urls", "card_pos", "cards"
    )
    return links_df.select("fetch_id", "index_url", "card_pos", "cards")


def card_dates(card_pages_df: DataFrame) -> DataFrame:
    """Extract the raw text between the first two colons of each date item. A page normally has one item."""
    dates_df = html.explode_numbered(
        read_cards(card_pages_df), "date_texts", "item_no", "date_text"
    )
    return dates_df.select("fetch_id", "cards", "item_no", "date_text")


def fight_links(card_pages_df: DataFrame) -> DataFrame:
    """Extract each card page's fight links in document order, including duplicates."""
    links_df = html.explode_numbered(
        read_cards(card_pages_df), "fight_urls", "fight_pos", "fights"
    )
    return links_df.select("fetch_id", "cards", "fight_pos", "fights")
