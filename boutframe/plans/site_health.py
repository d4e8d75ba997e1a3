"""Monitor page store completeness and detect site layout changes that break extraction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from boutframe.functions.odds import ODDS_SITE
from boutframe.operators import html
from boutframe.plans import card_pages, fight_pages, odds_pages
from boutframe.plans.page_store import (
    get_current_pages,
    summarize_fetches,
    fetch_status,
    union_page_kinds,
)

EXPECTED_PARTS = {
    "index": {"card_links": card_pages.CARD_LINKS},
    "card": {"date_items": card_pages.DATE_ITEMS},
    "fight": {"totals": fight_pages.TOTALS_TABLE, "rounds": fight_pages.ROUNDS_TABLE}
    | fight_pages.DETAIL_PARTS,
    "search": {"hits": odds_pages.SEARCH_HITS},
    "profile": {"odds": odds_pages.ODDS_TABLE},
}


def resolve_links(stores: dict[str, DataFrame], site: str = ODDS_SITE) -> DataFrame:
    """Return the fetch status of every card, fight and profile URL linked from a current page."""
    hits = html.extract(
        get_current_pages(stores["search"]).select("html"), hits=odds_pages.SEARCH_HITS
    )
    links = {
        "card": card_pages.card_links(get_current_pages(stores["index"])).select(
            "cards"
        ),
        "fight": card_pages.fight_links(get_current_pages(stores["card"])).select(
            "fights"
        ),
        "profile": hits.select(F.inline("hits")).select(F.concat(F.lit(site), "href")),
    }
    link_counts = (
        union_page_kinds(links)
        .toDF("kind", "url")
        .dropna()
        .groupBy("kind", "url")
        .agg(F.count("*").alias("links"))
    )
    fetch_summary = summarize_fetches(
        union_page_kinds({kind: stores[kind] for kind in links}), "kind", "url"
    )
    return (
        link_counts.join(fetch_summary, ["kind", "url"], "left")
        .withColumn("state", fetch_status())
        .fillna(0, ["fetches"])
    )


def compute_part_hit_rates(stores: dict[str, DataFrame]) -> DataFrame:
    """Compute the count and share of fetched pages that contain each expected part, by page kind and month."""

    def is_found(name: str, part: html.Part) -> Column:
        found = (
            F.array_size(name) > 0
            if isinstance(part.data_type, ArrayType)
            else F.isnotnull(name)
        )
        return found.alias(name)

    def check_expected_parts(kind: str) -> DataFrame:
        parts = EXPECTED_PARTS[kind]
        pages = (
            stores[kind]
            .filter(F.isnotnull("html"))
            .select(F.trunc("fetched_at", "month").alias("month"), "html")
        )
        presence_flags = html.extract(pages, **parts).select(
            "month", *(is_found(*item) for item in parts.items())
        )
        return presence_flags.unpivot("month", list(parts), "part", "is_found")

    return (
        union_page_kinds({kind: check_expected_parts(kind) for kind in stores})
        .groupBy("kind", "part", "month")
        .agg(F.count("*").alias("pages"), F.count_if("is_found").alias("found"))
        .withColumn("found_share", F.col("found") / F.col("pages"))
    )
