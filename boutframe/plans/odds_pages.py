"""Resolve fighter names to profiles using the odds site's search pages, and extract the odds from each profile."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.odds import ODDS_SITE, search_url
from boutframe.operators import html
from boutframe.operators.latest import latest_with_ties
from boutframe.plans.page_store import Pages, get_current_pages
from boutframe.schemas import ODDS_COLUMNS
from boutframe.scratch import materialize

# HTML selectors for the odds site.
SEARCH_HITS = html.links("a").within("#page-content")
ODDS_TABLE = html.table(1).within(
    ".flex-section",
    ".flex-content-wrap",
    "#page-wrapper",
    "#page-container",
    "#team-stats-container",
)

# Each listing spans three table rows. LISTING_CELLS maps each field to its zero-based (row, cell) position.
ROWS_PER_LISTING = 3
LISTING_CELLS = {
    "card": (0, 0),
    "fighter_a": (1, 0),
    "fighter_a_odds": (1, 2),
    "fighter_b": (2, 0),
    "fighter_b_odds": (2, 2),
}


class CollectedOdds(NamedTuple):
    listings: DataFrame
    """Listings from all profiles of the fighters that were not rejected."""
    rejects: DataFrame
    """``(fighter, url, reason)`` for each page that caused a fighter to be rejected."""


def get_latest_date_fighters(
    fighter_fights: DataFrame, site: str = ODDS_SITE
) -> DataFrame:
    """Return the fighters on the latest fight date, with their appearance counts and search URLs."""
    latest = latest_with_ties(
        fighter_fights.select("fighter", "fight_date"), "fight_date"
    ).dropna()
    appearance_counts = latest.groupBy("fighter", "fight_date").agg(
        F.count("*").alias("appearances")
    )
    return appearance_counts.withColumn("search_url", search_url("fighter", site))


def search_profiles(
    fighters: DataFrame, search_pages: Pages, site: str = ODDS_SITE
) -> DataFrame:
    """Return ``(fighter, search_url, link_pos, profile_url)`` for each search hit that exactly matches the name."""
    searches = (
        fighters.select("fighter")
        .dropna()
        .distinct()
        .withColumn("search_url", search_url("fighter", site))
    )
    pages = get_current_pages(search_pages, searches.select("search_url")).selectExpr(
        "url AS search_url", "html"
    )
    hits = html.explode_numbered(
        html.extract(pages, hits=SEARCH_HITS), "hits", "link_pos", "hit"
    ).select(
        F.col("hit.text").alias("fighter"),
        "search_url",
        "link_pos",
        F.concat(F.lit(site), "hit.href").alias("profile_url"),
    )
    return hits.filter(F.isnotnull("profile_url")).join(
        searches, ["fighter", "search_url"], "left_semi"
    )


def read_profiles(
    profile_pages: DataFrame, extract: html.Extractor = html.extract
) -> DataFrame:
    """Parse each profile page into ``(profile_url, reason, listings)``.

    An extra table row would misalign all later listings, so the entire page is rejected with a ``reason``.
    """
    pages = extract(profile_pages, odds=ODDS_TABLE).withColumnRenamed(
        "url", "profile_url"
    )
    rows = F.col("odds.rows")
    reason = (
        F.when(F.isnotnull("error"), "unreadable")
        .when(F.isnull("odds"), "no_table")
        .when(F.array_size(rows) % ROWS_PER_LISTING != 0, "ragged_table")
    )

    def parse_listing(offset: Column) -> Column:
        values = {
            name: F.get(rows[offset + row], cell)
            for name, (row, cell) in LISTING_CELLS.items()
        }
        return F.struct(
            *(F.when(value != "", value).alias(name) for name, value in values.items())
        )

    offsets = F.sequence(F.lit(0), F.array_size(rows) - 1, F.lit(ROWS_PER_LISTING))
    listings = F.when(
        reason.isNull() & (F.array_size(rows) > 0), F.transform(offsets, parse_listing)
    )
    return pages.select(
        "profile_url", reason.alias("reason"), listings.alias("listings")
    )


def explode_profile_listings(profiles: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_profiles` into one row per listing, numbered within each profile."""
    exploded = html.explode_numbered(profiles, "listings", "record_no", "listing")
    return exploded.select("profile_url", "record_no", "listing.*")


def collect_odds(
    fighters: DataFrame,
    search_pages: Pages,
    profile_pages: Pages,
    site: str = ODDS_SITE,
) -> CollectedOdds:
    """Extract listings for distinct fighters, rejecting any fighter with a missing or invalid profile."""
    links = materialize(
        search_profiles(fighters, search_pages, site)
        .select("fighter", "profile_url")
        .distinct()
    )
    profiles = materialize(
        read_profiles(get_current_pages(profile_pages, links.select("profile_url")))
    )

    outcomes = links.join(
        profiles.selectExpr("profile_url", "reason", "true AS is_stored"),
        "profile_url",
        "left",
    )
    failures = outcomes.selectExpr(
        "fighter", "profile_url AS url", "if(is_stored, reason, 'no_page') AS reason"
    ).filter(F.isnotnull("reason"))
    not_found = fighters.join(links, "fighter", "left_anti").select(
        "fighter",
        search_url("fighter", site).alias("url"),
        F.lit("no_profile").alias("reason"),
    )
    valid_profiles = profiles.join(
        links.join(failures, "fighter", "left_anti"), "profile_url", "left_semi"
    )
    return CollectedOdds(
        explode_profile_listings(valid_profiles).select(*ODDS_COLUMNS),
        failures.unionByName(not_found),
    )
