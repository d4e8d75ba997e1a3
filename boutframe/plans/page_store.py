"""Query the page store for each URL's current page and fetch status."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.operators import html
from boutframe.operators.latest import latest_for_keys, latest_per_key
from boutframe.schemas import FETCH_ORDER

Pages = DataFrame | Callable[[DataFrame], DataFrame]
"""Stored fetches, or a function that takes a DataFrame of ``url`` values and returns at least their fetches."""


def get_current_pages(pages: Pages, urls: DataFrame | None = None) -> DataFrame:
    """Return the latest successful fetch per URL, regardless of its content.

    If given, the single-column DataFrame ``urls`` restricts the result to those URLs.
    """
    successful_fetches = (pages(urls.toDF("url")) if callable(pages) else pages).filter(
        F.col("html").isNotNull()
    )
    if urls is None:
        return latest_per_key(successful_fetches, ["url"], FETCH_ORDER)
    return latest_for_keys(successful_fetches, urls.toDF("url"), FETCH_ORDER)


def extract_current(pages: DataFrame, **parts: html.Part) -> DataFrame:
    """Extract ``parts`` from every current page (see :func:`get_current_pages`) without shuffling HTML.

    :func:`html.extract` runs on every successful fetch before deduplication, so the shuffle carries the small
    extracted values instead.
    """
    return latest_per_key(
        html.extract(pages.filter(F.isnotnull("html")), **parts), ["url"], FETCH_ORDER
    )


def summarize_fetches(pages: DataFrame, *keys: str) -> DataFrame:
    """Return the number of ``fetches`` and the current page's ``fetch_id`` per key, without shuffling HTML."""
    current_fetch_id = F.max_by("fetch_id", _successful_fetch_order())
    return pages.groupBy(*keys).agg(
        F.count("*").alias("fetches"), current_fetch_id.alias("fetch_id")
    )


def fetch_status() -> Column:
    """Classify a URL as ``stored``, ``failed`` or ``never_fetched`` after a left join to :func:`summarize_fetches`."""
    return (
        F.when(F.isnull("fetches"), "never_fetched")
        .when(F.isnull("fetch_id"), "failed")
        .otherwise("stored")
    )


def union_page_kinds(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the tables for several page kinds, adding a ``kind`` discriminator column."""
    return reduce(
        DataFrame.union,
        (df.select(F.lit(kind).alias("kind"), "*") for kind, df in tables.items()),
    )


def compact(pages: DataFrame) -> DataFrame:
    """Return one row per ``(kind, url)`` with its current page and its fetch and version counts.

    The page is null if every fetch failed. Versions are counted in a separate scan that shuffles only their hashes.
    """
    keys = ["kind", "url"]
    latest_page = F.max_by(
        F.struct("fetch_id", "fetched_at", "html"), _successful_fetch_order()
    )
    current_pages = pages.groupBy(*keys).agg(
        latest_page.alias("page"),
        F.count("*").alias("fetches"),
        F.count_if(F.isnull("html")).alias("failed"),
    )
    version_counts = pages.groupBy(*keys).agg(
        F.count_distinct(F.sha2("html", 256)).alias("versions")
    )
    return current_pages.join(version_counts, keys).select(
        *keys,
        "page.*",
        F.sha2("page.html", 256).alias("html_sha256"),
        "fetches",
        "failed",
        "versions"
    )


def _successful_fetch_order() -> Column:
    return F.when(F.isnotnull("html"), F.struct(*FETCH_ORDER))
