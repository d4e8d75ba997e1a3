"""Fetchers that map a DataFrame of ``(kind, url)`` requests to ``(kind, url, fetched_at, html, error)``."""

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from string import punctuation
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.functions.dates import utc_now
from boutframe.session import get_shuffle_partitions

Fetcher = Callable[[DataFrame], DataFrame]

FETCH_SCHEMA = (
    "kind string, url string, fetched_at timestamp_ntz, html string, error string"
)

NOT_REQUESTED = "no network: not requested"

_TIMEOUT_SECONDS = 30
_RETRYABLE_STATUS_CODES = {
    408,
    429,
    500,
    502,
    503,
    504,
}  # Transient HTTP errors from an overloaded server


def http_get(url: str) -> str:
    """Fetch the page at an HTTP(S) URL. Other schemes are rejected because links come from untrusted pages."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not an HTTP address")
    request = urllib.request.Request(
        quote(url, safe=punctuation), headers={"User-Agent": "boutframe"}
    )
    with urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


def http_fetcher(
    max_connections: int = 4,
    pause_seconds: float = 1.0,
    max_attempts: int = 3,
    get: Callable[[str], str] = http_get,
) -> Fetcher:
    """Build an HTTP fetcher that runs up to ``max_connections`` tasks per host, each pausing before every request.

    Choose that limit based on the load the site can handle, not the cluster size. A failed request produces a row
    with ``error`` set; transient failures are first retried with exponential backoff.
    """

    def fetch_page(url: str) -> tuple[str | None, str | None]:
        for attempt in range(max_attempts):
            time.sleep(pause_seconds * 2**attempt)
            try:
                return get(url), None
            except urllib.error.HTTPError as http_error:
                error = f"HTTP {http_error.code}"
                if http_error.code not in _RETRYABLE_STATUS_CODES:
                    break
            except (LookupError, ValueError) as permanent_error:
                return None, f"{type(permanent_error).__name__}: {permanent_error}"
            except (HTTPException, OSError) as transient_error:
                error = f"{type(transient_error).__name__}: {transient_error}"
        return None, error

    def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for kind, url in zip(batch["kind"], batch["url"], strict=True):
                html, error = fetch_page(url)
                now = datetime.now(UTC).replace(tzinfo=None)
                yield pd.DataFrame(
                    [
                        {
                            "kind": kind,
                            "url": url,
                            "fetched_at": now,
                            "html": html,
                            "error": error,
                        }
                    ]
                )

    def fetch(wanted: DataFrame) -> DataFrame:
        partition_keys = F.try_parse_url("url", F.lit("HOST")), F.pmod(
            F.hash("url"), max_connections
        )
        partitioned_urls = wanted.repartition(
            get_shuffle_partitions(wanted.sparkSession), *partition_keys
        )
        return partitioned_urls.mapInPandas(fetch_batches, FETCH_SCHEMA)

    return fetch


def offline_fetcher(wanted: DataFrame) -> DataFrame:
    """Return a ``NOT_REQUESTED`` error row for every URL without making any requests."""
    result_columns = {
        "fetched_at": utc_now(),
        "html": F.lit(None).cast("string"),
        "error": F.lit(NOT_REQUESTED),
    }
    return wanted.select("kind", "url").withColumns(result_columns)
