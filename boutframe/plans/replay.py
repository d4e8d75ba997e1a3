"""Replay weekly ingest runs against a page archive, processing all weeks at once.

A URL's last successful fetch in a week is its current page from that week's run until the next week with a
successful fetch. Every listing, card and fight therefore has a validity period. A card is ingested in the first week
in which one of its listings, its page and a usable fight on that page are all valid. This is computed with interval
joins instead of a loop over weeks, so each page is parsed once no matter how many runs would have read it, and each
URL has at most one period per week.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.operators.html import explode_numbered
from boutframe.operators.joins import lookup
from boutframe.operators.latest import latest_for_keys, latest_per_key
from boutframe.plans.card_pages import read_cards, read_indexes
from boutframe.plans.fight_pages import read_summaries, filter_valid_fetches
from boutframe.plans.ingest import deduplicate_fight_links
from boutframe.schemas import FETCH_ORDER, SUMMARY_COLUMNS
from boutframe.scratch import materialize

REPLAYED_COLUMNS = {
    "run_date": "date",
    "index_url": "string",
    "card_pos": "int",
    "cards": "string",
    "date_text": "string",
    "fight_pos": "int",
    "fights": "string",
} | SUMMARY_COLUMNS

_PERIOD_COLUMNS = ("since", "until")
"""A row's validity period, as the half-open interval of run dates ``[since, until)``."""


class ReplayResult(NamedTuple):
    bouts: DataFrame
    """Bouts added by the runs, each with its ``run_date``."""
    attempts: DataFrame
    """``(run_date, fights_attempted)``, including duplicate and failed links. Runs with no attempts may be absent."""


def get_run_dates(*page_tables: DataFrame) -> list[date]:
    """Return the sorted end dates (Sundays) of all weeks with at least one fetch, including failed fetches."""
    sundays = reduce(
        DataFrame.union, (pages.select(_week_end_date()) for pages in page_tables)
    )
    return sorted(sunday for (sunday,) in sundays.dropna().distinct().collect())


def replay_runs(
    index_pages: DataFrame,
    card_pages: DataFrame,
    fight_pages: DataFrame,
    history: DataFrame,
    run_dates: Sequence[date],
) -> ReplayResult:
    """Replay consecutive runs, skipping ``cards`` already in ``history``. The first run includes all older pages."""
    end_date = run_dates[-1] + timedelta(weeks=1)
    valid_from = F.greatest(_week_end_date(), F.lit(run_dates[0]))

    def get_latest_per_week(
        pages: DataFrame, urls: DataFrame | None = None
    ) -> DataFrame:
        fetches = (
            pages.filter(F.isnotnull("html"))
            .withColumn("since", valid_from)
            .filter(F.col("since") < end_date)
        )
        if urls is None:
            return latest_per_key(fetches, ["url", "since"], FETCH_ORDER)
        return latest_for_keys(fetches, urls.toDF("url"), FETCH_ORDER, per=["since"])

    def with_periods(snapshots: DataFrame, url_col: str) -> DataFrame:
        next_start = F.lead("since").over(Window.partitionBy(url_col).orderBy("since"))
        return snapshots.withColumn("since", valid_from).withColumn(
            "until", F.coalesce(next_start, F.lit(end_date))
        )

    indexes = with_periods(read_indexes(get_latest_per_week(index_pages)), "index_url")
    card_links = explode_numbered(indexes, "card_urls", "card_pos", "cards").filter(
        F.isnotnull("cards")
    )
    card_positions = card_links.groupBy("cards", *_PERIOD_COLUMNS).agg(
        F.min(F.struct("index_url", "card_pos")).alias("place"),
        F.count("*").alias("listings"),
    )
    listings = materialize(
        lookup(card_positions, history.select("cards").distinct(), "cards", "left_anti")
    )
    cards = materialize(
        with_periods(
            read_cards(get_latest_per_week(card_pages, listings.select("cards"))),
            "cards",
        )
    )
    links = materialize(deduplicate_fight_links(cards, ["cards", *_PERIOD_COLUMNS]))
    fights = materialize(
        filter_valid_fetches(
            with_periods(
                read_summaries(
                    get_latest_per_week(fight_pages, links.select("fights"))
                ),
                "fights",
            )
        )
    )

    valid_cards = (
        _join_overlapping_periods(
            links, fights.select("fights", *_PERIOD_COLUMNS), "fights"
        )
        .select("cards", *_PERIOD_COLUMNS)
        .distinct()
    )
    first_ingest = F.min(F.struct(F.col("since").alias("run_date"), "place.*")).alias(
        "first"
    )
    eligible_periods = _join_overlapping_periods(listings, valid_cards, "cards")
    ingested_cards = materialize(
        eligible_periods.groupBy("cards").agg(first_ingest).select("cards", "first.*")
    )

    ingested_links = _filter_as_of_run(ingested_cards.join(links, "cards"))
    bouts = _filter_as_of_run(ingested_links.join(fights, "fights")).select(
        *REPLAYED_COLUMNS
    )
    return ReplayResult(bouts, _attempts(listings, cards, ingested_cards))


def _attempts(
    listings: DataFrame, cards: DataFrame, ingested_cards: DataFrame
) -> DataFrame:
    """Count the links attempted per run. A listed card is retried weekly, through the run that ingests it."""
    link_counts = cards.selectExpr(
        "cards",
        *_PERIOD_COLUMNS,
        "bigint(array_size(date_texts)) * array_size(fight_urls) AS links",
    )
    attempts = _join_overlapping_periods(listings, link_counts, "cards").join(
        ingested_cards.select("cards", "run_date"), "cards", "left"
    )
    last_run = F.least(F.date_sub("until", 7), "run_date").alias("last_run")
    totals = attempts.groupBy("since", last_run).agg(
        F.sum(F.col("listings") * F.col("links")).alias("attempted")
    )
    day_offsets = "explode(sequence(0, datediff(last_run, since), 7)) AS days"
    weekly_totals = totals.filter("since <= last_run").selectExpr("*", day_offsets)
    by_run = weekly_totals.groupBy(F.date_add("since", "days").alias("run_date"))
    return by_run.agg(F.zeroifnull(F.sum("attempted")).alias("fights_attempted"))


def _week_end_date() -> Column:
    return F.date_add(F.to_date("fetched_at"), 6 - F.weekday("fetched_at"))


def _join_overlapping_periods(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` where the validity periods overlap, using their intersection as the output period."""
    joined = left.join(
        right.withColumnsRenamed({name: f"other_{name}" for name in _PERIOD_COLUMNS}),
        key,
    )
    overlap = {
        "since": F.greatest("since", "other_since"),
        "until": F.least("until", "other_until"),
    }
    return (
        joined.withColumns(overlap)
        .filter("since < until")
        .drop("other_since", "other_until")
    )


def _filter_as_of_run(df: DataFrame) -> DataFrame:
    return df.filter("since <= run_date AND run_date < until").drop(*_PERIOD_COLUMNS)
