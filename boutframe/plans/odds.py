"""Clean the odds history and fuzzy-match its listings to bouts, since the two sites spell names differently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.dates import parse_ordinal_date
from boutframe.functions.distance import MAX_DISTANCE
from boutframe.functions.odds import is_moneyline, matchup_key, parse_moneyline
from boutframe.functions.text import split_tail
from boutframe.operators.fuzzy import fuzzy_join, find_fuzzy_pairs, find_nearest_rows
from boutframe.operators.joins import lookup
from boutframe.scratch import materialize

FUTURE_CARD = "Future Events"
"""The card under which the odds site lists announced matchups."""

OFFER_RANKING = ("distance", "mirrored", "fighter_a_ml", "fighter_b_ml")
"""Sort columns for ranking a bout's listings. Ascending order puts the best match first."""

BEST_MATCH_COLUMNS = (
    "fight_pk",
    "fight_date",
    "fighter_a",
    "fighter_b",
    "fighter_a_ml",
    "fighter_b_ml",
    "distance",
    "mirrored",
)


def clean_odds(odds_raw: DataFrame, all_ordinals: bool = False) -> DataFrame:
    """Drop future listings, split ``card`` into a name and a date, and parse the moneylines."""
    card_name, date_text = split_tail("card", 3)
    return odds_raw.filter(F.col("card") != FUTURE_CARD).select(
        card_name.alias("card"),
        "fighter_a",
        parse_moneyline("fighter_a_odds").alias("fighter_a_odds"),
        "fighter_b",
        parse_moneyline("fighter_b_odds").alias("fighter_b_odds"),
        parse_ordinal_date(date_text, all_ordinals).alias("odds_date"),
    )


def _build_keyed_listings(
    odds_raw: DataFrame, *columns: str, all_ordinals: bool = False
) -> DataFrame:
    join_key = matchup_key("fighter_a", "fighter_b").alias("odds_matchup")
    return materialize(
        clean_odds(odds_raw, all_ordinals).select(join_key, *columns), compact=True
    )


def find_matchup_spellings(bouts: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Return ``(matchup, odds_matchup, distance)``, matching on names only with the :func:`match_odds` defaults."""
    listings = clean_odds(odds_raw).select(
        matchup_key("fighter_a", "fighter_b").alias("odds_matchup")
    )
    return materialize(
        find_fuzzy_pairs(bouts, listings, "matchup", "odds_matchup"), compact=True
    )


def find_odds_candidates(
    bouts: DataFrame, odds_raw: DataFrame, max_dist: int = MAX_DISTANCE
) -> DataFrame:
    """Return all listings within edit distance ``max_dist`` of each bout's ``matchup``, regardless of date."""
    listings = _build_keyed_listings(
        odds_raw, "card", "odds_date", "fighter_a_odds", "fighter_b_odds"
    )
    bout_keys = bouts.select("fight_pk", "fight_date", "matchup")
    joined = fuzzy_join(
        bout_keys, listings, "matchup", "odds_matchup", max_dist=max_dist
    )
    return joined.select(*bout_keys.columns, *listings.columns, "distance")


def match_odds(
    bouts: DataFrame,
    odds_raw: DataFrame,
    all_ordinals: bool = False,
    metric: str = "osa",
    max_dist: int = MAX_DISTANCE,
    spellings: DataFrame | None = None,
) -> DataFrame:
    """Fuzzy-join bouts to same-date or undated listings, returning a row per match with moneylines and ``distance``.

    A bout with no name match is kept once with nulls, while a bout that only matches listings on other dates is
    dropped. The date is part of the join key, which avoids row explosion for frequent matchups. When matching the
    same names more than once, pass the result of :func:`find_matchup_spellings` as ``spellings`` to reuse it.
    """
    listings = _build_keyed_listings(
        odds_raw,
        "odds_date",
        "fighter_a_odds",
        "fighter_b_odds",
        all_ordinals=all_ordinals,
    )
    if spellings is None:
        spellings = find_fuzzy_pairs(
            listings, bouts, "odds_matchup", "matchup", metric=metric, max_dist=max_dist
        )
        spellings = materialize(spellings, compact=True)
    offers = listings.join(spellings, "odds_matchup").selectExpr(
        "matchup",
        "odds_date AS fight_date",
        "fighter_a_odds AS fighter_a_ml",
        "fighter_b_odds AS fighter_b_ml",
        "distance",
    )
    # The last two joins share the same input so that Spark can reuse one shuffle for both.
    keyed_bouts = bouts.filter(F.isnotnull("matchup"))
    dated_matches = keyed_bouts.join(offers, ["matchup", "fight_date"])
    undated_matches = keyed_bouts.join(
        offers.filter(F.isnull("fight_date")).drop("fight_date"), "matchup"
    )
    unmatched = keyed_bouts.join(spellings, "matchup", "left_anti").unionByName(
        bouts.filter(F.isnull("matchup"))
    )
    matched = dated_matches.unionByName(undated_matches).select(
        *bouts.columns, "fighter_a_ml", "fighter_b_ml", "distance"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def select_best_offers(bouts: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Return the best listing per matched ``(fight_date, matchup)``, with moneylines in the bout's fighter order.

    A listing must have two valid moneylines and the same date as the bout. Both fighter orders are considered.
    """

    def build_offer(first: str, second: str, mirrored: bool) -> Column:
        return F.struct(
            matchup_key(first, second).alias("odds_matchup"),
            F.lit(mirrored).alias("mirrored"),
            F.col(f"{first}_odds").alias("fighter_a_ml"),
            F.col(f"{second}_odds").alias("fighter_b_ml"),
        )

    orientations = F.array(
        build_offer("fighter_a", "fighter_b", False),
        build_offer("fighter_b", "fighter_a", True),
    )
    has_valid_odds = is_moneyline(F.col("fighter_a_odds")) & is_moneyline(
        F.col("fighter_b_odds")
    )
    cleaned = materialize(
        clean_odds(odds_raw, all_ordinals=True).drop("card"), compact=True
    )
    listings = cleaned.filter(has_valid_odds).select(
        F.col("odds_date").alias("fight_date"), F.inline(orientations)
    )
    return find_nearest_rows(
        listings, bouts, "odds_matchup", "matchup", OFFER_RANKING[1:], on=["fight_date"]
    )


def match_odds_best(bouts: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Left-join bouts to :func:`select_best_offers`, returning exactly one row per bout."""
    return lookup(
        bouts, select_best_offers(bouts, odds_raw), ["matchup", "fight_date"], "left"
    )


def count_listings_per_bout(bouts: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Return ``(fight_pk, listings)``: each bout's :func:`match_odds` match count, or null if it would be dropped.

    Listings are pre-aggregated by matchup and date, so the join never produces the individual matches.
    """
    listings = _build_keyed_listings(odds_raw, "odds_date")
    candidates = listings.join(
        find_fuzzy_pairs(bouts, listings, "matchup", "odds_matchup"), "odds_matchup"
    )
    counts = materialize(
        candidates.groupBy("matchup", "odds_date").count(), compact=True
    )
    dated_counts = counts.selectExpr(
        "matchup", "odds_date AS fight_date", "count AS dated"
    )
    undated_counts = counts.groupBy("matchup").agg(
        F.expr("sum(if(odds_date IS NULL, count, 0)) AS undated")
    )
    joined = lookup(
        bouts.join(dated_counts, ["matchup", "fight_date"], "left"),
        undated_counts,
        "matchup",
        "left",
    )
    return joined.selectExpr(
        "fight_pk",
        "if(undated IS NULL, 0, nullif(undated + zeroifnull(dated), 0)) AS listings",
    )


def compute_match_coverage(bouts: DataFrame, odds_raw: DataFrame) -> DataFrame:
    """Count each season's bouts by :func:`match_odds` outcome, along with those matched by :func:`match_odds_best`."""
    listing_count = F.col("listings")
    return (
        match_odds_best(bouts, odds_raw)
        .join(count_listings_per_bout(bouts, odds_raw), "fight_pk")
        .groupBy(F.year("fight_date").alias("season"))
        .agg(
            F.count("*").alias("bouts"),
            F.count_if(listing_count == 0).alias("unmatched"),
            F.count_if(listing_count.isNull()).alias("dropped"),
            F.count_if(listing_count == 1).alias("matched_once"),
            F.count_if(listing_count > 1).alias("matched_many"),
            F.count("distance").alias("best_matched"),
        )
    )


def compare_distance_thresholds(
    bouts: DataFrame, odds_raw: DataFrame, max_dist: int
) -> DataFrame:
    """Count the :func:`match_odds` candidate pairs and bout outcomes at each threshold from 0 to ``max_dist``.

    A single fuzzy join at ``max_dist`` covers all thresholds. Bouts and listings are pre-aggregated by matchup and
    date, so pair counts are computed by multiplication, avoiding row explosion for frequent matchups.
    """
    thresholds = range(max_dist + 1)
    listings = _build_keyed_listings(odds_raw, "odds_date")
    bout_counts = materialize(
        bouts.groupBy("matchup", "fight_date").agg(F.count("*").alias("bouts")),
        compact=True,
    )
    pairs = find_fuzzy_pairs(
        bout_counts, listings, "matchup", "odds_matchup", max_dist=max_dist
    )
    candidates = lookup(
        pairs, listings.groupBy("odds_matchup", "odds_date").count(), "odds_matchup"
    )

    def sum_per_threshold(template: str) -> Column:
        return F.array(
            *(
                F.expr(f"sum({template.format(limit=threshold)})")
                for threshold in thresholds
            )
        )

    # Keep the per-threshold counts in one array during the joins and explode only for the final aggregation.
    threshold_counts = sum_per_threshold("if(distance <= {limit}, count, 0)").alias(
        "within"
    )
    counts = materialize(
        candidates.groupBy("matchup", "odds_date").agg(threshold_counts), compact=True
    )
    dated_counts = counts.selectExpr(
        "matchup", "odds_date AS fight_date", "within AS same_date"
    )
    matchup_counts = counts.groupBy("matchup").agg(
        sum_per_threshold("within[{limit}]").alias("candidates"),
        sum_per_threshold("if(odds_date IS NULL, within[{limit}], 0)").alias("undated"),
    )
    placeholder_row = bouts.sparkSession.range(1).selectExpr(
        "0L AS bouts"
    )  # Ensures a row for every threshold
    count_columns = {
        name: F.expr(f"zeroifnull({name}[max_dist])")
        for name in ("candidates", "same_date", "undated")
    }
    exploded_counts = (
        lookup(
            bout_counts.join(dated_counts, ["matchup", "fight_date"], "left"),
            matchup_counts,
            "matchup",
            "left",
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("max_dist", F.explode(F.sequence(F.lit(0), F.lit(max_dist))))
        .withColumns(count_columns)
    )
    per_bout_metrics = {
        "candidate_pairs": "candidates",
        "same_date_pairs": "same_date",
        "undated_pairs": "undated",
        "unmatched": "int(candidates = 0)",
        "dropped": "int(candidates > 0 AND same_date + undated = 0)",
        "matched_once": "int(same_date + undated = 1)",
        "matched_many": "int(same_date + undated > 1)",
    }
    totals = [
        F.expr(f"sum(bouts * {expr}) AS {name}")
        for name, expr in per_bout_metrics.items()
    ]
    return exploded_counts.groupBy("max_dist").agg(*totals)
