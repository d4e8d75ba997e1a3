"""Reports on fighters, divisions, referees and the betting market."""

from pyspark.sql import DataFrame, SparkSession

from boutframe.jobs.history import pair_fighters
from boutframe.plans import betting, careers, divisions, fight_pages, model_tables, odds
from boutframe.plans.page_store import extract_current
from boutframe.scratch import materialize
from boutframe.sources.tables import read_repartitioned_pages, read_table, read_tables


def fighter_careers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each fighter's record, time fought, striking rates, accuracy and takedown defence."""
    return careers.compute_career_totals(read_table(spark, input_dir, "fighter_fights"))


def prefight_record(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each fighter's record, streak and layoff before every bout."""
    return careers.compute_prefight_records(
        read_table(spark, input_dir, "fighter_fights")
    )


def head_to_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the pairs of fighters who met more than once, with their head-to-head record and latest winner."""
    return careers.find_rivalries(pair_fighters(spark, input_dir))


def round_pace(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how each fighter's striking pace changes from one round to the next."""
    parsed_rounds = fight_pages.read_rounds(
        read_repartitioned_pages(spark, input_dir, "fight_pages"), extract_current
    )
    return careers.compute_pace_by_round(
        fight_pages.filter_valid_fetches(parsed_rounds)
    )


def division_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate finish methods and striking volume by division and season, with all subtotals."""
    return divisions.compute_division_trends(
        read_table(spark, input_dir, "fighter_fights")
    )


def division_leaders(spark: SparkSession, input_dir: str, places: int = 3) -> DataFrame:
    """Rank the top fighters per division and season by strikes, knockdowns, takedowns and submissions."""
    return divisions.rank_division_leaders(
        read_table(spark, input_dir, "fighter_fights"), places
    )


def referee_stoppages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each referee's stoppages with the baseline for the divisions they officiated in."""
    return divisions.compute_referee_stoppages(
        read_table(spark, input_dir, "fights_raw")
    )


def approx_active_fighters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each division's distinct fighter count per season and over the trailing three seasons."""
    return divisions.estimate_active_fighters(
        read_table(spark, input_dir, "fighter_fights")
    )


def approx_stat_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the quartiles and the upper tail of each metric per division."""
    return divisions.compute_metric_quantiles(
        read_table(spark, input_dir, "fighter_fights")
    )


def market_calibration(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the implied probabilities of closing odds with the observed win rates at those odds."""
    bouts = materialize(pair_fighters(spark, input_dir))
    return betting.compute_calibration(
        odds.match_odds_best(bouts, read_table(spark, input_dir, "odds_raw"))
    )


def flat_stake_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-season returns from staking one unit on every favourite, underdog or fighter in better form."""
    fighter_fights, odds_raw = read_tables(
        spark, input_dir, "fighter_fights", "odds_raw"
    )
    return betting.flat_stake_returns(
        model_tables.build_priced_bouts(
            fighter_fights, odds_raw, betting.STRATEGY_METRICS
        )
    )
