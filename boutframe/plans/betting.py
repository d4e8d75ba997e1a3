"""Closing odds calibration and backtests of simple betting strategies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.functions.odds import implied_chance, payout

BAND_WIDTH = 50
MAX_ABS_BAND = 1000

STRATEGIES = {
    "favourite": ("fighter_b_ml", "fighter_a_ml"),
    "underdog": ("fighter_a_ml", "fighter_b_ml"),
    "form": ("sig_strike_landed_a", "sig_strike_landed_b"),
}
"""Each strategy bets on side a if its first column is greater, and on side b if its second is greater."""

STRATEGY_METRICS = ("sig_strike_landed",)
"""The form metrics required by the strategies."""


def filter_settled_bouts(priced_bouts_df: DataFrame) -> DataFrame:
    """Filter to bouts with odds and a winner, and add an ``a_won`` flag."""
    settled_df = priced_bouts_df.filter(
        F.isnotnull("fighter_a_ml") & F.col("res_a").isin("W", "L")
    )
    return settled_df.withColumn("a_won", F.col("res_a") == "W")


def compute_calibration(priced_bouts_df: DataFrame) -> DataFrame:
    """Compute the win rate and mean implied probability, with and without the margin, per price band."""
    sides_df = filter_settled_bouts(priced_bouts_df).select(
        (
            implied_chance(F.col("fighter_a_ml"))
            + implied_chance(F.col("fighter_b_ml"))
        ).alias("both_chances"),
        F.expr(
            "stack(2, fighter_a_ml, a_won, fighter_b_ml, NOT a_won) AS (price, won)"
        ),
    )
    clamped_price = F.least(
        F.greatest("price", F.lit(-MAX_ABS_BAND)), F.lit(MAX_ABS_BAND)
    )
    implied_prob = implied_chance(F.col("price"))
    return sides_df.groupBy(
        (clamped_price - F.pmod(clamped_price, BAND_WIDTH)).alias("price_band")
    ).agg(
        F.count("*").alias("sides"),
        F.count_if("won").alias("wins"),
        F.avg(F.col("won").cast("int")).alias("win_rate"),
        F.avg(implied_prob).alias("mean_implied"),
        F.avg(implied_prob / F.col("both_chances")).alias("mean_fair"),
    )


def flat_stake_returns(priced_bouts_df: DataFrame) -> DataFrame:
    """Compute per-season and cumulative returns for each of :data:`STRATEGIES`, staking 1 unit per bout."""

    def build_pick(strategy: str, score_a: Column, score_b: Column) -> Column:
        return F.struct(
            F.lit(strategy).alias("strategy"),
            F.when(score_a != score_b, score_a > score_b).alias("backs_a"),
        )

    picks = F.array(
        *(
            build_pick(strategy, *map(F.col, columns))
            for strategy, columns in STRATEGIES.items()
        )
    )
    bets_df = (
        filter_settled_bouts(priced_bouts_df)
        .select("*", F.inline(picks))
        .filter(F.isnotnull("backs_a"))
    )
    bet_won = F.col("backs_a") == F.col("a_won")
    price = F.when(F.col("backs_a"), F.col("fighter_a_ml")).otherwise(
        F.col("fighter_b_ml")
    )
    seasons_df = bets_df.groupBy("strategy", F.year("fight_date").alias("season")).agg(
        F.count("*").alias("bets"),
        F.count_if(bet_won).alias("wins"),
        F.sum(F.when(bet_won, payout(price) + 1).otherwise(0.0)).alias("returned"),
    )
    running_window = Window.partitionBy("strategy").orderBy("season")
    return seasons_df.withColumns(
        {
            "return_rate": F.col("returned") / F.col("bets"),
            "running_return_rate": F.sum("returned").over(running_window)
            / F.sum("bets").over(running_window),
        }
    )


def with_value_bets(scored_df: DataFrame) -> DataFrame:
    """Add ``bet_side``, the side with the higher expected value given ``win_prob``, and that bet's ``profit``.

    Ties go to side 1. If neither side has a positive expected value, both columns are 0.
    """
    win_prob = F.col("win_prob")
    side = F.col("bet_side")
    payout_a = payout(F.col("fighter_a_ml"))
    payout_b = payout(F.col("fighter_b_ml"))
    ev_a = win_prob * payout_a - (1 - win_prob)
    ev_b = (1 - win_prob) * payout_b - win_prob
    pick = F.when(F.greatest(ev_a, ev_b) <= 0, 0).when(ev_a >= ev_b, 1).otherwise(2)
    winning_side = 2 - F.col("res")
    profit = (
        F.when(side == 0, 0.0)
        .when(side != winning_side, -1.0)
        .when(side == 1, payout_a)
        .otherwise(payout_b)
    )
    return scored_df.withColumn("bet_side", pick).withColumn("profit", profit)
