"""Fighter career statistics: totals, pre-fight records, rivalries and pace by round."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.functions.bouts import ROUND_SECONDS, bout_seconds
from boutframe.functions.dates import clock_seconds
from boutframe.operators.ordered import OrderedGroups
from boutframe.plans.form import BOUT_ORDER
from boutframe.schemas import SIDES


def _ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """Return ``sum(numerator) / sum(denominator)`` over the rows where both are non-null."""
    both_non_null = numerator.isNotNull() & denominator.isNotNull()
    return F.try_divide(
        F.sum(F.when(both_non_null, numerator)),
        F.sum(F.when(both_non_null, denominator)),
    )


def compute_career_totals(fighter_fights_df: DataFrame) -> DataFrame:
    """Aggregate each fighter's record, fight time, striking rates, accuracy and takedown defence."""
    result = F.col("res")
    seconds = F.col("seconds")
    landed = F.col("sig_strike_landed")
    tds_defended = F.col("tds_defended").cast("bigint")
    return (
        fighter_fights_df.filter(F.isnotnull("fighter"))
        .withColumn("seconds", bout_seconds(F.col("round_finished"), "finish_time"))
        .groupBy("fighter")
        .agg(
            F.count("*").alias("bouts"),
            F.count_if(result == "W").alias("wins"),
            F.count_if(result == "L").alias("losses"),
            F.count_if(result == "D").alias("draws"),
            F.min("fight_date").alias("first_date"),
            F.max("fight_date").alias("last_date"),
            F.zeroifnull(F.sum(seconds)).alias("fight_seconds"),
            (_ratio_of_sums(landed, seconds) * 60).alias("sig_landed_per_min"),
            (_ratio_of_sums(F.col("sig_strikes_received"), seconds) * 60).alias(
                "sig_received_per_min"
            ),
            _ratio_of_sums(landed, F.col("sig_strike_attempts")).alias("sig_accuracy"),
            _ratio_of_sums(tds_defended, tds_defended + F.col("tds_received")).alias(
                "td_defence"
            ),
        )
    )


def compute_prefight_records(fighter_fights_df: DataFrame) -> DataFrame:
    """Compute each fighter's record, streak (negative for losses) and layoff days before each bout."""
    id_cols = ["fight_pk", "side", "fighter", "fight_date"]
    valid_df = fighter_fights_df.dropna(subset=["fighter", "fight_date"])
    won_last, lost_last = (F.col("bout_lag1.res").eqNullSafe(result) for result in "WL")
    return (
        OrderedGroups.of(
            valid_df.select(*id_cols, F.struct("fight_date", "res").alias("bout")),
            "fighter",
            BOUT_ORDER,
        )
        .with_lags("bout")
        .with_running_sums(
            bout_no=F.lit(1),
            prior_wins=won_last.cast("int"),
            prior_losses=lost_last.cast("int"),
        )
        .with_running_maxima(
            wins_before_streak=F.when(~won_last, F.col("prior_wins")),
            losses_before_streak=F.when(~lost_last, F.col("prior_losses")),
        )
        .rows()
        .selectExpr(
            *id_cols,
            "bout_no - 1 AS prior_bouts",
            "prior_wins",
            "prior_losses",
            "(prior_wins - wins_before_streak) - (prior_losses - losses_before_streak) AS streak",
            "datediff(fight_date, bout_lag1.fight_date) AS layoff_days",
        )
    )


def find_rivalries(bouts_df: DataFrame) -> DataFrame:
    """Return name-ordered pairs who fought more than once, with their head-to-head record and last bout's winner."""
    a_sorts_first = F.col("fighter_a") < F.col("fighter_b")
    a_won = F.col("res_a").eqNullSafe("W")
    b_won = F.col("res_b").eqNullSafe("W")
    winner = F.when(a_won & ~b_won, F.col("fighter_a")).when(
        b_won & ~a_won, F.col("fighter_b")
    )
    fighter_cols = ("fighter_a", "fighter_b")
    return (
        bouts_df.filter(F.col("fighter_a") != F.col("fighter_b"))
        .groupBy(
            F.least(*fighter_cols).alias("fighter_x"),
            F.greatest(*fighter_cols).alias("fighter_y"),
        )
        .agg(
            F.count("*").alias("meetings"),
            F.count_if(F.when(a_sorts_first, a_won).otherwise(b_won)).alias("wins_x"),
            F.count_if(F.when(a_sorts_first, b_won).otherwise(a_won)).alias("wins_y"),
            F.min("fight_date").alias("first_date"),
            F.max("fight_date").alias("last_date"),
            F.max_by(winner, F.struct("fight_date", "fight_pk")).alias("last_winner"),
        )
        .filter(F.col("meetings") > 1)
    )


def compute_pace_by_round(rounds_df: DataFrame) -> DataFrame:
    """Compute significant strike attempts per minute by fighter and round, and the ratio to round 1."""
    round_no = F.col("round_no")
    last_round = F.col("round_finished")
    finish_secs = clock_seconds("finish_time")
    seconds = F.when(round_no < last_round, ROUND_SECONDS).when(
        (round_no == last_round) & (finish_secs > 0), finish_secs
    )
    stack_args = ", ".join(
        f"fighter_{side}_fighter, fighter_{side}_sig_strike_attempts" for side in SIDES
    )
    fighter_rounds_df = rounds_df.select(
        "round_no",
        seconds.alias("seconds"),
        F.expr(f"stack(2, {stack_args}) AS (fighter, attempts)"),
    )
    pace_df = (
        fighter_rounds_df.dropna()
        .groupBy("fighter", "round_no")
        .agg(
            F.count("*").alias("rounds_fought"),
            F.sum("seconds").alias("seconds_fought"),
            (F.sum("attempts") * 60 / F.sum("seconds")).alias("sig_attempts_per_min"),
        )
    )
    # After aggregation each fighter has one row per round number, so this window has no skew risk.
    pace = F.col("sig_attempts_per_min")
    first_round_pace = F.max(F.when(round_no == 1, pace)).over(
        Window.partitionBy("fighter")
    )
    return pace_df.withColumn("pace_vs_first", F.try_divide(pace, first_round_pace))
