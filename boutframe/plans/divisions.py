"""Reports per division and season. A season is a calendar year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boutframe.functions.bouts import FINISH_OUTCOMES, finish_outcome
from boutframe.operators.joins import lookup
from boutframe.operators.latest import latest_per_key
from boutframe.plans.cleaning import clean_values, pivot_sides
from boutframe.schemas import METRICS, PLACEHOLDER_FIGHTER

LEADER_STATS = ("sig_strike_landed", "kd", "td_landed", "sub_attempts")

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The rank error is at most the number of values divided by this."""

HLL_LG_CONFIG_K = 14
"""Log2 of the HyperLogLog bucket count. Gives a standard error of about 0.8% at 16 KB per sketch."""


def compute_division_trends(fighter_fights: DataFrame) -> DataFrame:
    """Compute outcome shares and mean attempts per bout by division and season, including all subtotals."""
    bouts = pivot_sides(
        fighter_fights,
        ["sig_strike_attempts", "td_attempts"],
        shared=["weight_class", "fight_date", "finish_method"],
    ).withColumns(
        {
            "season": F.year("fight_date"),
            "outcome": finish_outcome(F.col("finish_method")),
        }
    )

    def mean_bout_total(stat: str) -> Column:
        return F.avg(F.col(f"{stat}_a").cast("bigint") + F.col(f"{stat}_b"))

    grains = F.lit(["division_season", "division", "season", "all"])
    cube = bouts.cube("weight_class", "season").agg(
        grains[F.grouping_id().cast("int")].alias("grain"),
        F.count("*").alias("bouts"),
        *(
            F.avg(F.col("outcome").eqNullSafe(name).cast("int")).alias(f"{name}_share")
            for name in FINISH_OUTCOMES
        ),
        mean_bout_total("sig_strike_attempts").alias("mean_sig_attempts"),
        mean_bout_total("td_attempts").alias("mean_td_attempts"),
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))


def rank_division_leaders(fighter_fights: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top N fighters by total for each division, season and statistic. Ties share a rank.

    Spark applies the rank limit within each task before shuffling for the window.
    """
    totals = (
        fighter_fights.filter(
            F.isnotnull("fight_date") & (F.col("fighter") != PLACEHOLDER_FIGHTER)
        )
        .groupBy("weight_class", F.year("fight_date").alias("season"), "fighter")
        .agg(*(F.sum(stat).alias(stat) for stat in LEADER_STATS))
        .unpivot(
            ["weight_class", "season", "fighter"],
            list(LEADER_STATS),
            "stat",
            "stat_total",
        )
        .filter(F.col("stat_total") > 0)
    )
    rank = F.rank().over(
        Window.partitionBy("weight_class", "season", "stat").orderBy(
            F.desc("stat_total")
        )
    )
    ranked = totals.select(
        "weight_class", "season", "stat", "fighter", "stat_total", rank.alias("place")
    )
    return ranked.filter(F.col("place") <= top_n)


def compute_referee_stoppages(history: DataFrame) -> DataFrame:
    """Compare each referee's stoppage count with the count expected from per-division stoppage rates."""
    is_stoppage = F.coalesce(
        finish_outcome(F.col("finish_method")) != "decision", F.lit(False)
    )
    bouts = clean_values(history).select(
        "fights", "row_id", "referee", "weight_class", is_stoppage.alias("is_stoppage")
    )
    referee_counts = (
        latest_per_key(bouts, ["fights"], ["row_id"])
        .groupBy("referee", "weight_class")
        .agg(F.count("*").alias("bouts"), F.count_if("is_stoppage").alias("stoppages"))
    )
    rates = referee_counts.groupBy("weight_class").agg(
        (F.sum("stoppages") / F.sum("bouts")).alias("rate")
    )
    return (
        lookup(referee_counts, rates, "weight_class")
        .groupBy("referee")
        .agg(
            F.sum("bouts").alias("bouts"),
            F.sum("stoppages").alias("stoppages"),
            F.sum(F.col("bouts") * F.col("rate")).alias("expected_stoppages"),
        )
        .withColumn("stoppage_ratio", F.try_divide("stoppages", "expected_stoppages"))
    )


def estimate_active_fighters(fighter_fights: DataFrame) -> DataFrame:
    """Estimate distinct fighters per division for each season and its trailing three-year window.

    Builds one HyperLogLog sketch per division and season, then merges the sketches for the three-year estimate.
    """
    sketches = (
        fighter_fights.dropna(subset=["fighter", "fight_date"])
        .groupBy("weight_class", F.year("fight_date").alias("year"))
        .agg(
            F.count("*").alias("appearances"),
            F.hll_sketch_agg(F.xxhash64("fighter"), HLL_LG_CONFIG_K).alias("names"),
        )
    )
    is_same_year = F.col("season") == F.col("year")
    return (
        sketches.withColumn("season", F.explode(F.sequence("year", F.col("year") + 2)))
        .groupBy("weight_class", "season")
        .agg(
            F.max(F.when(is_same_year, F.col("appearances"))).alias("appearances"),
            F.max(F.when(is_same_year, F.hll_sketch_estimate("names"))).alias(
                "fighters"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("fighters_3y"),
        )
        .filter(F.isnotnull("appearances"))
    )


def compute_metric_quantiles(fighter_fights: DataFrame) -> DataFrame:
    """Compute the count, min, max and approximate :data:`QUANTILES` of each metric per division in one pass."""
    percentages = ", ".join(map(str, QUANTILES.values()))
    agg_exprs = [
        F.expr(
            f"""struct(count({name}) AS n_values, min({name}) AS min_value, max({name}) AS max_value,
                       percentile_approx({name}, array({percentages}), {QUANTILE_ACCURACY}) AS quantiles) AS {name}"""
        )
        for name in METRICS
    ]
    quantiles = [
        f"summary.quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        fighter_fights.groupBy("weight_class")
        .agg(*agg_exprs)
        .unpivot("weight_class", list(METRICS), "metric", "summary")
        .filter(F.col("summary.n_values") > 0)
        .selectExpr(
            "weight_class",
            "metric",
            "summary.n_values",
            "summary.min_value",
            "summary.max_value",
            *quantiles,
        )
    )
