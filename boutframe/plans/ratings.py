"""Opponent-adjusted fighter ratings: Elo, Bradley-Terry strength and PageRank."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.operators.fixed_point import solve_fixed_point
from boutframe.operators.joins import lookup
from boutframe.schemas import PLACEHOLDER_FIGHTER
from boutframe.scratch import materialize, materialize_in_buckets

ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 32
ELO_SCALE = 400

DAMPING = 0.85
_SWEEPS_PER_STEP = (
    4  # Propagating ranks is much cheaper than materializing and mixing the iterates
)
_FEWEST_PER_BUCKET, _MOST_PER_BUCKET = (
    20_000,
    1_000_000,
)  # Measured in edges (fighter pairs)


def _filter_known_fighters(bouts: DataFrame) -> DataFrame:
    a, b = F.col("fighter_a"), F.col("fighter_b")
    return bouts.filter(
        (a != b) & (a != PLACEHOLDER_FIGHTER) & (b != PLACEHOLDER_FIGHTER)
    )


def season_elo(bouts: DataFrame) -> DataFrame:
    """Compute each fighter's Elo rating before and after every season in which they fought.

    All bouts in a season use the start-of-season ratings, so each season needs only a join and an aggregation.
    """
    result = F.col("res_a")
    score = F.when(result == "W", 1.0).when(result == "D", 0.5).when(result == "L", 0.0)
    scored_bouts = _filter_known_fighters(bouts).select(
        F.year("fight_date").alias("season"),
        "fighter_a",
        "fighter_b",
        score.alias("score"),
    )
    valid_bouts = materialize(
        scored_bouts.dropna().hint("rebalance", "season"), partition_by=["season"]
    )

    empty_ratings = valid_bouts.limit(0).selectExpr(
        "fighter_a AS fighter",
        "season",
        "0L AS bouts",
        "score AS rating_before",
        "score AS rating_after",
    )
    ratings = empty_ratings
    season_ratings = [empty_ratings]
    for season in sorted(valid_bouts.agg(F.collect_set("season")).first()[0]):
        ratings = materialize(
            _update_season_ratings(
                ratings, valid_bouts.filter(F.col("season") == season)
            )
        )
        season_ratings.append(
            ratings.filter(F.col("bouts") > 0).withColumn("season", F.lit(season))
        )
    return reduce(DataFrame.unionByName, season_ratings)


def _update_season_ratings(ratings: DataFrame, season_bouts: DataFrame) -> DataFrame:
    """Apply one season's Elo updates. Inactive fighters are carried forward with ``bouts`` = 0."""
    prior_ratings = ratings.select("fighter", "rating_after")
    rated_bouts = (
        season_bouts.join(
            prior_ratings.toDF("fighter_a", "rating_a"), "fighter_a", "left"
        )
        .join(prior_ratings.toDF("fighter_b", "rating_b"), "fighter_b", "left")
        .fillna(ELO_INITIAL_RATING, ["rating_a", "rating_b"])
    )
    gain = f"{ELO_K_FACTOR} * (score - 1 / (1 + pow(10, (rating_b - rating_a) / {ELO_SCALE})))"
    rating_changes = rated_bouts.selectExpr(
        f"stack(2, fighter_a, rating_a, {gain}, fighter_b, rating_b, -{gain}) AS (fighter, rating, gain)"
    )
    return (
        rating_changes.union(prior_ratings.withColumn("gain", F.lit(None)))
        .groupBy("fighter")
        .agg(
            F.expr("count(gain) AS bouts"),
            F.expr("max(rating) AS rating_before"),
            F.expr("max(rating) + zeroifnull(sum(gain)) AS rating_after"),
        )
    )


def _build_win_graph(bouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build edges ``(winner, loser, times)`` and vertices ``(fighter, wins, losses)`` from bouts with a winner."""
    a = F.col("fighter_a")
    b = F.col("fighter_b")
    a_won = F.col("res_a") == "W"
    edges = materialize(
        _filter_known_fighters(bouts)
        .filter(F.col("res_a").isin("W", "L"))
        .groupBy(
            F.when(a_won, a).otherwise(b).alias("winner"),
            F.when(a_won, b).otherwise(a).alias("loser"),
        )
        .agg(F.count("*").alias("times"))
    )
    return edges, materialize(_sum_per_fighter(edges, "times", "wins", "losses"))


def _sum_per_fighter(
    wins: DataFrame, amount: str, win_alias: str, loss_alias: str
) -> DataFrame:
    """Sum the edge column ``amount`` separately over each fighter's wins and losses."""
    endpoints = wins.selectExpr(
        f"stack(2, winner, {amount}, true, loser, {amount}, false) AS (fighter, amount, won)"
    )
    return endpoints.groupBy("fighter").agg(
        F.expr(f"sum(if(won, amount, 0)) AS {win_alias}"),
        F.expr(f"sum(if(won, 0, amount)) AS {loss_alias}"),
    )


def bradley_terry(bouts: DataFrame, tolerance: float = 0.008) -> DataFrame:
    """Estimate each fighter's Bradley-Terry ``strength``, where s beats t with probability s / (s + t).

    As a prior, each fighter gets one win and one loss against a virtual opponent of strength 1, which keeps
    estimates finite for undefeated fighters. The update rule follows Newman, JMLR 2023. A fighter's relative error
    is bounded by their win residual divided by the prior term's sensitivity to a change in strength;
    ``tolerance`` limits that bound.
    """
    named_edges, fighters = _build_win_graph(bouts)
    num_edges = named_edges.count()
    parallelism = bouts.sparkSession.sparkContext.defaultParallelism
    num_buckets = max(
        2,
        min(parallelism, num_edges // _FEWEST_PER_BUCKET),
        num_edges // _MOST_PER_BUCKET,
    )

    # Bucket the graph and state by numeric ID, so each iteration shuffles a few numbers per edge and no names.
    fighters = fighters.withColumnRenamed("fighter", "name").withColumn(
        "fighter", F.monotonically_increasing_id()
    )
    fighters, edges = materialize(fighters), named_edges
    for endpoint in ("loser", "winner"):
        fighter_ids = fighters.selectExpr("name", f"fighter AS {endpoint}")
        edges = (
            edges.withColumnRenamed(endpoint, "name")
            .join(fighter_ids, "name")
            .drop("name")
        )
    edges = materialize_in_buckets(
        edges.repartition(num_buckets, "winner"), "winner", num_buckets
    )

    def step(state: DataFrame) -> DataFrame:
        log_strengths = state.select("fighter", "value")
        residuals = (
            edges.join(log_strengths.toDF("winner", "winner_value"), "winner")
            .join(log_strengths.toDF("loser", "loser_value"), "loser")
            .withColumn(
                "surprise", F.expr("times / (1 + exp(winner_value - loser_value))")
            )
        )
        return (
            lookup(
                state.hint("merge"),
                _sum_per_fighter(residuals, "surprise", "in_wins", "in_losses"),
                "fighter",
            )
            .selectExpr(
                "*",
                "in_wins + 1 / (1 + exp(value)) AS up",
                "in_losses + 1 / (1 + exp(-value)) AS down",
            )
            .selectExpr(
                "*",
                "ln(up / down) AS move",
                "up + down AS weight",
                "abs(up - down) * (1 + cosh(value)) AS error",
            )
        )

    store = partial(materialize_in_buckets, key="fighter", buckets=num_buckets)
    initial_state = store(
        fighters.selectExpr("fighter", "0D AS value").repartition(
            num_buckets, "fighter"
        )
    )
    solution = fighters.join(
        solve_fixed_point(initial_state, step, tolerance, store=store), "fighter"
    )
    return solution.selectExpr(
        "name AS fighter", "wins + losses AS bouts", "wins", "exp(value) AS strength"
    )


def win_graph_rank(bouts: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Compute each fighter's PageRank ``score`` on the win graph, with edges directed from loser to winner.

    Undefeated fighters are dangling nodes, whose rank is distributed uniformly like the teleport term. It is
    therefore enough to give each fighter a base rank of 1 and normalize the result. If every residual is at most e,
    the relative error is at most e for unnormalized ranks and 2e for scores; ``tolerance`` limits the latter.
    """
    edges, fighters = _build_win_graph(bouts)
    weighted_edges = edges.join(
        fighters, F.col("loser") == F.col("fighter")
    ).selectExpr(
        "fighter",
        "winner AS receiver",
        f"{DAMPING}D * times / losses AS share",
        "0 AS base",
    )
    transitions = materialize(
        weighted_edges.union(fighters.selectExpr("fighter", "fighter", "0", "1"))
    )

    def step(state: DataFrame) -> DataFrame:
        ranks = state.selectExpr("fighter", "value AS credit")
        for _ in range(_SWEEPS_PER_STEP):
            new_ranks = (
                lookup(transitions, ranks, "fighter")
                .groupBy("receiver")
                .agg(F.expr("sum(base + share * credit)"))
            )
            ranks = new_ranks.toDF("fighter", "credit")
        return state.join(ranks, "fighter").selectExpr(
            "*", "credit - value AS move", "1 AS weight", "abs(credit - value) AS error"
        )

    solution = solve_fixed_point(
        fighters.withColumn("value", F.lit(1.0)), step, tolerance / 2
    )
    total = solution.agg(F.sum("value")).first()[0]
    return solution.select(
        "fighter", "wins", "losses", (F.col("value") / total).alias("score")
    )
