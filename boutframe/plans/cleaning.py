"""Clean the raw history into typed bouts, and reshape between bout-level and fighter-level rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.bouts import (
    accuracy,
    division,
    method_family,
    scheduled_rounds,
)
from boutframe.functions.dates import parse_long_date
from boutframe.functions.odds import matchup_key
from boutframe.operators.ordered import number_rows
from boutframe.schemas import FIGHTER_COLUMNS, SIDE_FIELDS, SIDES, SUMMARY_COLUMNS
from boutframe.scratch import materialize

MISSING_REFEREE = "Missing"

# SQL templates for the fighter table's derived columns. {own} and {other} are the fighter and opponent prefixes.
_DERIVED_METRICS = {
    "kds_received": "{other}kd",
    "sig_strikes_received": "{other}sig_strike_landed",
    "strikes_received": "{other}strike_landed",
    "tds_received": "{other}td_landed",
    "sig_strikes_avoided": "try_subtract({other}sig_strike_attempts, {other}sig_strike_landed)",
    "strikes_avoided": "try_subtract({other}strike_attempts, {other}strike_landed)",
    "tds_defended": "try_subtract({other}td_attempts, {other}td_landed)",
    "strike_percent": "try_divide({own}strike_landed, {own}strike_attempts)",
    "sig_reg_mixture": "try_divide({own}sig_strike_attempts, {own}strike_attempts)",
    "sig_reg_percent": """try_divide(double({own}sig_strike_landed) + {own}strike_landed,
                                     double({own}sig_strike_attempts) + {own}strike_attempts)""",
}


def clean_values(
    history_df: DataFrame, keep_light_heavyweight: bool = False
) -> DataFrame:
    """Parse and normalise values row by row. Percentages are recomputed because the source pages round them."""
    stats = [
        f"fighter_{side}_{stat}" for side in SIDES for stat in ("sig_strike", "td")
    ]
    accuracies = {
        f"{stat}_percent": accuracy(F.col(f"{stat}_landed"), F.col(f"{stat}_attempts"))
        for stat in stats
    }
    return history_df.withColumns(
        {
            "fight_date": parse_long_date("date_text"),
            "finish_method": method_family("finish_method"),
            "rounds": scheduled_rounds("time_format", "round_finished"),
            "referee": F.coalesce("referee", F.lit(MISSING_REFEREE)),
            "weight_class": division(F.col("weight_class"), keep_light_heavyweight),
            **accuracies,
        }
    )


def clean_fights(
    history_df: DataFrame, keep_light_heavyweight: bool = False
) -> DataFrame:
    """Clean the bouts and assign a 1-based ``fight_pk`` in date order, null dates first.

    The key is a rank, so a late-arriving card renumbers every later bout. ``row_id`` is stable.
    """
    columns = ["rounds" if name == "time_format" else name for name in SUMMARY_COLUMNS]
    numbered_df = number_rows(
        clean_values(history_df, keep_light_heavyweight),
        "fight_date",
        ["row_id"],
        "fight_pk",
    )
    return numbered_df.select("row_id", "fight_pk", "fight_date", *columns)


def fighter_rows(bouts_df: DataFrame) -> DataFrame:
    """Unpivot each cleaned bout into one row per fighter, with offensive and defensive metrics."""

    def build_struct(side: int, opponent_side: int) -> str:
        templates = {
            name: f"{{own}}{name}" for name in (*SIDE_FIELDS, "res")
        } | _DERIVED_METRICS
        fields = ", ".join(
            f"{template} AS {name}" for name, template in templates.items()
        )
        return f"struct({side} AS side, {fields})".format(
            own=f"fighter_{side}_", other=f"fighter_{opponent_side}_"
        )

    return bouts_df.selectExpr(
        "*", f"inline(array({build_struct(1, 2)}, {build_struct(2, 1)}))"
    ).select(*FIGHTER_COLUMNS)


def get_bout_attributes(fighter_fights_df: DataFrame) -> DataFrame:
    """Return the bout-level attributes, taken from side 1's row by convention, and that side's result."""
    side_1_df = fighter_fights_df.filter(F.col("side") == 1)
    return side_1_df.select(
        "fight_pk",
        "fight_date",
        "weight_class",
        "finish_method",
        F.col("res").alias("res_a"),
    )


def pivot_sides(
    df: DataFrame, side_cols: Sequence[str], shared: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per bout, with ``side_cols`` suffixed ``_a`` and ``_b`` and ``shared`` columns from side 1.

    Bouts without exactly one row per side are dropped; :func:`split_by_pairing` reports them.
    """
    return (
        _aggregate_sides(df, side_cols, shared)
        .filter("is_pair")
        .drop("is_pair", "fighter_rows")
    )


def _aggregate_sides(
    df: DataFrame, side_cols: Sequence[str], shared: Sequence[str]
) -> DataFrame:
    def get_side_value(side: int, name: str, suffix: str) -> Column:
        return F.expr(f"first(if(side = {side}, {name}, NULL), true) AS {name}{suffix}")

    agg_exprs = [get_side_value(1, name, "") for name in shared]
    agg_exprs += [
        get_side_value(side, name, suffix)
        for side, suffix in ((1, "_a"), (2, "_b"))
        for name in side_cols
    ]
    is_pair = F.expr("count(*) = 2 AND min(side) = 1 AND max(side) = 2 AS is_pair")
    return df.groupBy("fight_pk").agg(
        F.count("*").alias("fighter_rows"), is_pair, *agg_exprs
    )


def pair_fighters(fighter_fights_df: DataFrame) -> DataFrame:
    """Return one row per bout with both names and results, and the ``matchup`` join key for its odds."""
    return _select_valid_pairs(_aggregate_bout_fighters(fighter_fights_df))


def split_by_pairing(fighter_fights_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`pair_fighters` output, and ``(fight_pk, fighter_rows)`` for the unpaired bouts.

    Both are derived from a single materialized aggregate.
    """
    bouts_df = materialize(_aggregate_bout_fighters(fighter_fights_df), compact=True)
    return _select_valid_pairs(bouts_df), bouts_df.filter("NOT is_pair").select(
        "fight_pk", "fighter_rows"
    )


def _aggregate_bout_fighters(fighter_fights_df: DataFrame) -> DataFrame:
    return _aggregate_sides(fighter_fights_df, ["fighter", "res"], ["fight_date"])


def _select_valid_pairs(df: DataFrame) -> DataFrame:
    matchup = matchup_key("fighter_a", "fighter_b").alias("matchup")
    return df.filter("is_pair").select(
        "fight_pk", "fight_date", "fighter_a", "fighter_b", "res_a", "res_b", matchup
    )
