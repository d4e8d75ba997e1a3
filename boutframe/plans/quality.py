"""Data quality checks for invalid bouts, inconsistent round totals and page revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.dates import parse_long_date
from boutframe.functions.text import trim
from boutframe.operators.ordered import OrderedGroups
from boutframe.plans.fight_pages import (
    read_summaries,
    read_summaries_with_rounds,
    filter_valid_fetches,
)
from boutframe.plans.page_store import extract_current
from boutframe.schemas import COUNTS, FETCH_ORDER, SIDES, SUMMARY_COLUMNS
from boutframe.scratch import materialize

VALID_RESULTS = (("W", "L"), ("L", "W"), ("D", "D"), ("N", "D"))
"""Valid (side 1, side 2) result pairs on a fight page. A no contest is marked on side 1 only."""

TRACKED_COLUMNS = tuple(
    name for name, dtype in SUMMARY_COLUMNS.items() if dtype != "double"
)
"""Columns checked for revisions. Percentages are excluded because they are derived from the counts."""


def _on_either_side(*conditions: str) -> Column:
    """Check whether any SQL condition holds for either side. ``{side}`` is replaced by the side's column prefix."""
    return F.expr(
        " OR ".join(
            condition.format(side=f"fighter_{side}_")
            for side in SIDES
            for condition in conditions
        )
    )


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return ``(row_id, rule_name, fights)`` for each validation rule that a stored bout violates."""
    fighter_names = [F.col(f"fighter_{side}_fighter") for side in SIDES]
    valid_result = " OR ".join(
        f"fighter_1_res <=> '{a}' AND fighter_2_res <=> '{b}'" for a, b in VALID_RESULTS
    )
    rules = {
        "bad_date": parse_long_date("date_text").isNull(),
        "no_name": F.least(
            *(F.zeroifnull(F.length(trim(name))) for name in fighter_names)
        )
        == 0,
        "same_name": fighter_names[0] == fighter_names[1],
        "null_count": _on_either_side(
            *(f"{{side}}{count} IS NULL" for count in COUNTS)
        ),
        "negative_count": _on_either_side(
            *(f"{{side}}{count} < 0" for count in COUNTS)
        ),
        "landed_over_attempts": _on_either_side(
            "{side}sig_strike_landed > {side}sig_strike_attempts",
            "{side}strike_landed > {side}strike_attempts",
            "{side}td_landed > {side}td_attempts",
        ),
        "sig_over_total": _on_either_side(
            "{side}sig_strike_landed > {side}strike_landed",
            "{side}sig_strike_attempts > {side}strike_attempts",
        ),
        "bad_result": ~F.expr(valid_result),
    }
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    violations = history.select(
        "row_id", violated_rule.alias("rule_name"), "fights"
    ).filter(F.isnotnull("rule_name"))

    # Join on the unique row ID rather than the URL to avoid skew from heavily duplicated fights.
    first_rows = history.groupBy("fights").agg(F.min("row_id").alias("row_id"))
    duplicates = history.join(first_rows, "row_id", "left_anti")
    return violations.union(
        duplicates.select("row_id", F.lit("repeated_fight"), "fights")
    )


def round_total_mismatches(fight_pages: DataFrame) -> DataFrame:
    """Find stats on current pages whose per-round counts do not sum to the total. Null counts are not compared."""
    stack_args = [
        f"{side}, '{stat}', fighter_{side}_{stat}, transform(round_sides, sides -> sides[{side - 1}].{stat})"
        for side in SIDES
        for stat in COUNTS
    ]
    counts = filter_valid_fetches(
        read_summaries_with_rounds(fight_pages, extract_current)
    ).selectExpr(
        "fights",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (side, stat, total_value, round_values)",
    )
    round_sum = F.aggregate(
        "round_values", F.lit(0).cast("bigint"), lambda acc, value: acc + value
    )
    with_sums = counts.withColumns(
        {"round_sum": round_sum, "round_rows": F.array_size("round_values")}
    )
    return with_sums.filter(F.col("total_value") != F.col("round_sum")).drop(
        "round_values"
    )


def find_page_revisions(fight_pages: DataFrame) -> DataFrame:
    """Return one row for each value that changed between consecutive valid fetches of a fight page."""
    values = ", ".join(f"string({name})" for name in TRACKED_COLUMNS)
    snapshots = filter_valid_fetches(read_summaries(fight_pages)).selectExpr(
        "fights", *FETCH_ORDER, f"struct(fetch_id, array({values}) AS texts) AS reading"
    )
    lagged = (
        OrderedGroups.of(materialize(snapshots), "fights", FETCH_ORDER)
        .with_lags("reading")
        .rows()
    )
    old = F.col("reading_lag1.texts")
    new = F.col("reading.texts")
    columns = F.inline(F.arrays_zip(F.lit(list(TRACKED_COLUMNS)), old, new))
    return (
        lagged.filter(old != new)
        .select("*", columns.alias("column_name", "old_value", "new_value"))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .selectExpr(
            "fetch_id",
            "column_name",
            "fights",
            "reading_lag1.fetch_id AS previous_fetch_id",
            "old_value",
            "new_value",
        )
    )
