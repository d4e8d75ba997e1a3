"""Model features derived from a bout's two moneylines, two ``prior_bouts`` counts and thirty form columns.

Counts are heavy-tailed and can be negative in dirty data, so they are transformed with ``asinh`` instead of log.
"""

from operator import add, sub

from pyspark.sql import Column
from pyspark.sql import functions as F

from boutframe.functions.odds import implied_chance, is_moneyline
from boutframe.schemas import METRICS

FORM_FEATURE_NAMES = (*METRICS, "prior_bouts", "debut")
"""Feature names for :func:`form_diff_features` and :func:`form_sum_features`, in array order."""

ODDS_AND_FORM_FEATURE_NAMES = ("market", *FORM_FEATURE_NAMES, *FORM_FEATURE_NAMES)
"""Feature names for :func:`odds_and_form_features`, in array order."""


def _combine_sides(combine) -> Column:
    def build_side_features(side: str) -> Column:
        counts = F.array(*(f"{name}_{side}" for name in (*METRICS, "prior_bouts")))
        is_debut = F.col(f"prior_bouts_{side}") == 0
        return F.array_append(
            F.transform(counts, lambda count: F.asinh(count)), is_debut.cast("double")
        )

    return F.zip_with(
        build_side_features("a"), build_side_features("b"), lambda a, b: combine(a, b)
    )


def form_diff_features() -> Column:
    """Return side a's form features minus side b's. Swapping the sides negates every element."""
    return _combine_sides(sub)


def form_sum_features() -> Column:
    """Return the element-wise sum of both sides' form features, which is invariant to swapping the sides."""
    return _combine_sides(add)


def odds_and_form_features() -> Column:
    """Return side a's market-implied log odds, followed by two copies of :func:`form_diff_features`.

    The log odds are 0 unless both moneylines are valid. Odds already capture most of the signal in form, so the
    second copy is zeroed for bouts with odds. This lets the model learn separate form weights for bouts without them.
    """
    moneyline_a = F.col("fighter_a_ml")
    moneyline_b = F.col("fighter_b_ml")
    market_log_odds = F.log(implied_chance(moneyline_a)) - F.log(
        implied_chance(moneyline_b)
    )
    diffs, zero = form_diff_features(), F.lit(0.0)
    with_odds = F.concat(
        F.array(market_log_odds), diffs, F.array_repeat(zero, len(FORM_FEATURE_NAMES))
    )
    return F.when(
        is_moneyline(moneyline_a) & is_moneyline(moneyline_b), with_odds
    ).otherwise(F.concat(F.array(zero), diffs, diffs))
