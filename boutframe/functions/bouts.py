"""Column expressions for bout statistics, results, finish methods and divisions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boutframe.functions.dates import clock_seconds
from boutframe.functions.text import (
    substring_after,
    before,
    first_match,
    remove_first,
    to_decimal,
    to_integer,
    trim,
)

ROUND_SECONDS = 300

FINISH_OUTCOMES = {
    "ko": ("KO/TKO", "TKO"),
    "submission": ("Submission",),
    "decision": ("Decision",),
}
"""Mapping from the three common bout outcomes to their cleaned finish methods."""


def parse_landed_of(text: Column | str) -> tuple[Column, Column]:
    """Parse ``12 of 30`` into landed and attempted counts. A single number is treated as the landed count."""
    return to_integer(trim(before(text, " of "))), to_integer(
        trim(substring_after(text, " of "))
    )


def parse_percent(text: Column | str) -> Column:
    """Parse a percentage into a fraction, e.g. ``40%`` into 0.4."""
    return to_decimal(trim(remove_first(text, "%"))) * 0.01


def accuracy(landed: Column, attempts: Column) -> Column:
    """Return ``landed / attempts``, with 0 if both counts are 0 and null if either is null."""
    return F.when((landed == 0) & (attempts == 0), 0.0).otherwise(
        F.try_divide(landed, attempts)
    )


def opposite_result(result: Column) -> Column:
    """Return the opponent's result. Anything other than a win or a loss maps to a draw."""
    return F.when(result == "W", "L").when(result == "L", "W").otherwise("D")


def win_label(result: Column) -> Column:
    """Return 1 for a win, 0 for any other result, and null for a null result."""
    return (result == "W").cast("int")


def method_family(method: Column | str) -> Column:
    """``Decision - Split`` as ``Decision``."""
    return trim(before(method, "-"))


def finish_outcome(method: Column) -> Column:
    """Map a cleaned method to its :data:`FINISH_OUTCOMES` key, or null for rare and unknown methods."""
    return F.coalesce(
        *(
            F.when(method.isin(*methods), outcome)
            for outcome, methods in FINISH_OUTCOMES.items()
        )
    )


def scheduled_rounds(time_format: Column | str, round_finished: Column | str) -> Column:
    """Extract the first digit of a format such as ``3 Rnd (5-5-5)``, falling back to ``round_finished``."""
    return F.coalesce(first_match(time_format, "[0-9]").cast("int"), round_finished)


def division(title: Column, keep_light_heavyweight: bool = False) -> Column:
    """Extract the division from a title, e.g. ``Women_Flyweight`` from ``Women's Flyweight Title Bout``.

    The weight class defaults to catchweight. It is matched as a single word, so light heavyweights count as
    heavyweights unless ``keep_light_heavyweight`` is set.
    """
    weight_class = first_match(title, r"(?U)(?<!\w)\w+weight")
    if keep_light_heavyweight:
        full_weight_class = first_match(title, r"(?U)(?:Light )?(?<!\w)\w+weight")
        weight_class = F.when(
            full_weight_class == "Light Heavyweight", full_weight_class
        ).otherwise(weight_class)
    prefix = F.when(title.contains("Women"), "Women_").otherwise("Men_")
    return F.concat(prefix, F.coalesce(weight_class, F.lit("Catchweight")))


def bout_seconds(round_finished: Column, finish_time: Column | str) -> Column:
    """Return the bout duration in seconds: all earlier rounds plus the elapsed time in the final round."""
    return (round_finished.cast("bigint") - 1) * ROUND_SECONDS + clock_seconds(
        finish_time
    )
