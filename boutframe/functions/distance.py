"""Bounded edit distances over code points, built on Spark's bounded Levenshtein distance."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DISTANCE = 2
"""Default maximum edit distance between two spellings of a name."""


def levenshtein_distance(
    left: Column, right: Column, limit: int = MAX_DISTANCE
) -> Column:
    """Return the Levenshtein distance between two strings, or null if it exceeds ``limit``."""
    return F.nullif(F.levenshtein(left, right, limit), F.lit(-1))


def osa_distance(left: Column, right: Column, limit: int = MAX_DISTANCE) -> Column:
    """Return the optimal string alignment (OSA) distance, or null if it exceeds ``limit``.

    An adjacent transposition counts as one edit. With two edits, one is at the first mismatch and the other at the
    last. For distances up to two, it is therefore enough to compare the Levenshtein distance with a transposition
    at either end and with two transpositions. Few pairs need the slower dynamic programming fallback.
    """
    transposed_forward = _undo_first_transposition(left, right)
    transposed_reversed = _undo_first_transposition(F.reverse(left), F.reverse(right))

    def adjust_for_transpositions(lev_dist: Column) -> Column:
        osa_dist = F.least(
            F.when(lev_dist <= 3, lev_dist),
            levenshtein_distance(transposed_forward, right, 1) + 1,
            levenshtein_distance(transposed_reversed, F.reverse(right), 1) + 1,
            F.when(_undo_first_transposition(transposed_forward, right) == right, 2),
        )
        if limit > 2:
            osa_dist = F.coalesce(osa_dist, banded_osa_distance(left, right, limit))
        return _null_above_limit(
            F.when(lev_dist > 1, osa_dist).when(lev_dist >= 0, lev_dist), limit
        )

    # Double the threshold because a transposition costs two Levenshtein edits. Spark returns -1 above it.
    return F.when(left == right, 0).otherwise(
        _let(F.levenshtein(left, right, 2 * limit), adjust_for_transpositions)
    )


def banded_osa_distance(left: Column, right: Column, limit: int) -> Column:
    """Compute :func:`osa_distance` by dynamic programming over the diagonals within ``limit`` of the main one.

    Each row has one cell per diagonal. Unreachable cells are null.
    """
    state_type = "struct<before: array<int>, last: array<int>>"
    first_row = F.lit([None] * limit + list(range(limit + 1))).cast("array<int>")

    def compute_next_row(state: Column, left_pos: Column) -> Column:
        def compute_cost(diagonal_cost: Column, band_idx: Column) -> Column:
            right_pos = left_pos + band_idx - limit
            substitution = diagonal_cost + (
                F.substring(left, left_pos, 1) != F.substring(right, right_pos, 1)
            ).cast("int")
            is_transposition = F.substring(left, left_pos - 1, 2) == F.reverse(
                F.substring(right, right_pos - 1, 2)
            )
            transposition = F.when(
                is_transposition, F.get(state["before"], band_idx) + 1
            )
            return F.least(
                substitution, F.get(state["last"], band_idx + 1) + 1, transposition
            )

        def apply_insertions(costs: Column) -> Column:
            def get_min_cost(_: Column, band_idx: Column) -> Column:
                return band_idx + F.array_min(
                    F.transform(
                        F.slice(costs, 1, band_idx + 1), lambda cost, i: cost - i
                    )
                )

            return F.transform(costs, get_min_cost)

        return F.struct(
            state["last"],
            _let(F.transform(state["last"], compute_cost), apply_insertions),
        ).cast(state_type)

    positions = F.slice(F.sequence(F.lit(1), F.length(left) + 1), 1, F.length(left))
    last_row = F.aggregate(
        positions, F.struct(F.lit(None), first_row).cast(state_type), compute_next_row
    )["last"]
    return _null_above_limit(
        F.get(last_row, F.length(right) - F.length(left) + limit), limit
    )


def _null_above_limit(distance: Column, limit: int) -> Column:
    return _let(distance, lambda edits: F.when(edits <= limit, edits))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _undo_first_transposition(left: Column, right: Column) -> Column:
    """Return ``left`` with its first mismatch against ``right`` corrected if it is a transposition, else null."""

    def transpose_at(pos: Column) -> Column:
        pair = F.substring(right, pos, 2)
        return F.when(
            F.substring(left, pos, 2) == F.reverse(pair), F.overlay(left, pair, pos)
        )

    return _let(common_prefix_length(left, right) + 1, transpose_at)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two strings, in code points."""
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def character_parity_bitmap(text: Column) -> Column:
    """Return a 64-bit bitmap of characters that occur an odd number of times. One edit flips at most two bits."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    bitmap = F.aggregate(
        F.split(text, ""),
        zero,
        lambda acc, char: acc.bitwiseXOR(
            F.call_function("shiftleft", one, F.ascii(char))
        ),
    )
    # Keep the result non-nullable, or a join would evaluate it a second time for the inferred not-null filter.
    return F.coalesce(F.when(text != "", bitmap), zero)
