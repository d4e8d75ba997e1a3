"""Derive each bout's round durations from its time format and finish time."""

import re

from pyspark.sql import DataFrame

from boutframe.operators.mapping import safe_map_rows

_SCHEDULE_PATTERN = re.compile(
    r"\(([0-9]{1,2}(?:-[0-9]{1,2})*)\)\Z"
)  # Minutes per round, e.g. "1 Rnd + OT (12-3)"
_CLOCK_PATTERN = re.compile(
    r"([0-9]{1,2}):([0-5][0-9])(?::00)?"
)  # Spreadsheets reformat 4:35 as 04:35:00


def rounds_fought(
    time_format: str | None, round_finished: int | None, finish_time: str | None
) -> list[tuple]:
    """Return ``(round_no, seconds_fought)`` for each round fought.

    The list is empty if the time format has no round schedule. Invalid inputs raise ``ValueError``.
    """
    if time_format is None:
        raise ValueError("no time format")
    if not (schedule := _SCHEDULE_PATTERN.search(time_format)):
        return []
    round_seconds = [60 * int(minutes) for minutes in schedule[1].split("-")]
    if round_finished is None or not 1 <= round_finished <= len(round_seconds):
        raise ValueError("the last round is not in the schedule")
    if not (clock := _CLOCK_PATTERN.fullmatch(finish_time or "")):
        raise ValueError("the finish time is no clock")
    return list(
        enumerate(
            [*round_seconds[: round_finished - 1], 60 * int(clock[1]) + int(clock[2])],
            1,
        )
    )


def compute_round_lengths(history: DataFrame) -> DataFrame:
    """Return ``(row_id, fights, round_no, seconds_fought, failed, error)`` for each round.

    A bout that fails to parse produces a single error row.
    """
    input_columns = ["time_format", "round_finished", "finish_time"]
    rounds = safe_map_rows(
        history, rounds_fought, input_columns, "round_no int, seconds_fought int"
    )
    return rounds.selectExpr(
        "row_id",
        "fights",
        "round_no",
        "seconds_fought",
        "error IS NOT NULL AS failed",
        "error",
    )
