"""Format and parse weekly run logs, and detect when an ingest has silently stopped finding bouts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.dates import YEAR
from boutframe.functions.text import first_match, trim
from boutframe.operators.ordered import OrderedGroups

# Example line: "2021-03-07 09:15:42: 12 fights scraped". Fractional seconds are optional.
LINE_FORMAT = "%s: %d fights scraped"
_TIMESTAMP_PATTERN = (
    rf"{YEAR}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(?:\.[0-9]{{1,6}})?"
)
_TIMESTAMP_AND_COUNT_PATTERN = (
    rf"\A{_TIMESTAMP_PATTERN}: [0-9]{{1,9}}(?= fights scraped\z)"
)


def log_line(run_at: Column, fights_attempted: Column) -> Column:
    """Format a run's timestamp and attempt count as a log line."""
    return F.format_string(
        LINE_FORMAT, F.substring(run_at.cast("string"), 1, 19), fights_attempted
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``run_at``, which is null for an invalid line, and ``fights_attempted``."""
    parts = F.split(first_match(trim("log_line"), _TIMESTAMP_AND_COUNT_PATTERN), ": ")
    return lines.withColumns(
        {
            "run_at": parts[0].try_cast("timestamp_ntz"),
            "fights_attempted": parts[1].cast("bigint"),
        }
    )


def logged_runs(lines: DataFrame) -> DataFrame:
    """Parse each valid log line into ``(line_id, index_url, run_at, fights_attempted)``."""
    return _parse_lines(lines).filter(F.isnotnull("run_at")).drop("log_line")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank log lines that fail to parse."""
    return (
        _parse_lines(lines)
        .filter(F.isnull("run_at") & (trim("log_line") != ""))
        .select(lines.columns)
    )


def with_gap_days(runs: DataFrame) -> DataFrame:
    """Add ``gap_days``, the number of calendar days since the previous run for the same ``index_url``."""
    lagged = (
        OrderedGroups.of(runs, "index_url", ["run_at", "line_id"])
        .with_lags("run_at")
        .rows()
    )
    return lagged.withColumn("gap_days", F.datediff("run_at", "run_at_lag1")).drop(
        "run_at_lag1"
    )


def find_idle_streaks(runs: DataFrame, min_runs: int = 3) -> DataFrame:
    """Find streaks of at least ``min_runs`` consecutive runs that attempted no fights.

    Idle runs are grouped by the number of later non-idle runs (gaps and islands). A streak with none is ongoing.
    """
    distinct_runs = runs.select("index_url", "run_at", "fights_attempted").distinct()
    has_attempts = F.col("fights_attempted") > 0
    return (
        OrderedGroups.of(
            distinct_runs, "index_url", [F.desc("run_at"), F.desc("fights_attempted")]
        )
        .with_running_sums(busy_later=has_attempts.cast("int"))
        .rows()
        .filter(~has_attempts)
        .groupBy("index_url", "busy_later")
        .agg(
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
            F.count("*").alias("runs"),
        )
        .filter(F.col("runs") >= min_runs)
        .withColumn("ongoing", F.col("busy_later") == 0)
        .drop("busy_later")
    )
