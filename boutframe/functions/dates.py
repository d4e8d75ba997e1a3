"""Parsers for the date and clock formats used by the statistics and odds sites."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from boutframe.functions.text import first_match, remove_first, trim

# Full English month names or their three-letter abbreviations.
_MONTH = (
    "(?i:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    "|sep(?:tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)"
)
_DAY = "[0-9]{1,2}"
YEAR = "(?!0000)[0-9]{4}"


def _parse_month_day_year(text: Column | str, day_suffix: str) -> Column:
    # Validate with a regex first: Spark's parser rejects malformed input by throwing exceptions, which is slow.
    date_text = first_match(text, rf"\A{_MONTH} {_DAY}{day_suffix} {YEAR}\z")
    return F.try_to_date(
        F.regexp_replace(date_text, r"\A(...)\S* ([0-9]+)\S*", "$1 $2"), "MMM d yyyy"
    )


def parse_long_date(text: Column | str) -> Column:
    """Parse a date such as ``March 5, 2016``."""
    return _parse_month_day_year(trim(text), ",")


def parse_ordinal_date(text: Column | str, all_ordinals: bool = False) -> Column:
    """Parse ``Nov 12th 2022`` or ``Nov 12 2022`` as a date; ``1st``, ``2nd`` and ``3rd`` require ``all_ordinals``."""
    return _parse_month_day_year(
        remove_first(text, "th"), "(?:st|nd|rd)?" if all_ordinals else ""
    )


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date such as ``2016-03-05``. Unlike a cast, this rejects partial dates and trailing text."""
    return first_match(text, rf"\A{YEAR}-[0-9]{{2}}-[0-9]{{2}}\z").try_cast("date")


def clock_seconds(clock: Column | str) -> Column:
    """Convert ``4:35`` to 275 seconds. Also accepts ``04:35:00``, as written by tools that infer types."""
    parts = F.split(
        first_match(clock, r"\A[0-9]{1,9}:[0-5]?[0-9](?=(?::00)?\z)"), ":"
    ).cast("array<bigint>")
    return parts[0] * 60 + parts[1]


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz``, regardless of the session time zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
