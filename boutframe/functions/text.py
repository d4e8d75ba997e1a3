"""Column expressions for string cleaning and numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only strips U+0020.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)

_INTEGER = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squish(text: Column | str, separator: str = " ") -> Column:
    """Trim the text and replace each run of whitespace with ``separator``."""
    return F.regexp_replace(trim(text), r"(?U)\s+", separator)


def one_line(text: Column | str, line_feed: str = "") -> Column:
    """Replace each line feed with ``line_feed`` and trim the result."""
    return trim(F.replace(text, F.lit("\n"), F.lit(line_feed)))


def before(text: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, 1)


def substring_after(text: Column | str, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is no separator."""
    return F.get(F.split(text, rf"\Q{separator}\E", 2), 1)


def remove_first(text: Column | str, substring: str) -> Column:
    """Remove the first occurrence of ``substring``."""
    return F.regexp_replace(text, rf"(?s)\A(.*?)\Q{substring}\E", "$1")


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first match of a Java regular expression, or null if there is none."""
    # Unlike regexp_substr, this references the input once, so nested calls do not evaluate it repeatedly.
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 0), 0)


def split_tail(text: Column | str, num_tokens: int) -> tuple[Column, Column]:
    """Split off the last ``num_tokens`` space-separated tokens, returning the head (null if absent) and the tail."""
    tail = F.substring_index(text, " ", -num_tokens)
    head_length = F.length(text) - F.length(tail) - 1
    return F.when(head_length >= 0, F.left(text, head_length)), tail


def to_integer(text: Column | str, kind: str = "int") -> Column:
    """Parse optionally signed ASCII digits as type ``kind``, returning null on invalid input or overflow."""
    return first_match(text, _INTEGER).try_cast(kind)


def to_decimal(text: Column | str) -> Column:
    """Parse a decimal number as a double, returning null on overflow or for strings such as ``NaN``."""
    number = first_match(text, _DECIMAL).try_cast("double")
    return F.get(
        F.array_except(F.array(number), F.lit([float("inf"), float("-inf")])), 0
    )
