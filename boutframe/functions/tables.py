"""Expand raw HTML table cells into a rectangular grid of strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from boutframe.functions.text import trim

RAW_ROWS_TYPE = ArrayType(
    ArrayType(
        StructType()
        .add("name", "string")
        .add("text", "string")
        .add("colspan", "integer")
    )
)
"""Schema of a table's raw rows, each an array of ``td`` and ``th`` cells."""

MAX_TABLE_CELLS = 10_000_000
"""Cell limit that stops a large ``colspan`` from exhausting memory. Larger tables are rejected, never truncated."""
TABLE_TOO_LARGE_MESSAGE = f"A table has more than {MAX_TABLE_CELLS:,} cells."


def expand_table(raw_rows: Column) -> Column:
    """Return a table's ``width`` and its ``rows`` containing a ``td``, or null if it is missing or too large.

    Each cell's trimmed text is repeated for every column it spans, and rows are padded with nulls to the full width.
    """

    def get_row_width(cells: Column) -> Column:
        return F.aggregate(
            cells["colspan"], F.lit(0).cast("bigint"), lambda acc, span: acc + span
        )

    def build_grid(width: Column, data_rows: Column) -> Column:
        def expand_row(cells: Column) -> Column:
            values = F.flatten(
                F.transform(
                    cells,
                    lambda cell: F.array_repeat(trim(cell["text"]), cell["colspan"]),
                )
            )
            return F.concat(
                values,
                F.array_repeat(
                    F.lit(None).cast("string"),
                    (width - get_row_width(cells)).cast("int"),
                ),
            )

        within_limit = width.cast("double") * F.array_size(data_rows) <= MAX_TABLE_CELLS
        return F.when(
            within_limit,
            F.struct(
                width.alias("width"), F.transform(data_rows, expand_row).alias("rows")
            ),
        )

    width = F.zeroifnull(F.array_max(F.transform(raw_rows, get_row_width)))
    data_rows = F.filter(raw_rows, lambda cells: F.array_contains(cells["name"], "td"))
    return F.zip_with(F.array(width), F.array(data_rows), build_grid)[
        0
    ]  # Bind as arguments to evaluate each once
