"""Extracts raw strings from a DataFrame of HTML pages. Splitting and casting are left to Spark expressions.

This is the fast path when many pages share a few templates, since each selector is evaluated once per
template. For pages with arbitrary layouts, see :mod:`~boutframe.operators.elements`.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from boutframe.functions.tables import (
    TABLE_TOO_LARGE_MESSAGE,
    RAW_ROWS_TYPE,
    expand_table,
)
from boutframe.operators.batches import set_default_arrow_batch_size, iter_slices
from boutframe.operators.mapping import CAUGHT_EXCEPTIONS, format_error
from boutframe.operators.markup import Element, Page, PageReader, parse_selector

_TEXTS_TYPE = ArrayType(StringType())
_LINKS_TYPE = ArrayType(StructType().add("text", "string").add("href", "string"))
_TABLE_TYPE = StructType().add("written_rows", RAW_ROWS_TYPE)

Extractor = Callable[..., DataFrame]
""":func:`extract`, or a variant that also filters the pages."""


class Part(NamedTuple):
    """Specifies a value to extract from each page, and its Spark type."""

    data_type: DataType
    read: Callable[[Page, Element], Any]
    containers: Sequence[str] = ()

    def within(self, *selectors: str) -> "Part":
        """Scope extraction to the first match of each selector in turn. The part is null if any has no match."""
        for selector in selectors:
            parse_selector(selector)
        return self._replace(containers=selectors)


def _map_matches(
    selector: str, data_type: DataType, get_value: Callable[[Page, Element], Any]
) -> Part:
    parse_selector(
        selector
    )  # Fail fast on an invalid selector instead of failing on every page
    return Part(
        data_type,
        lambda page, scope: [
            get_value(page, node) for node in page.layout.select(selector, scope)
        ],
    )


def texts(selector: str) -> Part:
    """Extract the text of every matching element."""
    return _map_matches(selector, _TEXTS_TYPE, Page.text)


def attributes(selector: str, name: str) -> Part:
    """Extract the named attribute of every matching element, or null where it is missing."""
    return _map_matches(
        selector, _TEXTS_TYPE, lambda page, node: page.attribute(node, name)
    )


def links(selector: str) -> Part:
    """Extract the ``text`` and ``href`` of every matching element."""
    return _map_matches(
        selector,
        _LINKS_TYPE,
        lambda page, node: (page.text(node), page.attribute(node, "href")),
    )


def table(table_no: int) -> Part:
    """Extract a table's ``width`` and data ``rows``, with cell text trimmed and rows padded with nulls.

    ``table_no`` is 1-based, and the part is null if there are fewer tables. A container may be the table itself.
    """

    def read_table(page: Page, scope: Element) -> tuple | None:
        tables = ([scope] if scope.tag.name == "table" else []) + page.layout.select(
            "table", scope
        )
        return (page.cells(tables[table_no - 1]),) if len(tables) >= table_no else None

    return Part(_TABLE_TYPE, read_table)


def _read_part(page: Page, part: Part) -> Any:
    scope = page.layout.root
    for selector in part.containers:
        if not (matches := page.layout.select(selector, scope)):
            return None
        scope = matches[0]
    return part.read(page, scope)


def _read_page(source: pa.Scalar, parts: Sequence[Part], reader: PageReader) -> list:
    """Return the value of each part, followed by an error message or None."""
    values, page = [None] * (len(parts) + 1), None
    for index, part in enumerate(parts if source.is_valid else ()):
        try:
            page = page or reader.read(source.as_py())
            values[index] = _read_part(page, part)
        except CAUGHT_EXCEPTIONS as exc:
            values[-1] = format_error(exc)
    return values


def extract(pages: DataFrame, **parts: Part) -> DataFrame:
    """Replace the ``html`` column with one column per part and an ``error`` column, parsing each page once.

    All parts of a null page are null. A part that fails is also null, with the reason in ``error``, so a bad page
    never fails the job. Column pruning and predicate pushdown cannot cross this step, so select and filter first.
    """
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    result_fields = [
        *(StructField(name, part.data_type) for name, part in parts.items()),
        StructField("error", StringType()),
    ]
    schema = StructType(passthrough_fields + result_fields)
    requested_parts = list(parts.values())

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PageReader()
        for batch in (
            batch_slice
            for input_batch in batches
            for batch_slice in iter_slices(input_batch)
        ):
            values = [
                _read_page(source, requested_parts, reader) for source in batch["html"]
            ]
            columns = [batch[field.name] for field in passthrough_fields]
            for index, field in enumerate(result_fields):
                columns.append(
                    pa.array(
                        [row[index] for row in values], to_arrow_type(field.dataType)
                    )
                )
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    set_default_arrow_batch_size(pages.sparkSession)
    extracted_df = pages.mapInArrow(read_batches, schema)
    for name in (name for name, part in parts.items() if part.data_type == _TABLE_TYPE):
        size_error = F.when(
            F.isnotnull(name) & F.isnull("_grid"), TABLE_TOO_LARGE_MESSAGE
        )
        expanded_df = extracted_df.withColumn(
            "_grid", expand_table(F.col(name)["written_rows"])
        )
        extracted_df = expanded_df.withColumns(
            {name: F.col("_grid"), "error": F.coalesce("error", size_error)}
        ).drop("_grid")
    return extracted_df


def explode_numbered(
    df: DataFrame, array_col: Column | str, position_col: str, value_col: str
) -> DataFrame:
    """Explode ``array_col`` with 1-based positions. Rows with a null or empty array are dropped."""
    return df.select(
        "*", F.posexplode(array_col).alias(position_col, value_col)
    ).withColumn(position_col, F.col(position_col) + 1)
