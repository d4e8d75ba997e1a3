"""Extracts elements and tables from HTML pages of any layout using Spark expressions.

Python only parses a page into its elements or raw table cells. Spark matches the selectors, concatenates the text,
and expands and pads the cells. All operations use arrays within the page's row, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.tables import (
    TABLE_TOO_LARGE_MESSAGE,
    RAW_ROWS_TYPE,
    expand_table,
)
from boutframe.functions.text import squish
from boutframe.operators.batches import set_default_arrow_batch_size
from boutframe.operators.html import explode_numbered
from boutframe.operators.mapping import safe_map_rows, safe_apply
from boutframe.operators.markup import PageReader, decode_references, parse_selector

# Both outline arrays have one entry per tag: the element that the tag opens, if any, and the text that follows it.
_ELEMENT_SCHEMA = "struct<name string, id string, classes array<string>, href string, first boolean, start int, end int>"
_OUTLINE_SCHEMA = f"struct<elements array<{_ELEMENT_SCHEMA}>, texts array<string>>"
_RAW_TABLE_SCHEMA = f"table_no int, rows {RAW_ROWS_TYPE.simpleString()}"


class TableRows(NamedTuple):
    rows: DataFrame
    """``(..., table_no, row_pos, cells)`` for each row that has a ``td``."""
    rejects: DataFrame
    """``(..., table_no, error)`` for each oversized table. ``table_no`` is null if the entire page failed."""


def with_outline(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``elements`` and ``texts``. Both are null if the page is null or ``error`` is set."""
    set_default_arrow_batch_size(pages.sparkSession)
    parsed_df = pages.withColumn(
        "html",
        safe_apply(
            partial(_parse_outline, PageReader()),
            [F.make_valid_utf8("html")],
            _OUTLINE_SCHEMA,
        ),
    )
    return parsed_df.select(
        "*", "html.result.elements", "html.result.texts", "html.error"
    ).drop("html")


def select_elements(selector: str) -> Column:
    """Return the elements from :func:`with_outline` that match a descendant selector, in document order."""
    matches = None
    for step in parse_selector(selector):
        matches = _filter_elements(
            F.col("elements") if matches is None else _inside(matches), *step
        )
    return matches


def get_element_text(element: Column) -> Column:
    """Return the full text content of an element from :func:`select_elements`."""
    return F.array_join(
        F.slice("texts", element["start"] + 1, element["end"] - element["start"]), ""
    )


def select_nodes(pages: DataFrame, selectors: Sequence[str]) -> DataFrame:
    """Return ``(..., selector, pos, node_text, href)`` for each selector match, with whitespace normalized."""

    def to_node(element: Column) -> Column:
        return F.struct(
            get_element_text(element).alias("text"), element["href"].alias("href")
        )

    matches = [
        F.struct(
            F.lit(selector).alias("selector"),
            F.transform(select_elements(selector), to_node).alias("nodes"),
        )
        for selector in selectors
    ]
    passthrough_cols = pages.drop("html").columns
    nodes_df = explode_numbered(
        with_outline(pages).select(*passthrough_cols, F.inline(F.array(*matches))),
        "nodes",
        "pos",
        "node",
    )
    return nodes_df.select(
        *passthrough_cols,
        "selector",
        "pos",
        squish("node.text").alias("node_text"),
        "node.href",
    )


def extract_raw_tables(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with one row of unexpanded cells per table. Each cell belongs to its innermost table."""
    return safe_map_rows(
        pages, partial(_parse_tables, PageReader()), ["html"], _RAW_TABLE_SCHEMA
    ).drop("html")


def expand_table_rows(raw_tables_df: DataFrame) -> TableRows:
    """Expand and number the rows from :func:`extract_raw_tables`. Oversized tables are rejected individually."""
    tables_df = raw_tables_df.withColumn("rows", expand_table(F.col("rows"))["rows"])
    passthrough_cols = raw_tables_df.drop("rows", "error").columns
    return TableRows(
        explode_numbered(tables_df, "rows", "row_pos", "cells").select(
            *passthrough_cols, "row_pos", "cells"
        ),
        tables_df.filter(F.isnull("rows")).select(
            *passthrough_cols,
            F.coalesce("error", F.lit(TABLE_TOO_LARGE_MESSAGE)).alias("error"),
        ),
    )


def _filter_elements(
    elements: Column,
    tag_name: str,
    element_id: str | None,
    class_name: str | None,
    first_child: str | None,
) -> Column:
    def is_match(element: Column) -> Column:
        conditions = [
            (tag_name, element["name"] == tag_name),
            (element_id, element["id"] == element_id),
            (class_name, F.array_contains(element["classes"], class_name)),
            (first_child, element["first"]),
        ]
        return reduce(
            and_, (condition for is_specified, condition in conditions if is_specified)
        )

    return F.filter(elements, is_match)


def _inside(containers: Column) -> Column:
    """Return the ``elements`` entries inside any of the containers, in order and without duplicates.

    Pairing the n-th start with the n-th sorted end covers the same positions as the containers, regardless of
    nesting. Each interval is then trimmed to exclude its overlap with the previous one, which keeps the cost linear.
    """
    ends = F.sort_array(
        F.transform(
            containers,
            lambda container: F.greatest(container["end"], container["start"] + 1),
        )
    )
    spans = F.arrays_zip(
        containers["start"].alias("start"),
        ends.alias("end"),
        F.array_prepend(ends, 0).alias("done"),
    )

    def slice_without_overlap(span: Column) -> Column:
        start = F.greatest(span["start"] + 1, span["done"])
        return F.slice("elements", start + 1, F.greatest(span["end"] - start, F.lit(0)))

    return F.flatten(F.transform(spans, slice_without_overlap))


def _parse_outline(
    reader: PageReader, source: str | None
) -> tuple[list, list[str]] | None:
    if source is None:
        return None
    page = reader.read(source)
    elements = [None] * len(page.tags)
    for element in filter(None, page.layout.elements):
        tag, index = element.tag, element.start
        href = (
            page.attribute(element, "href")
            if "href" in page.tags[index].lower()
            else None
        )
        elements[index] = (
            tag.name,
            tag.identifier,
            tag.classes,
            href,
            element.is_first_child,
            index,
            element.end,
        )
    return elements, list(map(decode_references, page.texts))


def _parse_tables(reader: PageReader, source: str | None) -> Iterator[tuple[int, list]]:
    page = reader.read(source or "")
    return enumerate(map(page.cells, page.layout.select("table", page.layout.root)), 1)
