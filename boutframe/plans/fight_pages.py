"""Parse fight pages into both fighters' totals, per-round statistics and bout results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boutframe.functions.bouts import opposite_result, parse_landed_of, parse_percent
from boutframe.functions.text import (
    substring_after,
    before,
    first_match,
    one_line,
    to_integer,
    trim,
)
from boutframe.operators import html
from boutframe.schemas import (
    DETAIL_COLUMNS,
    SIDE_COLUMNS,
    SIDE_FIELDS,
    SIDES,
    SUMMARY_COLUMNS,
)

# Selectors for the statistics site's fight page layout.
DETAIL_PARTS = {
    "items": html.texts(".b-fight-details__text:first-child i"),
    "persons": html.texts(".b-fight-details__persons"),
    "titles": html.texts(".b-fight-details__fight-title"),
}
TOTALS_TABLE = html.table(1)
ROUNDS_TABLE = html.table(2)

# Both tables' columns are mapped by position because the headers are unreliable. Each cell holds both sides.
CELL_NAMES = (
    "fighter",
    "kd",
    "sig_strike",
    "sig_strike_percent",
    "strike",
    "td",
    "td_percent",
    "sub_attempts",
    "pass",
    "rev",
)
SIDE_SEPARATOR = "  "

_FETCH_COLUMNS = ("fetch_id", "fights", "fetched_at")


def fight_totals(fight_pages: DataFrame) -> DataFrame:
    """Extract both sides' bout totals from each page with a valid totals table."""
    pages = _extract_parts(fight_pages, totals=TOTALS_TABLE).filter(
        _has_statistics("totals")
    )
    return _with_sides(pages, F.get("totals.rows", 0)).select(
        "fetch_id", "fights", *SIDE_COLUMNS
    )


def fight_details(fight_pages: DataFrame) -> DataFrame:
    """Extract method, round, time, format, referee, results and title from each page with a round and a title."""
    pages = _with_details(_extract_parts(fight_pages, **DETAIL_PARTS))
    return pages.filter("has_details").select("fetch_id", "fights", *DETAIL_COLUMNS)


def extract_detail_items(fight_pages: DataFrame) -> DataFrame:
    """Return ``(fetch_id, fights, item_no, label, value)`` for every labelled detail, even if not in the schema."""
    pages = _extract_parts(fight_pages, items=DETAIL_PARTS["items"])
    items = html.explode_numbered(pages, _parse_labelled_items(), "item_no", "item")
    return items.select("fetch_id", "fights", "item_no", "item.*")


def read_summaries(
    fight_pages: DataFrame, extractor: html.Extractor = html.extract
) -> DataFrame:
    """Parse totals and details for every fetch. ``reason`` is the rejection reason, or null for a valid fetch."""
    pages = _summarize(
        _extract_parts(fight_pages, extractor, totals=TOTALS_TABLE, **DETAIL_PARTS)
    )
    return pages.select(*_FETCH_COLUMNS, "reason", *SUMMARY_COLUMNS)


def read_summaries_with_rounds(
    fight_pages: DataFrame, extractor: html.Extractor = html.extract
) -> DataFrame:
    """Like :func:`read_summaries`, but add ``round_sides``, a nested array with a struct per round and side."""
    pages = _summarize(
        _extract_parts(
            fight_pages,
            extractor,
            totals=TOTALS_TABLE,
            rounds=ROUNDS_TABLE,
            **DETAIL_PARTS,
        )
    )
    round_sides = F.when(
        _has_statistics("rounds"),
        F.transform("rounds.rows", lambda cells: _parse_sides(cells, " ")),
    )
    return pages.select(
        *_FETCH_COLUMNS, "reason", *SUMMARY_COLUMNS, round_sides.alias("round_sides")
    )


def read_rounds(
    fight_pages: DataFrame, extractor: html.Extractor = html.extract
) -> DataFrame:
    """Return one row per round, including the bout details. A rejected page yields one row with a ``reason``."""
    pages = _with_details(
        _extract_parts(fight_pages, extractor, rounds=ROUNDS_TABLE, **DETAIL_PARTS)
    )
    pages = pages.withColumn("reason", _reject_reason("rounds"))
    valid_rows = F.when(F.col("reason").isNull(), F.col("rounds.rows"))
    rounds = pages.select("*", F.posexplode_outer(valid_rows).alias("row", "cells"))
    return _with_sides(rounds, F.col("cells"), line_feed=" ").select(
        *_FETCH_COLUMNS,
        "reason",
        (F.col("row") + 1).alias("round_no"),
        *SUMMARY_COLUMNS,
    )


def filter_valid_fetches(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Return ``(url, fetch_id, reason)`` for each rejected fetch."""
    return parsed_pages.filter(F.col("reason").isNotNull()).select(
        F.col("fights").alias("url"), "fetch_id", "reason"
    )


def _extract_parts(
    fight_pages: DataFrame, extractor: html.Extractor = html.extract, **parts: html.Part
) -> DataFrame:
    pages = fight_pages.selectExpr(
        "fetch_id", "url", "fetched_at", "html IS NULL AS failed", "html"
    )
    return extractor(pages, **parts).withColumnRenamed("url", "fights")


def _summarize(pages: DataFrame) -> DataFrame:
    return _with_sides(_with_details(pages), F.get("totals.rows", 0)).withColumn(
        "reason", _reject_reason("totals")
    )


def _has_statistics(table: str) -> Column:
    return (F.col(f"{table}.width") >= len(CELL_NAMES)) & (
        F.array_size(f"{table}.rows") > 0
    )


def _reject_reason(table: str) -> Column:
    return (
        F.when(F.col("failed"), "no_page")
        .when(F.isnull(table) & F.isnotnull("error"), "unreadable")
        .when(F.isnull(table), "no_table")
        .when(~_has_statistics(table), "bad_table")
        .when(~F.col("has_details"), "no_details")
    )


def _with_sides(df: DataFrame, cells: Column, line_feed: str = "") -> DataFrame:
    """Add the per-side columns parsed from one HTML table row."""
    fields = [
        f"sides[{side - 1}].{name} AS fighter_{side}_{name}"
        for side in SIDES
        for name in SIDE_FIELDS
    ]
    return df.withColumn("sides", _parse_sides(cells, line_feed)).selectExpr(
        "*", *fields
    )


def _parse_sides(cells: Column, line_feed: str) -> Column:
    """Parse one HTML table row into an array of two typed structs, one per side."""
    first = F.transform(
        cells, lambda cell: one_line(before(cell, SIDE_SEPARATOR), line_feed)
    )
    second = F.transform(
        cells, lambda cell: one_line(substring_after(cell, SIDE_SEPARATOR), line_feed)
    )
    return F.transform(F.array(first, second), _parse_side_record)


def _parse_side_record(texts: Column) -> Column:
    fields = {}
    for index, name in enumerate(CELL_NAMES):
        text = F.get(texts, index)
        match SIDE_FIELDS.get(name):
            case "string":
                fields[name] = text
            case "int":
                fields[name] = to_integer(text)
            case "double":
                fields[name] = parse_percent(text)
            case None:
                fields[f"{name}_landed"], fields[f"{name}_attempts"] = parse_landed_of(
                    text
                )
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _parse_labelled_items() -> Column:
    """Parse a page's ``label: value`` items, normalizing labels to column-name style and dropping empty values."""

    def parse_item(item: Column) -> Column:
        label = F.regexp_replace(
            F.lower(before(item, ":")), r"(?U)\A([^\s/]*)[\s/]", "$1_"
        )
        return F.struct(
            label.alias("label"), trim(substring_after(item, ":")).alias("value")
        )

    items = F.transform(F.transform("items", lambda item: one_line(item)), parse_item)
    return F.filter(items, lambda item: item["value"] != "")


def _with_details(pages: DataFrame) -> DataFrame:
    """Add the detail columns and a ``has_details`` flag, which is true if the page has a round and a title."""

    def get_detail_value(label: str) -> Column:
        return F.get(
            "details.value", F.array_position("details.label", label).cast("int") - 1
        )

    result = first_match(F.get("persons", 0), r"\p{Lu}")
    round_text = get_detail_value("round")
    return pages.withColumn("details", _parse_labelled_items()).withColumns(
        {
            "has_details": round_text.isNotNull() & F.get("titles", 0).isNotNull(),
            "finish_method": get_detail_value("method"),
            "round_finished": to_integer(round_text),
            "finish_time": get_detail_value("time"),
            "time_format": get_detail_value("time_format"),
            "referee": get_detail_value("referee"),
            "fighter_1_res": result,
            "fighter_2_res": opposite_result(result),
            "weight_class": one_line(F.get("titles", 0)),
        }
    )
