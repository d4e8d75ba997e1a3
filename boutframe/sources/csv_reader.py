"""Read folders of CSV files with schema drift between files.

Spark's CSV source binds columns by position, cannot distinguish a short record from one with empty fields, and
reads each multiline file in a single task. This module instead reads the files as splittable text and uses window
functions to assemble the lines into numbered records.

A line that ends inside a quoted field either continues on the next line or was truncated. Running sums over a few
per-line statistics distinguish the two cases, without having to collect the lines that follow a truncation.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.functions.dates import parse_iso_date
from boutframe.functions.text import to_decimal, to_integer
from boutframe.operators.joins import lookup
from boutframe.operators.ordered import OrderedGroups
from boutframe.schemas import Columns
from boutframe.scratch import materialize, releases_steps
from boutframe.sources.files import literal_glob, make_folder

NULL_TEXT = "NA"

# A field is quoted only if it starts with a quote; elsewhere a quote is a literal character.
_QUOTED_TEXT_PATTERN = r'[ \t]*+"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}|(?![ \t]*+"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Strict CSV, as a writer produces it: no quotes outside quoted fields, and no text after a closing quote.
_STRICT_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}[ \t\r]*+|[^",]*+)'
_WELL_FORMED_RECORD = (
    rf"\A(?!\r?\z){_STRICT_FIELD_PATTERN}(?:,{_STRICT_FIELD_PATTERN})*+\z"
)
_TEXT_AFTER_CLOSING_QUOTE = rf"\A{_QUOTED_TEXT_PATTERN}[ \t\r]*+[^,]"

_PARSERS = {
    "string": lambda text: text,
    "int": lambda text: to_integer(text),
    "bigint": lambda text: to_integer(text, "bigint"),
    "double": to_decimal,
    "date": parse_iso_date,
}


class LoadResult(NamedTuple):
    """Valid rows, and quarantined records with a rejection ``reason``."""

    rows: DataFrame
    quarantine: DataFrame


@releases_steps
def read_csv_folder(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    renames: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
) -> LoadResult:
    """Read all files in a folder into ``file_name``, ``record_no`` and ``record``, followed by ``columns``.

    Columns are matched by header name, case-insensitively. ``renames`` maps header aliases to columns and applies
    only when a file lacks the target column. Unknown columns are dropped; missing columns and unparseable values
    are null.

    Records whose field count differs from the header's are quarantined. So are lines truncated inside a quoted
    field, and parsing resumes on the next line. A file missing any ``required`` column is rejected entirely: its
    header is quarantined as record 0, with the missing columns listed in the reason.
    """
    records = materialize(_read_records(spark, folder))

    def resolve_column_name(name: Column) -> Column:
        aliases = (renames or {}).items()
        renamed = (
            F.when((name == old.lower()) & ~F.array_contains("header", new), new)
            for old, new in aliases
        )
        return F.coalesce(*renamed, name)

    headers = (
        records.filter(F.col("record_no") == 0)
        .withColumn(
            "header",
            F.transform("fields", lambda name: F.coalesce(F.lower(name), F.lit(""))),
        )
        .withColumn("header", F.transform("header", resolve_column_name))
        .withColumn(
            "lacks",
            F.array_except(F.lit(list(required)), F.coalesce("header", F.array())),
        )
    )
    valid_headers = headers.filter("size(lacks) = 0").select("file_name", "header")
    body = records.filter(F.col("record_no") > 0).join(valid_headers, "file_name")
    is_valid = F.coalesce(
        F.array_size("fields") == F.array_size("header"), F.lit(False)
    )

    meta_cols = ["file_name", "record_no", "record"]
    quarantine = body.filter(~is_valid).selectExpr(
        *meta_cols, "if(fields IS NULL, 'open_quote', 'field_count') AS reason"
    )
    if required:
        rejected = headers.filter("size(lacks) > 0").selectExpr(
            *meta_cols, "'lacks ' || array_join(lacks, ', ')"
        )
        quarantine = quarantine.union(rejected)
    return LoadResult(
        _parse_typed_columns(body.filter(is_valid), columns).select(
            *meta_cols, *columns
        ),
        quarantine,
    )


def _parse_typed_columns(records: DataFrame, columns: Columns) -> DataFrame:
    """Extract typed columns from ``fields`` by ``header``. Parsing one array per type keeps generated code small."""

    def get_field(name: Column) -> Column:
        return F.get("fields", F.array_position("header", name).cast("int") - 1)

    by_type = {
        dtype: [name for name in columns if columns[name] == dtype]
        for dtype in columns.values()
    }
    parsed_arrays = {
        f"{dtype}s": F.transform(F.transform(F.lit(names), get_field), _PARSERS[dtype])
        for dtype, names in by_type.items()
    }
    select_exprs = [
        f"{dtype}s[{i}] AS {name}"
        for dtype, names in by_type.items()
        for i, name in enumerate(names)
    ]
    return records.withColumns(parsed_arrays).selectExpr("*", *select_exprs)


def _read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(file_name, record_no, record, fields)``. The header is record 0 and empty lines are skipped."""
    lines = spark.read.text(literal_glob(folder), lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(
            F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
        ).alias("place"),
        F.col("value").alias("line"),
    )
    line = F.col("line")
    opens_quote = line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
    closes_quote = line.contains('"') & F.concat(F.lit('"'), line).rlike(
        _COMPLETE_RECORD_PATTERN
    )
    lines = materialize(
        lines.withColumns({"opens": opens_quote, "closes": closes_quote})
    )
    line_counts = lines.groupBy("file_name").count()
    if not lines.filter("opens").isEmpty():
        flagged_lines = lines.join(
            materialize(_find_truncated_lines(lines)), ["file_name", "place"], "left"
        )
        lines = flagged_lines.withColumn("opens", F.col("opens") & F.isnull("is_cut"))

    # The quote state at the end of a line may depend on the state at its start. A line where it does not is an
    # anchor, and each subsequent line that opens a quote toggles the state.
    lines = lines.withColumn("flip", F.col("opens").cast("int"))
    flips_at_anchor = F.when(
        F.col("opens") != F.col("closes"), F.col("flips") - F.col("flip")
    ).otherwise(0)
    ends_record = (F.col("flips") - F.col("flips_at_anchor")) % 2 == 0
    is_empty = ends_record & line.isin("", "\r")
    numbered_lines = (
        OrderedGroups.of(lines, "file_name", ["place"], line_counts)
        .with_running_sums(flips=F.col("flip"))
        .with_running_maxima(flips_at_anchor=flips_at_anchor)
        .with_running_sums(records_ended=(ends_record & ~is_empty).cast("int"))
        .rows()
        .filter(~is_empty)
    )
    record_no = (F.col("records_ended") - ends_record.cast("int")).cast("int")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "line")))["line"], "\n"
    )
    records = numbered_lines.groupBy("file_name", record_no.alias("record_no")).agg(
        F.regexp_replace(record_text, r"\r\z", "").alias("record")
    )
    return records.withColumn("fields", _fields(F.col("record")))


def _find_truncated_lines(lines: DataFrame) -> DataFrame:
    """Return ``(file_name, place, is_cut)`` for lines whose unclosed quote does not start a multiline record.

    A candidate record spans from the opening line to the next line flagged ``closes``. The opening line is truncated
    if there is no closing line, if a quote closes mid-field, or if the closing line is a valid record on its own. A
    span with the wrong field count remains one malformed record, unless it contains a valid record.
    """
    stats = _compute_line_quote_stats(lines)
    end_exprs = (
        "place AS last_place",
        "fields_so_far AS fields_by_end",
        "faults AS faults_by_end",
    )
    span_ends = stats.filter("closes").selectExpr(
        "file_name", "closed - 1 AS closed", *end_exprs
    )
    spans = stats.filter("opens OR is_header").join(
        span_ends, ["file_name", "closed"], "left"
    )
    is_well_quoted = F.col("opens") & F.col("faults").eqNullSafe(F.col("faults_by_end"))
    added_fields = F.when(
        is_well_quoted, F.col("fields_by_end") - F.col("fields_so_far")
    ).otherwise(0)
    spans = materialize(
        spans.withColumns(
            {"is_well_quoted": is_well_quoted, "fields": F.col("fields") + added_fields}
        )
    )

    header_widths = spans.filter("is_header").selectExpr("file_name", "fields AS width")
    valid = stats.filter("is_tidy").withColumns(
        {"closed": F.expr("closed - int(closes)"), "width": F.col("fields")}
    )
    join_keys = ["file_name", "closed", "width"]
    last_valid = valid.groupBy(join_keys).agg(F.max("place").alias("last_good"))
    candidates = lookup(
        spans.filter("opens").join(header_widths, "file_name"),
        last_valid,
        join_keys,
        "left",
    )
    is_truncated = "NOT is_well_quoted OR last_good = last_place OR fields != width AND last_good > place"
    return candidates.filter(is_truncated).selectExpr(
        "file_name", "place", "true AS is_cut"
    )


def _compute_line_quote_stats(lines: DataFrame) -> DataFrame:
    """Compute per-line statistics for files in which a line leaves a quote open.

    Each line is evaluated on its own, and the running sums assume it starts inside a quoted field.
    """

    def count_complete_fields(text: Column) -> Column:
        return F.regexp_count(
            F.concat(text, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN},")
        ).cast("bigint")

    line = F.col("line")
    has_quote = F.col("line").contains('"')
    continuation = F.concat(F.lit('"'), line)
    affected_lines = lookup(
        lines,
        lines.filter("opens").select("file_name").distinct(),
        "file_name",
        "left_semi",
    )
    stat_cols = {
        "is_filled": ~line.isin("", "\r"),
        "is_tidy": line.rlike(_WELL_FORMED_RECORD),
        "fields": count_complete_fields(line),
        "fields_if_inside": F.when(
            has_quote, count_complete_fields(continuation)
        ).otherwise(0),
        "is_fault": has_quote & continuation.rlike(_TEXT_AFTER_CLOSING_QUOTE),
    }
    sum_cols = {
        "closed": "closes",
        "filled": "is_filled",
        "fields_so_far": "fields_if_inside",
        "faults": "is_fault",
    }
    by_file = OrderedGroups.of(
        affected_lines.withColumns(stat_cols).drop("line"), "file_name", ["place"]
    )
    stats = by_file.with_running_sums(
        **{name: F.col(col).cast("bigint") for name, col in sum_cols.items()}
    ).rows()
    return materialize(
        stats.withColumn("is_header", F.col("is_filled") & (F.col("filled") == 1))
    )


def _fields(record: Column) -> Column:
    """Split a record into an array of field values, or return null if it has an unclosed quote."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(field, rf"\A{_QUOTED_TEXT_PATTERN}", "$1"),
            F.lit('""'),
            F.lit('"'),
        )
        return F.when(field.rlike(r'\A[ \t]*+"'), unescaped).otherwise(field)

    def normalize_field(field: Column) -> Column:
        trimmed = F.btrim(field, F.lit(" \t"))
        return F.when(~trimmed.isin("", NULL_TEXT), trimmed)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )
    fields = F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_COMPLETE_RECORD_PATTERN), F.transform(raw_fields, unquote)
    )
    return F.transform(fields, normalize_field)


def write_text_files(df: DataFrame, folder: str) -> None:
    """Write each ``(file_name, text)`` row as a UTF-8 file in a new folder.

    Spark's writers do not allow custom file names, so tasks write through Arrow's file systems. Each file is
    written to a temporary path and renamed once complete, which makes task retries idempotent.
    """
    uri = make_folder(df.sparkSession, folder).replace("s3a://", "s3://", 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/_attempt-{TaskContext.get().taskAttemptId()}"
        for batch in batches:
            for name, text in zip(batch["file_name"], batch["text"], strict=True):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{base_path}/{name}")
            yield batch.select(["file_name"])

    df.mapInArrow(write_partition, "file_name string").write.format("noop").mode(
        "append"
    ).save()
