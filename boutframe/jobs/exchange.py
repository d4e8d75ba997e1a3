"""CSV import and export jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.archive import Archive
from boutframe.functions.text import before
from boutframe.plans import deliveries
from boutframe.schemas import (
    BOUT_COLUMNS,
    FIGHTER_COLUMNS,
    FIGHTER_CSV_COLUMNS,
    ODDS_COLUMNS,
    TABLE_SCHEMAS,
    Columns,
)
from boutframe.scratch import materialize, new_scratch_path, resolve_output_dir
from boutframe.sources.csv_export import (
    read_csv,
    read_numbered_csv,
    write_csv,
    write_fighters_csv,
)
from boutframe.sources.csv_reader import LoadResult, write_text_files, read_csv_folder
from boutframe.sources.store import ExportFolder, publish_snapshots
from boutframe.sources.tables import read_table, table_path

# Maps each importable table to (columns, header aliases, required columns).
_IMPORT_SPECS = {
    "fights_raw": (
        BOUT_COLUMNS,
        deliveries.HEADER_ALIASES,
        deliveries.REQUIRED_HISTORY_COLUMNS,
    ),
    "fighter_fights": (
        FIGHTER_CSV_COLUMNS,
        deliveries.HEADER_ALIASES | {"date": "fight_date"},
        ("fight_pk", "fighter", "fight_date", "finish_method", "finish_time"),
    ),
    "odds_raw": (ODDS_COLUMNS, {}, tuple(ODDS_COLUMNS)),
}


def _unpack_delivery(spark: SparkSession, input_dir: str, dataset: str) -> str:
    """Extract a dataset's archived files to a new scratch folder as ``<file_id>.csv`` and return its path."""
    csv_files = read_table(spark, input_dir, "csv_files").filter(
        (F.col("dataset") == dataset) & F.isnotnull("csv_text")
    )
    folder = new_scratch_path(spark, f"{dataset}-csv")
    write_text_files(
        csv_files.selectExpr(
            "concat(file_id, '.csv') AS file_name", "csv_text AS text"
        ),
        folder,
    )
    return folder


def _load_delivery(
    spark: SparkSession, input_dir: str, dataset: str, columns: Columns
) -> LoadResult:
    rows, quarantine = read_csv_folder(
        spark, _unpack_delivery(spark, input_dir, dataset), columns
    )
    return LoadResult(
        rows.withColumn("file_id", before("file_name", ".").cast("bigint")), quarantine
    )


def load_fights_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered raw history files in any column order and quarantine malformed records."""
    rows, quarantine = _load_delivery(spark, input_dir, "fights", BOUT_COLUMNS)
    valid_df = rows.select("file_id", "record_no", *BOUT_COLUMNS)
    return publish_snapshots(
        output_dir, delivered_fights=valid_df, delivered_fights_quarantine=quarantine
    )


def load_fighters_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load delivered fighter files, assign sides by record order, and quarantine unpaired records."""
    rows, quarantine = deliveries.assign_sides(
        _load_delivery(spark, input_dir, "fighters", FIGHTER_CSV_COLUMNS)
    )
    valid_df = rows.select("file_id", "record_no", *FIGHTER_COLUMNS)
    return publish_snapshots(
        output_dir,
        delivered_fighters=valid_df,
        delivered_fighters_quarantine=quarantine,
    )


def load_odds_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping odds files into a deduplicated history and publish it as CSV."""
    output_dir = resolve_output_dir(spark, output_dir)
    rows, quarantine = _load_delivery(spark, input_dir, "odds", ODDS_COLUMNS)
    merged_df = publish_snapshots(
        output_dir,
        delivered_odds=deliveries.deduplicate_listings(rows),
        delivered_odds_quarantine=quarantine,
    )
    ExportFolder(spark, output_dir, "delivered_odds_csv").replace(
        merged_df.select(*ODDS_COLUMNS), write_csv
    )
    return merged_df


def import_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "fights_raw",
    renames: tuple[str, ...] = (),
) -> DataFrame:
    """Create ``fights_raw``, ``fighter_fights`` or ``odds_raw`` from a CSV file or a folder of CSV files.

    The input path points to the CSV data, and the output folder can be used as input for other jobs. Each entry
    in ``renames`` has the form ``header=column``; ``date``, ``method`` and ``time`` are mapped automatically. The
    import fails if a file is missing a required column. An existing table is never overwritten.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    columns, header_aliases, required_columns = _IMPORT_SPECS[table]
    user_aliases = {
        header.lower(): column
        for header, column in (rename.split("=", 1) for rename in renames)
    }
    load_result = read_csv_folder(
        spark, input_dir, columns, header_aliases | user_aliases, required_columns
    )
    if rejected_file := load_result.quarantine.filter(F.col("record_no") == 0).first():
        raise ValueError(
            f"{rejected_file.file_name} {rejected_file.reason}. Name its headings with renames."
        )
    rows, quarantine = (
        deliveries.assign_sides(load_result)
        if table == "fighter_fights"
        else load_result
    )
    if table == "fights_raw":
        rows = deliveries.to_initial_history(rows)
    rows.select(*TABLE_SCHEMAS[table]).write.parquet(table_path(output_dir, table))
    publish_snapshots(output_dir, **{f"{table}_quarantine": quarantine})
    return read_table(spark, output_dir, table)


def adopt_csv_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str = "",
) -> DataFrame:
    """Append bouts from history CSV files to the stored history and return the rebuilt fighter table.

    Reads ``csv_dir`` if given, otherwise the delivered files. Cards already in the history are skipped, so the
    import is idempotent. Files missing required columns are recorded in ``refused_files``, and invalid records
    in ``adoption_quarantine``.
    """
    archive = Archive(spark, resolve_output_dir(spark, output_dir))
    archive.start_from(
        read_table(spark, input_dir, "fights_raw", missing_ok=bool(csv_dir))
    )
    records = read_csv_folder(
        spark,
        csv_dir or _unpack_delivery(spark, input_dir, "fights"),
        *_IMPORT_SPECS["fights_raw"],
    )
    bouts, quarantine = deliveries.select_importable_bouts(
        records, archive.index.cards()
    )
    is_header = F.col("record_no") == 0
    publish_snapshots(
        archive.folder,
        refused_files=quarantine.filter(is_header).select("file_name", "reason"),
        adoption_quarantine=quarantine.filter(~is_header),
    )
    if not (bouts := materialize(bouts.drop("record"))).isEmpty():
        archive.add_bouts(bouts, "adopted", deliveries.delivery_order())
    return archive.refresh_fighters()


def export_fighters_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fighter table as CSV, newest bout first, and read the exported files back."""
    export = ExportFolder(
        spark, resolve_output_dir(spark, output_dir), "fighter_fights_csv"
    )
    folder = export.replace(
        read_table(spark, input_dir, "fighter_fights"), write_fighters_csv
    )
    return read_numbered_csv(spark, folder, FIGHTER_CSV_COLUMNS)


def export_history_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw history as CSV, newest row first, and read the exported files back."""
    sorted_df = (
        read_table(spark, input_dir, "fights_raw")
        .orderBy(F.desc("row_id"))
        .select(*BOUT_COLUMNS)
    )
    folder = ExportFolder(
        spark, resolve_output_dir(spark, output_dir), "fights_raw_csv"
    ).replace(sorted_df, write_csv)
    return read_numbered_csv(spark, folder, BOUT_COLUMNS)


def export_odds_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the odds history as CSV and read the exported files back."""
    export = ExportFolder(spark, resolve_output_dir(spark, output_dir), "odds_raw_csv")
    return read_csv(
        spark,
        export.replace(read_table(spark, input_dir, "odds_raw"), write_csv),
        ODDS_COLUMNS,
    )
