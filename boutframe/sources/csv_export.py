"""Export tables as CSV for tools outside Spark, and read those exports back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.operators.ordered import OrderedGroups
from boutframe.schemas import FIGHTER_CSV_COLUMNS, Columns, to_ddl
from boutframe.sources.csv_reader import NULL_TEXT
from boutframe.sources.files import literal_glob
from boutframe.sources.store import MARK_SUCCESS

CSV_OPTIONS = {
    "header": True,
    "nullValue": NULL_TEXT,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file must stay small enough for a single task to read.
MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write CSV files with headers to a new folder. Sort order is preserved across files in file name order."""
    rows.write.options(
        maxRecordsPerFile=MAX_RECORDS_PER_FILE, **CSV_OPTIONS, **MARK_SUCCESS
    ).csv(folder)


def write_fighters_csv(fighter_fights: DataFrame, folder: str) -> None:
    """Write the fighter table with the latest bout first. Within each bout, side 1 comes first."""
    write_csv(
        fighter_fights.orderBy(F.desc("fight_pk"), "side").select(*FIGHTER_CSV_COLUMNS),
        folder,
    )


def read_csv(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Read a CSV export, failing if its header or any value does not match the schema."""
    reader = spark.read.schema(to_ddl(columns)).options(**CSV_OPTIONS)
    return reader.csv(
        literal_glob(folder),
        multiLine=True,
        emptyValue=NULL_TEXT,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_numbered_csv(spark: SparkSession, folder: str, columns: Columns) -> DataFrame:
    """Like :func:`read_csv`, but add a 1-based ``record_no`` that runs across all files in file name order."""
    records = read_csv(spark, folder, columns).withColumns(
        {
            "file_name": F.col("_metadata.file_name"),
            "place": F.monotonically_increasing_id(),
        }
    )
    by_file = OrderedGroups(
        "file_name", ["place"], whole=records
    )  # Exported files are too small to need splitting
    return by_file.rows_with_table_sums(record_no=F.lit(1)).select(
        "record_no", *columns
    )
