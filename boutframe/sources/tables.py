"""Readers for the input tables. Each table is a Parquet file or directory at ``<input_dir>/<table>.parquet``.

The input directory may also contain a version of a table stored by a job, so one job's output directory can be the
next job's input, and a single directory can serve as both. :func:`resolve_stored_table` selects the version to read.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boutframe.schemas import ODDS_COLUMNS, PAGE_KINDS, TABLE_SCHEMAS, to_ddl
from boutframe.session import TABLE_VERSION
from boutframe.sources import files
from boutframe.sources.keyed import KeyedTable
from boutframe.sources.store import AppendTable, SnapshotTable

_STORED_TABLE_FACTORIES = {
    "fights_raw": AppendTable,
    "fighter_fights": SnapshotTable,
    "odds_raw": partial(KeyedTable, keys=list(ODDS_COLUMNS)),
}


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def get_stored_table(
    spark: SparkSession, base_dir: str, name: str
) -> AppendTable | SnapshotTable:
    """Return the job-maintained version of an input table in ``base_dir``."""
    return _STORED_TABLE_FACTORIES[name](spark, base_dir, name, TABLE_SCHEMAS[name])


def resolve_stored_table(
    spark: SparkSession, input_dir: str, name: str
) -> AppendTable | SnapshotTable | None:
    """Return the stored table to read, or None if the delivered Parquet table should be read instead.

    A stored history extends the delivered one, so it is the default unless the session config overrides it. A rebuilt
    fighter table may contain different bouts than the delivered one, so the config must be set when both exist.
    """
    if (
        name not in _STORED_TABLE_FACTORIES
        or not (stored_table := get_stored_table(spark, input_dir, name)).exists()
    ):
        return None
    if not files.exists(spark, table_path(input_dir, name)):
        return stored_table
    table_version = spark.conf.get(
        TABLE_VERSION, None if name == "fighter_fights" else "stored"
    )
    if table_version not in ("stored", "delivered"):
        raise ValueError(
            f"{input_dir} has a delivered {name}.parquet and a stored {name}, whose rows may differ. "
            f"Choose 'delivered' or 'stored' with --table-version or the setting {TABLE_VERSION}."
        )
    return stored_table if table_version == "stored" else None


def read_table(
    spark: SparkSession, input_dir: str, name: str, missing_ok: bool = False
) -> DataFrame:
    """Read a table with its fixed schema. With ``missing_ok``, return an empty DataFrame if it does not exist."""
    if stored_table := resolve_stored_table(spark, input_dir, name):
        return stored_table.read()
    if missing_ok and not files.exists(spark, table_path(input_dir, name)):
        return spark.createDataFrame([], to_ddl(TABLE_SCHEMAS[name]))
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        files.literal_glob(table_path(input_dir, name))
    )


def read_tables(
    spark: SparkSession, input_dir: str, *names: str, missing_ok: bool = False
) -> list[DataFrame]:
    return [read_table(spark, input_dir, name, missing_ok) for name in names]


def read_page_stores(
    spark: SparkSession, input_dir: str, missing_ok: bool = False
) -> dict[str, DataFrame]:
    """Return the stored page fetches, keyed by page kind."""
    return {
        kind: read_table(spark, input_dir, f"{kind}_pages", missing_ok)
        for kind in PAGE_KINDS
    }


def read_stream(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files in its directory.

    For a stored table, each new snapshot and each compaction of its appends is emitted in full.
    """
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if stored_table := resolve_stored_table(spark, input_dir, name):
        data_dirs = (
            stored_table.folders()
            if isinstance(stored_table, AppendTable)
            else [stored_table.newest_folder()]
        )
        dir_names = ",".join(data_dir.rpartition("/")[2] for data_dir in data_dirs)
        return reader.parquet(
            f"{files.literal_glob(stored_table.path)}/{{{dir_names}}}",
            recursiveFileLookup=True,
        )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(files.literal_glob(input_dir), f"{{{name}}}"))


def read_repartitioned_pages(
    spark: SparkSession, input_dir: str, name: str
) -> DataFrame:
    """Read a page table that will be parsed in full, repartitioning if needed to use every core."""
    return _repartition_if_small(read_table(spark, input_dir, name), input_dir, name)


def stream_repartitioned_pages(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Streaming equivalent of :func:`read_repartitioned_pages`."""
    return _repartition_if_small(
        read_stream(spark, input_dir, name, files_per_batch), input_dir, name
    )


def _repartition_if_small(pages: DataFrame, input_dir: str, name: str) -> DataFrame:
    """Repartition the pages only if the table has fewer partitions than there are cores.

    HTML compresses so well that a single small file can take minutes to parse.
    """
    spark = pages.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if read_table(spark, input_dir, name).rdd.getNumPartitions() >= parallelism:
        return pages
    id_column = pages.columns[0]
    return pages.repartition(parallelism, id_column)
