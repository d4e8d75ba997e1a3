"""A page store partitioned by URL hash, so looking up a week's pages reads only the matching partitions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.operators.latest import latest_per_key
from boutframe.schemas import FETCH_ORDER, PAGE_COLUMNS, to_ddl
from boutframe.scratch import materialize, releases_steps
from boutframe.sources import files
from boutframe.sources.keyed import KeyedTable
from boutframe.sources.store import AppendTable
from boutframe.sources.tables import table_path

PAGES_PER_BUCKET = 20_000

_FILE_COLUMNS = {"path": "string", "length": "bigint", "modificationTime": "timestamp"}


class KeyedPages:
    """The latest pages of one kind, keyed by URL and loaded incrementally from the raw fetch table.

    Each source file is ingested once. Files are marked as processed only after their pages are stored, so an
    interrupted run ingests them again, leaving the latest pages unchanged. Pages are retained even if their source
    file is deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        kind: str,
        bucket_rows: int = PAGES_PER_BUCKET,
    ):
        self.spark = spark
        self.name = f"{kind}_pages"
        self.pages = KeyedTable(
            spark, output_dir, f"{self.name}_by_url", PAGE_COLUMNS, ["url"], bucket_rows
        )
        self.taken_files = AppendTable(
            spark, output_dir, f"{self.name}_taken_files", _FILE_COLUMNS
        )

    def lookup(self, input_dir: str) -> Callable[[DataFrame], DataFrame] | None:
        """Ingest pending input files and return a URL lookup function, or None if the store is not initialized."""
        if not self.pages.exists():
            return None
        self.catch_up(input_dir)
        return self.pages.candidates

    @releases_steps
    def catch_up(self, input_dir: str) -> None:
        """Ingest new and modified files. Unchanged files are listed but not opened."""
        source_path = files.literal_glob(table_path(input_dir, self.name))
        source_files = (
            self.spark.read.format("binaryFile")
            .load(source_path)
            .select(*_FILE_COLUMNS)
        )
        if self.taken_files.exists():
            pending_files = materialize(source_files.subtract(self.taken_files.read()))
            paths = [
                files.literal_glob(path)
                for (path,) in pending_files.select("path").collect()
            ]
        else:
            pending_files, paths = materialize(source_files), [source_path]
        if paths:
            fetched_pages = (
                self.spark.read.schema(to_ddl(PAGE_COLUMNS))
                .parquet(*paths)
                .filter(F.isnotnull("html"))
            )
            self.pages.append(
                materialize(
                    latest_per_key(fetched_pages, ["url"], FETCH_ORDER).select(
                        *PAGE_COLUMNS
                    )
                )
            )
            self.taken_files.append(pending_files)
