"""Output tables with atomic commits, so an interrupted job never exposes a partial write.

A table is a folder of numbered writes, such as ``fighter_fights/000002-<label>/``. A write is committed once Spark
creates its ``_SUCCESS`` marker, and is never modified or deleted afterwards. No atomic rename is needed, and a job
can read a table while writing its next version. Concurrent writers are not supported.

The label identifies a write's inputs, which lets a restarted job detect work it has already completed.
"""

import hashlib
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from math import ceil, inf

from pyspark.ml.util import MLWritable
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boutframe.operators.latest import latest_per_key
from boutframe.parallel import run_in_parallel
from boutframe.schemas import Columns, to_ddl
from boutframe.scratch import resolve_output_dir
from boutframe.sources import files

MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

FILE_BYTES = 128 << 20
"""Target file size for compaction."""
WRITES_PER_TIER = 8
"""Number of similarly sized writes that may accumulate before they are compacted."""

_COMPACTED = ".compacted"
_APPEND_MANIFEST = "_appends"

Writer = Callable[[DataFrame, str], None]
MergeRule = Callable[[DataFrame], DataFrame]


def _write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> None:
    rows.write.options(**MARK_SUCCESS).parquet(
        folder, partitionBy=list(partition_by) or None
    )


def fingerprint(parts: Iterable[str]) -> str:
    """Return a short hash of the given strings, for use as a label."""
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def files_version(rows: DataFrame) -> str:
    """Fingerprint a freshly read table's source files. The result changes if any is added, deleted or rewritten."""
    file_metadata = rows.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return str(
        file_metadata.distinct()
        .agg(F.bit_xor(F.xxhash64(*file_metadata.columns)))
        .first()[0]
    )


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        columns: Columns | None = None,
    ):
        self.spark = spark
        self.path = f"{output_dir.rstrip('/')}/{name}"
        self._schema = columns and to_ddl(columns)

    def folders(self) -> list[str]:
        """List the folders of committed writes, oldest first."""
        names = [
            marker.split("/")[-2]
            for marker in files.find(self.spark, self.path, "[0-9]*/_SUCCESS")
        ]
        return [
            f"{self.path}/{name}" for name in sorted(names, key=_parse_write_number)
        ]

    def newest_folder(self) -> str:
        if not (folders := self.folders()):
            raise FileNotFoundError(f"No finished write in {self.path}")
        return folders[-1]

    def exists(self) -> bool:
        return bool(self.folders())

    def version(self) -> str:
        """Return a fingerprint that changes whenever new data is committed."""
        return fingerprint(self._write_names())

    def labels(self) -> list[str]:
        """List the labels of committed writes, oldest first."""
        return [
            name.partition("-")[2].removesuffix(_COMPACTED)
            for name in self._write_names()
        ]

    def last_label(self) -> str | None:
        """Return the label of the latest committed write, if any."""
        return next(reversed(self.labels()), None)

    def _write_names(self) -> list[str]:
        return [folder.rpartition("/")[2] for folder in self.folders()]

    def _next_folder(self, label: str = "") -> str:
        existing_names = [
            folder.split("/")[-1]
            for folder in files.find(self.spark, self.path, "[0-9]*")
        ]
        write_number = max(map(_parse_write_number, existing_names), default=0) + 1
        return f"{self.path}/{write_number:06d}-{label}".removesuffix("-")

    def _add(self, rows: DataFrame, label: str, writer: Writer = _write_parquet) -> str:
        folder = self._next_folder(label)
        writer(rows, folder)
        self._schema = rows.schema
        return folder

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            raise FileNotFoundError(f"No finished write in {self.path}")
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        return reader.parquet(*map(files.literal_glob, folders))


def _parse_write_number(folder_name: str) -> int:
    return int(folder_name.partition("-")[0])


def _write_number_column() -> Column:
    return F.regexp_extract(
        "_metadata.file_path", r"/([0-9]+)[^/]*/(?:[^/]+=[^/]+/)*[^/]+$", 1
    ).cast("bigint")


class SnapshotTable(_Table):
    """A table where each write is a full snapshot. Readers see the latest committed one."""

    def replace(
        self, rows: DataFrame, label: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a new snapshot and return a DataFrame backed by the written files."""
        return self._read(
            [self._add(rows, label, partial(_write_parquet, partition_by=partition_by))]
        )

    def read(self) -> DataFrame:
        return self._read([self.newest_folder()])


class ExportFolder(_Table):
    """A snapshot in a format other than Parquet. The writer must create a ``_SUCCESS`` marker."""

    def replace(self, rows: DataFrame, writer: Writer, label: str = "") -> str:
        """Export the rows and return the output folder."""
        return self._add(rows, label, writer)


class ModelFolder(_Table):
    """Versioned storage for a fitted model. Each save supersedes the previous one."""

    def replace(self, model: MLWritable) -> None:
        folder = self._next_folder()
        model.save(folder)
        files.touch(self.spark, f"{folder}/_SUCCESS")


class TextLog(_Table):
    """A plain-text log for people and tools outside Spark. Each write stores one ``line.txt`` file."""

    def append(self, line: str, label: str = "") -> None:
        folder = self._next_folder(label)
        files.write_text(self.spark, f"{folder}/line.txt", f"{line}\n")
        files.touch(self.spark, f"{folder}/_SUCCESS")

    def lines(self) -> list[str]:
        return [
            files.read_text(self.spark, f"{folder}/line.txt").rstrip("\n")
            for folder in self.folders()
        ]


class AppendTable(_Table):
    """An append-only table with atomic appends.

    Small writes undergo size-tiered compaction: the latest few are merged once the oldest of them is no larger than
    the rest combined. Both the number of folders to read and the write amplification therefore grow logarithmically
    with table size. Compaction records its source appends in a manifest and tags each row with its write number, so
    the table's rows, labels and version are unchanged.
    """

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append the rows and return a DataFrame backed by the written files."""
        if len(folders := self.folders()) >= WRITES_PER_TIER:
            sizes = [files.folder_size(self.spark, folder) for folder in folders]
            starts = range(len(folders) - WRITES_PER_TIER + 1)
            if tiers := [
                folders[start:]
                for start in starts
                if sizes[start] <= sum(sizes[start + 1 :])
            ]:
                self._merge(tiers[0])
        return self._read([self._add(rows, label, self._write)])

    def read(self, skip: int = 0) -> DataFrame:
        """Read the table, excluding rows from the first ``skip`` appends."""
        manifests = self._contents()
        skipped = [name for appends in manifests.values() for name in appends][:skip]
        offset = _parse_write_number(skipped[-1]) if skipped else 0
        if not (
            folders := [
                folder
                for folder, names in manifests.items()
                if _parse_write_number(names[-1]) > offset
            ]
        ):
            return self._read(list(manifests)).limit(0)
        return (
            self._numbered(folders).filter(F.col("_write") > offset).drop("_write")
            if skip
            else self._read(folders)
        )

    def compact(self, check_by: Sequence[str] = ()) -> None:
        """Compact the whole table into as few files as its size requires, unless it is already compacted.

        The output is read back and committed only if its row counts and checksums match the input for each append
        and each value of the ``check_by`` columns.
        """
        if (
            len(folders := self.folders()) > 1
            or folders
            and not folders[0].endswith(_COMPACTED)
        ):
            self._merge(folders, check_by)

    def folders(self) -> list[str]:
        """List the active data folders, oldest data first."""
        return list(self._contents())

    def superseded(self) -> list[str]:
        """List the folders replaced by compaction. They can be deleted once no running job reads them."""
        return sorted(set(super().folders()) - set(self.folders()))

    def _contents(self) -> dict[str, list[str]]:
        """Map each active folder to its append names. A compaction supersedes all writes since its first append."""
        manifests, superseded_from = {}, inf
        for folder in reversed(super().folders()):
            if _parse_write_number(name := folder.rpartition("/")[2]) < superseded_from:
                is_compacted = name.endswith(_COMPACTED)
                manifest_text = (
                    files.read_text(self.spark, f"{folder}/{_APPEND_MANIFEST}")
                    if is_compacted
                    else name
                )
                manifests[folder] = manifest_text.split("\n")
                superseded_from = _parse_write_number(manifests[folder][0])
        return dict(reversed(manifests.items()))

    def _write_names(self) -> list[str]:
        return [name for appends in self._contents().values() for name in appends]

    def _merge(self, folders: Sequence[str], check_by: Sequence[str] = ()) -> None:
        manifests = self._contents()
        rows = self._numbered(folders)
        appends = [name for folder in folders for name in manifests[folder]]
        target_folder = self._next_folder(f"{len(appends)}{_COMPACTED}")
        total_bytes = sum(files.folder_size(self.spark, folder) for folder in folders)
        no_success_marker = dict.fromkeys(MARK_SUCCESS, "false")
        self._writer(rows.coalesce(ceil(total_bytes / FILE_BYTES) or 1)).options(
            **no_success_marker
        ).parquet(target_folder)
        if mismatch := _find_changed_keys(
            rows, self._numbered([target_folder]), ["_write", *check_by]
        ).first():
            raise OSError(
                f"{target_folder} does not hold the rows that it should replace: {mismatch}"
            )
        files.write_text(
            self.spark, f"{target_folder}/{_APPEND_MANIFEST}", "\n".join(appends)
        )
        files.touch(self.spark, f"{target_folder}/_SUCCESS")

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._writer(rows).options(**MARK_SUCCESS).parquet(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders, self._columns(folders))

    def _numbered(self, folders: Sequence[str]) -> DataFrame:
        """Read rows with their original write number as ``_write``, a column stored only in compacted files."""
        rows = self._scan(
            folders, StructType([*self._columns(folders)]).add("_write", "long")
        )
        return rows.withColumn("_write", F.coalesce("_write", _write_number_column()))

    def _columns(self, folders: Sequence[str]) -> StructType:
        if not folders or self._schema is None:
            return super()._read(folders[-1:]).drop("_write").schema
        return (
            StructType.fromDDL(self._schema)
            if isinstance(self._schema, str)
            else self._schema
        )

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(files.literal_glob, folders), recursiveFileLookup=True
        )


def _find_changed_keys(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose row count or checksum (sum of row hashes) differs between two DataFrames."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20, 0)")
    signed_dfs = [
        rows.select(*keys, F.lit(sign).alias("rows"), (sign * row_hash).alias("hashes"))
        for sign, rows in ((-1, old), (1, new))
    ]
    deltas = (
        DataFrame.union(*signed_dfs)
        .groupBy(*keys)
        .sum("rows", "hashes")
        .toDF(*keys, "rows", "hashes")
    )
    return deltas.filter("rows != 0 OR hashes != 0")


class MergeTable(_Table):
    """A merge-on-read table, where ``merge`` reduces any number of rows to one per key.

    An upsert writes only the incoming rows, so its cost is independent of table size. Writes are merged at read
    time and compacted once ``max_writes`` have accumulated.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        name: str,
        merge: MergeRule,
        max_writes: int = 16,
    ):
        super().__init__(spark, output_dir, name)
        self.merge = merge
        self.max_writes = max_writes

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Upsert the rows, which must have unique keys."""
        if len(self._live_folders()) >= self.max_writes:
            self._add(self.read(), self.last_label() + _COMPACTED)
        self._add(rows, label)

    def read(self) -> DataFrame:
        folders = self._live_folders()
        rows = self._read(folders)
        return rows if len(folders) == 1 else self.merge(rows).select(rows.columns)

    def _live_folders(self) -> list[str]:
        folders = self.folders()
        start = max(
            (i for i, folder in enumerate(folders) if folder.endswith(_COMPACTED)),
            default=0,
        )
        return folders[start:]


def last_write_wins(*keys: str) -> MergeRule:
    """Return the standard :class:`MergeTable` rule, which keeps the most recently written row for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows.withColumn("_write", _write_number_column()), keys, ["_write"]
        )

    return merge


def publish_snapshots(output_dir: str | None, **tables: DataFrame) -> DataFrame:
    """Write each DataFrame to the :class:`SnapshotTable` of that name, in parallel, and read back the first."""
    spark = next(iter(tables.values())).sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    writes = [
        partial(SnapshotTable(spark, output_dir, name).replace, rows)
        for name, rows in tables.items()
    ]
    return run_in_parallel(spark, *writes)[0]
