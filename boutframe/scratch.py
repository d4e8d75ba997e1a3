"""Intermediate tables materialized in a shared scratch directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from boutframe.sources import files

_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("steps")

_Parameters = ParamSpec("_Parameters")
_Result = TypeVar("_Result")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boutframe-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new path in the scratch directory."""
    return output_dir or new_scratch_path(spark, "output")


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), compact: bool = False
) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, a written table has accurate size statistics and supports pruning. Spark therefore
    broadcasts it only when it really is small, and size estimates do not compound across loop iterations. It also
    has no output partitioning, which would keep adaptive execution from splitting skewed join keys.

    ``compact`` uses slower but stronger zstd compression, which is worthwhile for names and arrays of doubles.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    rows.write.parquet(
        folder,
        partitionBy=list(partition_by) or None,
        compression="zstd" if compact else None,
    )
    return _register_intermediate(
        spark.read.schema(rows.schema).parquet(folder), folder
    )


def materialize_in_buckets(rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket the table by ``key`` so repeated joins on that key avoid a shuffle.

    The input should already be partitioned by ``key`` into ``buckets`` partitions. Otherwise each task writes one
    file per bucket.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    name = f"boutframe_step_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
        name, "parquet", path=folder, compression="zstd"
    )
    try:
        return _register_intermediate(spark.table(name), folder)
    finally:
        # Bucketing requires a catalog entry. Dropping it is safe: the plan keeps the bucket spec and the files remain.
        spark.sql(f"DROP TABLE {name}")


def _register_intermediate(df: DataFrame, folder: str) -> DataFrame:
    _CHECKPOINT_DIRS[df] = folder
    _INTERMEDIATE_TABLES.get([]).append(df)
    return df


def release(*dfs: DataFrame) -> None:
    """Delete the files :func:`materialize` wrote for these DataFrames, ignoring any it did not create.

    Call this only once no query plan reads them.
    """
    for df in dfs:
        if folder := _CHECKPOINT_DIRS.pop(df, None):
            files.delete_folder(df.sparkSession, folder)


def releases_steps(
    function: Callable[_Parameters, _Result],
) -> Callable[_Parameters, _Result]:
    """Decorate a function to :func:`release` the tables it materializes, except those its result depends on.

    Returned DataFrames may be nested in tuples. They must not reference an intermediate table only in a subquery.
    """

    @wraps(function)
    def wrapper(*args: _Parameters.args, **kwargs: _Parameters.kwargs) -> _Result:
        token = _INTERMEDIATE_TABLES.set(intermediate_tables := [])
        try:
            result = function(*args, **kwargs)
        finally:
            _INTERMEDIATE_TABLES.reset(token)
        used_dirs = {
            name
            for df in _iter_dataframes(result)
            for file in df.inputFiles()
            for name in file.split("/")[:-1]
        }
        for table in intermediate_tables:
            if (
                table in _CHECKPOINT_DIRS
                and _CHECKPOINT_DIRS[table].rpartition("/")[2] in used_dirs
            ):
                _INTERMEDIATE_TABLES.get([]).append(table)
            else:
                release(table)
        return result

    return wrapper


def _iter_dataframes(result: object) -> Iterator[DataFrame]:
    if isinstance(result, DataFrame):
        yield result
    elif isinstance(result, tuple):
        for item in result:
            yield from _iter_dataframes(item)
