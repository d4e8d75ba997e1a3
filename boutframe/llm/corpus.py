"""Shared helpers for corpus operators: input normalisation, partitioning, materialisation and joins."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from boutframe.scratch import materialize
from boutframe.session import MAX_BROADCAST_BYTES, get_size_limit
from boutframe.sources.files import file_size, literal_glob
from boutframe.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TABLE_BYTES = 256 << 20
_SPLITS_PER_COALESCED_TASK = 8


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_glob(table_path(input_dir, name)))


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null id.

    Rows with a null id are dropped, since no result could refer to them. Among duplicates, the row with the greatest
    ``content_col`` is kept, with ties broken by the other columns. The table is not shuffled if its ids are unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
    return df.groupBy(key).agg(max_row.alias("greatest")).select("greatest.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)``, deduplicated by :func:`deduplicate_by_id`. Null text becomes an empty string.

    All other columns are dropped first to avoid name collisions with an operator's own columns.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return deduplicate_by_id(texts)


def select_page_html(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, html)``, deduplicated by :func:`deduplicate_by_id`. Null HTML becomes an empty string."""
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    page_html = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    return deduplicate_by_id(page_html, "page_id", "html")


def source_key() -> Column:
    """Return a null-safe join key: ``source`` wrapped in a struct named ``origin``."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def repartition_if_small(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition across all cores before expensive per-row work, but only if the table is small and has few files."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    is_small = (
        0 < len(files) < parallelism
        and sum(file_size(df.sparkSession, file) for file in files) < _SMALL_TABLE_BYTES
    )
    return df.repartition(parallelism, key) if is_small else df


def coalesce_splits(df: DataFrame) -> DataFrame:
    """Coalesce several input splits into each task, for work that speeds up as its vocabulary cache warms."""
    df = repartition_if_small(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        max(parallelism, df.rdd.getNumPartitions() // _SPLITS_PER_COALESCED_TASK)
    )


def store(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and read it back, releasing its shuffle files immediately.

    Arrow batches are kept small because both the JVM and Python retain the memory used by their largest batch.
    """
    spark = df.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"), setting(
        spark, _ARROW_BATCH_BYTES_CONF, "4m"
    ):
        return materialize(df)


def trigger_executor_gc(spark: SparkSession) -> None:
    """Trigger a full garbage collection on the executors so that they return unused heap to the OS.

    Joins and sorts grow the JVM heap, which then sits idle while Python workers need the memory. One task is launched
    per core. An executor that is busy with another job may not receive one, which does not affect results.
    """
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(0, parallelism, 1, parallelism).selectExpr(
        "java_method('java.lang.System', 'gc')"
    ).collect()


def join_with_auto_broadcast(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | list[str] = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialised lookup table to ``df``, broadcasting it when small to avoid shuffling ``df``.

    ``lookup_df`` is broadcast only if its in-memory size, estimated from the data, is within the session's limit.
    Otherwise a sort-merge join is forced, however small its compressed files look to the planner.
    """
    row_bytes = _estimate_size_bytes(F.struct("*"), lookup_df.schema)
    total_bytes = lookup_df.select(F.zeroifnull(F.sum(F.lit(row_bytes)))).first()[0]
    can_broadcast = total_bytes <= get_size_limit(df.sparkSession, MAX_BROADCAST_BYTES)
    return df.join(lookup_df.hint("broadcast" if can_broadcast else "merge"), key, how)


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column | int:
    """Estimate a value's size within a row: an 8-byte slot plus any variable-length content and header."""
    if isinstance(data_type, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(data_type, StructType):
        return 16 + sum(
            _estimate_size_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        header_bytes = F.lit(24).cast("long")
        array_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return F.coalesce(array_bytes, header_bytes)
    return 8


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value for actions run inside the ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
