"""Run a streaming query over all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from boutframe.sources import files


def for_each_batch(
    stream: DataFrame,
    output_dir: str,
    name: str,
    sink: Callable[[DataFrame, str], None],
) -> None:
    """Call ``sink(batch_df, batch_label)`` for each available micro-batch. Aggregations emit only updated rows.

    Offsets and state are checkpointed in the output directory for the next run. After a restart, the last batch may
    be replayed with the same label. If the stream has never received any input, ``sink`` is called with one empty
    batch so that its tables are created.
    """
    spark = stream.sparkSession
    checkpoint = f"{output_dir}/checkpoints/{name}"
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: sink(df, f"batch{batch_id}")
    )
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not files.find(spark, checkpoint, "commits/[0-9]*"):
        sink(spark.createDataFrame([], stream.schema), "empty")
