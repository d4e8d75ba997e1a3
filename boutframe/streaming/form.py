"""Streaming job that maintains each fighter's current form."""

from pyspark.sql import DataFrame, SparkSession

from boutframe.plans import form
from boutframe.scratch import resolve_output_dir
from boutframe.sources.store import MergeTable
from boutframe.sources.tables import read_stream, resolve_stored_table
from boutframe.streaming.runner import for_each_batch


def stream_current_form(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each fighter's current form as bouts arrive, including late-arriving ones.

    The state per fighter is a count and three bouts. It is merged into a stored table, because a stateful operator
    would send all rows for a skewed name to one task. A rebuilt fighter table repeats all earlier bouts, so each
    version is processed from scratch.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    rebuilt_table = resolve_stored_table(spark, input_dir, "fighter_fights")
    suffix = f"_{rebuilt_table.version()}" if rebuilt_table else ""
    state_table = MergeTable(
        spark, output_dir, f"recent_bouts{suffix}", form.merge_recent_bouts
    )

    def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
        if (
            state_table.last_label() != batch_label
        ):  # Skip a replayed batch to avoid double counting
            state_table.upsert(
                form.merge_recent_bouts(form.to_recent_bouts(batch_df)), batch_label
            )

    fights_stream = read_stream(spark, input_dir, "fighter_fights", files_per_batch)
    for_each_batch(fights_stream, output_dir, f"current_form{suffix}", upsert_batch)
    return form.compute_current_form(state_table.read())
