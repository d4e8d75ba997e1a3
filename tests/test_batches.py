"""Test that Python workers keep a bounded number of pages in memory, regardless of task input size."""

import gc
import weakref

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from boutframe.operators import html
from boutframe.operators.batches import (
    ARROW_BATCH_BYTES,
    set_default_arrow_batch_size,
    iter_slices,
)
from boutframe.operators.mapping import safe_apply
from boutframe.operators.markup import PageReader
from tests.helpers import spark_settings


def test_iter_slices_preserves_rows_and_order():
    texts = ["a" * 2_000_000, None, *["b" * 10_000] * 200]
    chunks = list(iter_slices(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes < 1_000_000 for chunk in chunks)


def test_default_arrow_batch_size_does_not_override_session_config(spark):
    session = spark.newSession()
    set_default_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "4m"
    session.conf.set(ARROW_BATCH_BYTES, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES) == "32m"


def test_large_batch_results_are_not_all_held_in_memory(spark):
    class InstanceCounter(list):
        """Result object that records the number of live instances when it is created."""

        alive = 0

        def __init__(self, *_):
            type(self).alive += 1
            self.append(self.alive)

        def __del__(self):
            type(self).alive -= 1

    pages_df = spark.range(0, 1000, 1, 1).selectExpr("rpad(id, 10000, 'x') AS html")
    result_type = ArrayType(IntegerType())
    with spark_settings(spark, {ARROW_BATCH_BYTES: "64m"}):
        extracted_df = html.extract(
            pages_df, result=html.Part(result_type, InstanceCounter)
        )
        mapped_df = pages_df.select(
            safe_apply(InstanceCounter, ["html"], result_type)["result"].alias("result")
        )
        for df in (extracted_df, mapped_df):
            result_count, peak_instances = df.agg(
                F.count("result"), F.max(F.col("result")[0])
            ).first()
            assert result_count == 1000 and peak_instances < 200


def test_large_page_layout_is_freed_without_cyclic_gc():
    gc.disable()
    try:
        page = PageReader().read("<p>text</p>" * 2000)
        assert len(page.layout.select("p", page.layout.root)) == 2000
        layout_ref = weakref.ref(page.layout)
        del page
        assert layout_ref() is None
    finally:
        gc.enable()
