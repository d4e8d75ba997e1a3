"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the other tables. All but the
last return the ``documents`` schema. Every stage drops extra columns, filters out null ids, deduplicates by id, and
returns empty output for empty input. Null text is treated as empty; nulls in other columns are passed through. Texts
are evaluated in full and never truncated.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.llm import decontamination, line_dedup, packing, simhash, toxicity
from boutframe.llm.corpus import (
    join_with_auto_broadcast,
    deduplicate_by_id,
    read_corpus_table,
    trigger_executor_gc,
    store,
)
from boutframe.llm.tokens import default_tokenizer_path
from boutframe.scratch import release, releases_steps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _pipeline_stage(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a stage to trigger executor GC first, and afterwards release scratch tables its result does not read."""

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        trigger_executor_gc(spark)
        return work(spark, docs, sf_dir)

    return releases_steps(stage)


@_pipeline_stage
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``."""
    model = toxicity.train_on_documents(
        *(read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels"))
    )
    trigger_executor_gc(spark)
    return _exclude_documents(
        docs, store(toxicity.score_documents(docs, model)).filter("predicted = 1")
    )


@_pipeline_stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. The next stage deduplicates any documents left empty."""
    cleaned_docs = line_dedup.remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


@_pipeline_stage
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    clusters = simhash.find_near_duplicates(docs, shingle_words=4, max_distance=4)
    return _exclude_documents(docs, clusters.filter("doc_id != component_id"))


@_pipeline_stage
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``."""
    return _exclude_documents(
        docs,
        decontamination.leaked_items(
            docs, read_corpus_table(spark, sf_dir, "benchmark")
        ),
    )


@_pipeline_stage
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk, with its token ids, into a 2,048-token sequence."""
    return packing.pack_documents(docs, default_tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = _materialize_stage(stage, spark, docs, sf_dir)
        release(previous_docs)
    return docs


@releases_steps
def _materialize_stage(
    stage: Callable[..., DataFrame], spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return store(stage(spark, docs, sf_dir))


def _exclude_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    unique_docs = deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))
    return join_with_auto_broadcast(
        unique_docs, store(dropped.select("doc_id")), how="left_anti"
    )
