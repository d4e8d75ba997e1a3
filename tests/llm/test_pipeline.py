"""End-to-end pipeline tests on a corpus with a targeted case for each stage. The toxic examples are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from boutframe.llm.packing import assemble_sequences
from boutframe.llm.tokens import Encoder, default_tokenizer_path, read_tokenizer
from tests.helpers import to_records, values
from tests.llm.made_up_text import generate_text

CLEAN = {
    doc_id: f"{generate_text(20, doc_id)}.\n{generate_text(15, doc_id + 500)}."
    for doc_id in range(100)
}
TOXIC = {
    doc_id: f"{generate_text(6, doc_id)} nitwit {generate_text(5, doc_id + 500)}."
    for doc_id in range(100, 115)
}
BENCHMARK_ITEM = generate_text(30, 900)
SPECIAL = {
    200: f"{generate_text(12, 901)}\n{generate_text(20, 3)}.",
    201: CLEAN[5].replace("\n", " "),
    202: f"{generate_text(40, 902)} {BENCHMARK_ITEM}",
    203: None,
    204: "",
    205: generate_text(30_000, 903),
}


@pytest.fixture
def folder(tmp_path):
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id else None,
            "source": "web",
            "n_chars": 1,
            "count": 7,
        }
        for doc_id, text in [
            *(CLEAN | TOXIC | SPECIAL).items(),
            (7, CLEAN[7]),
            (None, "no id"),
        ]
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in TOXIC)} for doc_id in CLEAN | TOXIC
    ]
    for name, rows in {
        "documents": docs,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, folder, monkeypatch
):
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda session, docs, sf_dir: stage_inputs.append(
            to_records(docs)
        ) or stage(session, docs, sf_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, folder)
    stage_outputs = [*stage_inputs[1:], packed_df]
    retained_ids = [
        {row["doc_id"] for row in to_records(output)} for output in stage_outputs
    ]
    dropped_ids = [
        before - after
        for before, after in zip(
            [{*CLEAN, *TOXIC, *SPECIAL}, *retained_ids], retained_ids, strict=False
        )
    ]
    assert dropped_ids == [set(TOXIC), set(), {201, 204}, {202}, set()]
    assert all(
        list(output[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for output in stage_outputs[:-1]
    )

    expected = CLEAN | {200: generate_text(12, 901), 203: "", 205: SPECIAL[205]}
    actual = values(stage_outputs[-2], "doc_id", "text", "n_chars", "lang")
    assert actual == [
        (doc_id, text, len(text), "en" if doc_id else None)
        for doc_id, text in expected.items()
    ]


def test_output_assembles_into_sequences_of_cleaned_text(spark, folder):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/step-*"))
    sequences = to_records(assemble_sequences(corpus_pipeline.run(spark, folder)))
    assert len(set(checkpoint_dir.glob("*/step-*")) - existing_checkpoints) == 1
    tokens_by_doc = {
        doc_id: row["ids"][start:end]
        for row in sequences
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], None], strict=True
        )
    }
    encoder = Encoder(read_tokenizer(default_tokenizer_path()))
    for doc_id, text in (CLEAN | {200: generate_text(12, 901)}).items():
        assert tokens_by_doc[doc_id] == [*encoder.encode(text), 0]


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_handles_nulls_duplicates_and_empty_input(spark, folder, name, stage):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    edge_cases_df = docs_df.filter("doc_id IS NULL OR doc_id IN (0, 7, 203)")
    assert values(stage(spark, edge_cases_df, folder), "doc_id") == [
        (0,),
        (7,),
        (203,),
    ], name
    assert stage(spark, docs_df.limit(0), folder).collect() == [], name


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stage_triggers_jvm_gc_before_first_write(
    spark, folder, monkeypatch, name, stage
):
    def interrupt_write(*args, **kwargs):
        raise InterruptedError

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    jvm_object = spark._jvm.java.util.ArrayList()
    weak_ref = spark._jvm.java.lang.ref.WeakReference(jvm_object)
    spark._jvm.System.gc()  # Promote the object to the old generation so a minor GC cannot collect it
    jvm_object._gateway_client.garbage_collect_object(
        jvm_object._target_id, enqueue=False
    )  # Release the Py4J reference now

    monkeypatch.setattr(DataFrameWriter, "parquet", interrupt_write)
    with pytest.raises(InterruptedError):
        stage(spark, docs_df, folder)
    assert weak_ref.get() is None, name
