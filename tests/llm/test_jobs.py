"""Tests for the corpus jobs on the sample tables, checked against SQL, brute force or held-out labels."""

import hashlib
import html
import re
import zlib
from collections import Counter

import duckdb
import pytest

from boutframe.llm import jobs, statements
from tests.helpers import assert_same_rows, to_records, values
from tests.llm.naive import (
    naive_substring_dedup,
    naive_connected_components,
    naive_simhash,
    naive_merkle_proofs,
    naive_mixture_targets,
)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def texts(table):
    return {
        doc_id: text or ""
        for doc_id, text in values(table("documents"), "doc_id", "text")
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (jobs.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_job_matches_reference_sql(spark, input_dir, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'")
    relation = connection.sql(statement)
    expected = [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]
    assert_same_rows(job(spark, input_dir), expected)


def test_packing_utilisation_exceeds_99_percent(spark, input_dir, texts):
    pieces = to_records(jobs.packed_pieces(spark, input_dir))
    sequence_lengths = Counter()
    for sequence_id, offset, length in values(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(
        sequence_lengths.values()
    ) == 2048 and sequence_lengths.total() > 0.99 * 2048 * (len(sequence_lengths) - 1)
    assert {piece["doc_id"] for piece in pieces} == texts.keys()


def test_near_duplicates(spark, input_dir, texts):
    hashes = {doc_id: naive_simhash(text) for doc_id, text in texts.items()}
    component_ids = naive_connected_components(
        hashes,
        [
            (a, b)
            for a in hashes
            for b in hashes
            if (hashes[a] ^ hashes[b]).bit_count() <= 4
        ],
    )
    actual = values(
        jobs.near_duplicates(spark, input_dir), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in hashes.items()
    ]


def test_pii_detection(spark, input_dir, texts):
    rows = to_records(jobs.personal_data(spark, input_dir))
    assert len(rows) == len(texts)
    for row in rows:
        entity_spans = [
            span
            for span in row["spans"].split(",")
            if span.startswith(("email", "ip", "card", "phone"))
        ]
        emails = re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[row["doc_id"]]
        )
        assert [span for span in entity_spans if "email" in span] == [
            f"email:{match.start()}:{match.end()}" for match in emails
        ]
        assert row["n_email"] + row["n_ip"] + row["n_card"] + row["n_phone"] == len(
            entity_spans
        )
        assert row["base_sha256"] == sha256(",".join(entity_spans).encode())
        assert entity_spans or not row["spans"]
    assert all(
        any(row[f"n_{kind}"] for row in rows)
        for kind in ("email", "ip", "card", "phone")
    )


def test_benchmark_contamination(spark, input_dir, texts, table):
    def normalise(text):
        return " ".join(re.findall(r"\w+", (text or "").casefold()))

    items = [normalise(item["text"]) for item in table("benchmark") if item["text"]]
    full_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(normalise(text).__contains__, items))
    }
    flagged_ids = {
        row["doc_id"]
        for row in to_records(jobs.benchmark_leaks(spark, input_dir))
        if row["contaminated"]
    }
    assert (
        full_match_ids
        and full_match_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(full_match_ids)
    )


def test_toxicity_on_held_out_labels(spark, input_dir, table):
    predictions = {
        row["doc_id"]: row for row in to_records(jobs.toxicity_scores(spark, input_dir))
    }
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    held_out = [
        label for label in table("labels") if predictions[label["doc_id"]]["held_out"]
    ]
    confusion = Counter(
        (label["toxic"], predictions[label["doc_id"]]["predicted"])
        for label in held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.75
    )


def test_substring_deduplication(spark, input_dir, texts):
    deduplicated = zip(
        texts, naive_substring_dedup(list(texts.values()), 100), strict=True
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, (_, size, spans, retained) in deduplicated
    ]
    actual = jobs.repeated_passages(spark, input_dir)
    assert (
        values(actual, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_main_text_extraction(spark, input_dir, table):
    def extract_article_text(page_html):
        inner_html = (
            (page_html or "").partition("<article>")[2].partition("</article>")[0]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in re.split("<p>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    expected = sorted(
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in table("pages")
    )
    assert (
        values(jobs.main_texts(spark, input_dir), "page_id", "url", "text") == expected
    )


def test_corpus_verifies_against_its_own_manifest(spark, input_dir, table, tmp_path):
    expected = naive_merkle_proofs(table("documents"))
    sources = jobs.corpus_manifest(spark, input_dir, str(tmp_path))
    assert values(sources, "subroot", "root") == sorted(
        set(values(expected, "subroot", "root"))
    )
    actual = jobs.verified_documents(spark, input_dir, f"{tmp_path}/manifest")
    assert values(actual, "doc_id", "leaf", "verified") == [
        (*row, True) for row in values(expected, "doc_id", "leaf")
    ]


def test_source_mix(spark, input_dir, table, texts):
    source_by_id = dict(values(table("documents"), "doc_id", "source"))
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = {}
    for doc_id, text in texts.items():
        sizes[source_by_id[doc_id]] += len(text.encode().split())
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            [5, 2, 1] * len(sizes),
            strict=False,
        )
    )
    targets = naive_mixture_targets(sizes, weights, budget=1.5, max_copies=2)
    for size, doc_id, target, num_words in values(
        jobs.source_mix(spark, input_dir), "size", "doc_id", "target", "taken"
    ):
        assert target == pytest.approx(targets[source_by_id[doc_id]]) and num_words in (
            0,
            size,
            2 * size,
        )
        sampled_words[source_by_id[doc_id]] += num_words
        max_doc_size[source_by_id[doc_id]] = size
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_doc_size[source]
        for source in sizes
    )
