"""Tests for the manifest against full in-memory Merkle trees. The tampered documents are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boutframe.llm.manifest import (
    TOP_TREE_ID,
    Manifest,
    build_manifest,
    find_helper_nodes,
    build_proofs,
    verify_documents,
)
from tests.helpers import assert_same_rows, values
from tests.llm.made_up_text import generate_text
from tests.llm.naive import leaf_hash, naive_merkle_proofs

COLUMNS = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "lang": pa.string(),
    "n_chars": pa.int64(),
    "text": pa.string(),
}
SOURCES = ["hot"] * 83 + [None] * 4 + [""] * 3 + ["Z"] * 9 + ["￿", "😀"] + ["é"] * 10
TEXTS = [None, "", "-", "naïve\n😀", "same", "same", generate_text(100_000, 1)]
DOCS = [
    dict(
        zip(
            COLUMNS,
            (i * 38 % 111 - 20, source, "en" if i % 5 else None, i % 4 or None, text),
            strict=True,
        )
    )
    for i, (source, text) in enumerate(
        zip(SOURCES, TEXTS + [generate_text(3, 2)] * 104, strict=True)
    )
]


@pytest.fixture
def corpus_of(table_of):
    """Return a corpus factory that adds a duplicate row, a null-ID row and columns that collide with internal names."""

    def build_corpus(docs):
        rows = [*docs, *docs[:1], *(doc | {"doc_id": None} for doc in docs[:1])]
        df = table_of([tuple(row.values()) for row in rows], **COLUMNS)
        return df.selectExpr(
            "*",
            *(
                f"7 AS {name}"
                for name in ("digest", "origin", "tree", "place", "presented")
            ),
        )

    return build_corpus


@pytest.mark.parametrize(
    ("fanout", "levels_per_pass", "partition_leaves"), [(3, 2, 7), (2, 8, 1000)]
)
def test_proofs_match_in_memory_merkle_tree(
    corpus_of, fanout, levels_per_pass, partition_leaves
):
    manifest = build_manifest(corpus_of(DOCS), fanout, levels_per_pass)
    expected = naive_merkle_proofs(DOCS, fanout)
    assert manifest.root == expected[0]["root"]
    assert_same_rows(
        build_proofs(manifest, partition_leaves=partition_leaves), expected
    )


def test_saved_manifest_builds_subset_proofs_and_detects_tampering(
    spark, corpus_of, tmp_path
):
    build_manifest(corpus_of(DOCS)).save(str(tmp_path))
    manifest = Manifest.load(spark, str(tmp_path))
    assert values(manifest.sources, "tree", "source", "documents")[:3] == [
        (0, None, 4),
        (1, "", 3),
        (2, "Z", 9),
    ]

    subset_ids = {doc["doc_id"] for doc in DOCS[::8]}
    expected = [
        proof for proof in naive_merkle_proofs(DOCS) if proof["doc_id"] in subset_ids
    ]
    assert_same_rows(
        build_proofs(manifest, corpus_of(DOCS[::8]), partition_leaves=27), expected
    )

    changes = [
        {"text": ""},
        {"text": None},
        {"text": None},
        {"lang": "de"},
        {"source": "Z"},
        {"doc_id": 999},
    ]
    tampered = [doc | change for doc, change in zip(DOCS, changes, strict=False)]
    expected_results = [(doc["doc_id"], False) for doc in tampered] + [
        (doc["doc_id"], True) for doc in DOCS[6::2]
    ]
    assert values(
        verify_documents(manifest, corpus_of(tampered + DOCS[6::2])),
        "doc_id",
        "verified",
    ) == sorted(expected_results)


def test_root_is_leaf_hash_for_single_document_and_none_for_empty_corpus(corpus_of):
    single_doc_df = corpus_of(DOCS[:1])
    leaf = leaf_hash(DOCS[0])
    assert values(
        verify_documents(build_manifest(single_doc_df), single_doc_df),
        "root",
        "proof",
        "verified",
    ) == [(leaf, [], True)]
    empty_manifest = build_manifest(corpus_of([]))
    assert empty_manifest.root is None and values(
        verify_documents(empty_manifest, single_doc_df), "leaf", "verified"
    ) == [(None, False)]


@given(
    st.integers(1, 100).flatmap(
        lambda n: st.tuples(st.just(n), st.sets(st.integers(0, n - 1), min_size=1))
    )
)
def test_multiproof_fetches_exactly_the_off_path_siblings(case):
    num_leaves, leaf_indices = case
    levels = [level for level in range(5) if 3**level < num_leaves]
    path_nodes = {
        (0, level, index // 3**level) for index in leaf_indices for level in levels
    }
    group_nodes = {
        (0, level, index // 3 * 3 + offset)
        for _, level, index in path_nodes
        for offset in range(3)
    }
    siblings = {
        (tree, level, index)
        for tree, level, index in group_nodes - path_nodes
        if index * 3**level < num_leaves
    }
    assert sorted(find_helper_nodes(0, num_leaves, leaf_indices, 2, 3)) == [
        (TOP_TREE_ID, 0, 1),
        *sorted(siblings),
    ]
