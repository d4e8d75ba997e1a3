"""Test SimHash fingerprints against a reference implementation and the anchor join against an all-pairs comparison."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from boutframe.llm import simhash
from boutframe.llm.simhash import fingerprint, find_near_duplicates, find_spanning_edges
from tests.helpers import values
from tests.llm.made_up_text import apply_random_edits, generate_text
from tests.llm.naive import naive_connected_components, naive_simhash


def signed(bits):
    return bits - (bits >> 63 << 64)


@given(st.text("aAbÉé \t\n\v\x1c ", max_size=40))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode(), 4) == naive_simhash(text)


@pytest.mark.parametrize("distance", [1, 4])
def test_anchor_join_matches_all_pairs_components_with_few_edges(table_of, distance):
    rng, fingerprints = random.Random(distance), set()

    def flip_bits(bits, num_flips, positions=range(64)):
        return bits ^ sum(1 << pos for pos in rng.sample(positions, num_flips))

    for _ in range(300):
        base = rng.getrandbits(64)
        fingerprints |= {base, flip_bits(base, distance), flip_bits(base, distance + 1)}
    fingerprints |= {flip_bits(0, rng.randint(1, 2), range(32, 64)) for _ in range(400)}
    similar_pairs = [
        (signed(a), signed(b))
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= distance
    ]

    nodes = list(map(signed, fingerprints))
    edges = find_spanning_edges(
        table_of(zip(nodes), fingerprint=pa.int64()), distance, block_size=16
    ).collect()
    assert naive_connected_components(nodes, edges) == naive_connected_components(
        nodes, similar_pairs
    )
    assert len(edges) < 2 * len(nodes)


def test_skewed_anchor_is_split_on_other_fingerprint_half_without_losing_connectivity(
    table_of, monkeypatch
):
    rng, fingerprints, cell_dfs, original_in_cells = (
        random.Random(0),
        set(),
        [],
        simhash._in_cells,
    )
    monkeypatch.setattr(
        simhash,
        "_in_cells",
        lambda *args: cell_dfs.append(original_in_cells(*args)) or cell_dfs[-1],
    )
    for shift in (0, 32):
        for _ in range(300):
            base = rng.getrandbits(32) << shift
            for positions in (range(64), range(shift, shift + 32)):
                fingerprints |= {
                    base,
                    base
                    ^ sum(1 << pos for pos in rng.sample(positions, rng.randint(4, 5))),
                }
    similar_pairs = [
        (signed(a), signed(b))
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= 4
    ]

    nodes = list(map(signed, fingerprints))
    edges = find_spanning_edges(
        table_of(zip(nodes), fingerprint=pa.int64()), 4
    ).collect()
    assert naive_connected_components(nodes, edges) == naive_connected_components(
        nodes, similar_pairs
    )
    assert (
        max(count for _, count in cell_dfs[0].groupBy("anchor").count().collect()) < 40
    )


def test_component_id_is_smallest_connected_doc_id(docs_of):
    texts = [
        generate_text(1_500, 1),
        None,
        "",
        " \n",
        "one",
        "ONE",
        generate_text(40, 2),
        generate_text(120_000, 3),
    ]
    for seed in range(10):
        texts.append(apply_random_edits(texts[-1] if seed else texts[0], 3, seed))
    fingerprints = [naive_simhash(text) for text in texts]
    ids = range(len(texts))
    expected = naive_connected_components(
        ids,
        [
            (a, b)
            for a in ids
            for b in ids
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ],
    )
    assert len(set(expected.values())) < 10
    actual = values(
        find_near_duplicates(docs_of(texts)), "doc_id", "fingerprint", "component_id"
    )
    assert actual == [
        (doc_id, signed(fingerprints[doc_id]), expected[doc_id]) for doc_id in ids
    ]


def test_empty_input_returns_no_components(docs_of):
    assert find_near_duplicates(docs_of([])).collect() == []
