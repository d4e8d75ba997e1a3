"""Tests for greedy string tiling against a brute-force reference, and for detecting injected benchmark leaks."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boutframe.llm import decontamination
from boutframe.llm.decontamination import (
    flag_contaminated,
    greedy_string_tiling,
    leaked_items,
    find_unmatchable_items,
)
from tests.helpers import values
from tests.llm.made_up_text import generate_text, words

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def naive_greedy_tiling(doc, item, min_tokens):
    doc, item, tiles = list(doc), list(item), []
    for length in range(len(item), min_tokens - 1, -1):
        for item_pos in range(len(item) - length + 1):
            for doc_pos in range(len(doc) - length + 1):
                if (
                    doc[doc_pos : doc_pos + length]
                    == item[item_pos : item_pos + length]
                ):
                    tiles.append((doc_pos, item_pos, length))
                    (
                        doc[doc_pos : doc_pos + length],
                        item[item_pos : item_pos + length],
                    ) = [-1] * length, [-2] * length
    return tiles


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_tiling_finds_longest_non_overlapping_matches(doc, item, min_tokens):
    actual = greedy_string_tiling(
        np.array(doc, np.uint64), np.array(item, np.uint64), min_tokens
    )
    assert actual == naive_greedy_tiling(doc, item, min_tokens)


def test_tiling_time_scales_near_linearly():
    def time_tiling(num_tokens):
        item = np.arange(1, num_tokens + 1, dtype=np.uint64)
        doc = item.reshape(-1, 4)[::-1].ravel()
        start = time.process_time()
        assert len(greedy_string_tiling(doc, item, 4)) == num_tokens // 4
        return time.process_time() - start

    assert time_tiling(64_000) < 64 * time_tiling(
        4_000
    )  # Rescanning for each tile would take 256x as long


@pytest.fixture
def benchmark_of(table_of):
    return lambda rows: table_of(rows, item_id=pa.int64(), text=pa.string()).selectExpr(
        "*", "7 AS doc_id"
    )


def test_seed_join_matches_all_pairs_tiling_with_saturated_filter(
    docs_of, benchmark_of
):
    rng = random.Random(0)
    docs, items = (
        [rng.choices("abcd", k=rng.randint(0, 25)) for _ in range(40)] for _ in range(2)
    )
    expected = [
        (doc_id, item_id, tiles)
        for doc_id, doc in enumerate(docs)
        for item_id, item in enumerate(items)
        if (tiles := naive_greedy_tiling(doc, item, 3))
        and 2 * sum(tile[2] for tile in tiles) >= len(item)
    ]
    tables = docs_of(list(map(" ".join, docs))), benchmark_of(
        list(enumerate(map(" ".join, items)))
    )
    actual = leaked_items(*tables, seed_tokens=3, filter_bytes=8).select(
        "doc_id", "item_id", "tiles"
    )
    assert len(expected) > 100 and sorted(actual.collect()) == expected


def test_boilerplate_shared_by_all_items_generates_no_candidate_pairs(
    docs_of, benchmark_of, monkeypatch
):
    template = generate_text(15, 0)
    probes = []
    make_probes = decontamination._probes

    def capture_probes(*args):
        probes.extend((probes_df := make_probes(*args)).collect())
        return probes_df

    monkeypatch.setattr(decontamination, "_probes", capture_probes)
    benchmark = benchmark_of(
        [
            (item_id, f"{template} {generate_text(20, item_id)}")
            for item_id in range(1, 30)
        ]
    )
    leaks = leaked_items(
        docs_of([template, f"{generate_text(5, 7)} and {template}"]), benchmark
    )
    assert values(leaks, "doc_id", "item_id", "coverage") == [(1, 7, 20 / 35)]
    assert len({probe.seed for probe in probes}) == len(probes)


def test_flags_reordered_and_reformatted_passages_but_not_clean_documents(
    docs_of, benchmark_of
):
    item = words(40, 1)
    shuffled = f". {generate_text(9, 5)}\n".join(
        " ".join(item[i : i + 8]) for i in (24, 0, 32, 16, 8)
    )
    contaminated = [
        f"{generate_text(100_000, 2)} {' '.join(item)}",
        shuffled,
        "!! ".join(item).upper(),
        " ".join(item[:20]),
    ]
    clean = [
        " ".join(item[:19] * 3),
        " ".join(reversed(item)),
        generate_text(500, 3),
        "too short",
        "",
        None,
    ]
    items = [(item_id, " ".join(item)) for item_id in (9, 5, 5)]
    benchmark = benchmark_of([*items, (6, None), (7, "too short"), (None, "")])
    flags = flag_contaminated(docs_of(contaminated + clean), benchmark)
    expected = [(i, True, 2, 5, coverage) for i, coverage in enumerate([1, 1, 1, 0.5])]
    expected += [(i, False, 0, None, 0) for i in range(4, 10)]
    assert (
        values(flags, "doc_id", "contaminated", "n_items", "item_id", "coverage")
        == expected
    )


def test_flags_text_without_spaces_and_reports_unmatchable_items(docs_of, benchmark_of):
    benchmark = benchmark_of(
        [(1, "地球绕太阳转一圈需要多长时间？"), (2, "too short"), (3, None)]
    )
    docs = docs_of(
        [
            "老师问地球绕太阳转一圈需要多长时间，没有人回答。",
            "今天的太阳很好，时间过得很快。",
        ]
    )
    assert values(flag_contaminated(docs, benchmark), "doc_id", "coverage") == [
        (0, 1),
        (1, 0),
    ]
    assert values(find_unmatchable_items(benchmark), "item_id", "tokens") == [
        (2, 2),
        (3, 0),
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(docs_of, benchmark_of):
    assert values(
        flag_contaminated(docs_of([generate_text(9, 1)]), benchmark_of([])),
        "contaminated",
    ) == [(False,)]
    assert (
        flag_contaminated(
            docs_of([]), benchmark_of([(1, generate_text(9, 1))])
        ).collect()
        == []
    )
