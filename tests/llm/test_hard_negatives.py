"""Tests for hard negative mining against brute force, and for the Hilbert curve and score bounds that prune blocks."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from boutframe.llm import hard_negatives
from boutframe.llm.hard_negatives import mine_hard_negatives
from boutframe.llm.vector_blocks import hilbert_positions, inner_products, score_bounds
from tests.helpers import values

COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def naive_hard_negative_triples(rows, anchor_stride):
    valid_rows = {
        vec_id: (label, [math.floor(256 * value) for value in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triples = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        label, vector = valid_rows[anchor]
        scores = {
            other: sum(map(int.__mul__, vector, valid_rows[other][1]))
            for other in valid_rows
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if valid_rows[other][0] == label][
            :5
        ]:
            in_range = (
                other
                for other in ranked
                if 30 * scores[positive] <= 100 * scores[other] <= 90 * scores[positive]
            )
            negatives = [other for other in in_range if valid_rows[other][0] != label][
                :10
            ]
            triples += [
                (anchor, positive, *hit, scores[positive], scores[hit[1]])
                for hit in enumerate(negatives, 1)
            ]
    return sorted(triples)


@pytest.fixture
def mined(table_of):
    def run_mining(rows, anchor_stride, **options):
        df = table_of(
            rows, vec_id=pa.int64(), label=pa.int32(), embedding=pa.list_(pa.float64())
        )
        df = df.selectExpr(
            "*", *(f"7 AS {name}" for name in ("vector", "score", "shard", "rank"))
        )
        return values(
            mine_hard_negatives(df, F.col("vec_id") % anchor_stride == 0, **options),
            *COLUMNS,
        )

    return run_mining


def test_matches_brute_force_with_ties_skew_and_invalid_rows(mined):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-4, 5, (900, 5)) / 16).tolist()
    vectors[::3] = [[0.25, 0.1, 0.0, -0.1, 0.1]] * 300
    rows = [
        (vec_id, vec_id % 4 * (vec_id % 2), vector)
        for vec_id, vector in enumerate(vectors, -100)
    ]
    invalid = [None, [1, None], [math.nan, 1], [math.inf], [-math.inf, math.inf]]
    rows += [
        (1000 + 20 * i, 1, vector)
        for i, vector in enumerate([*invalid, [], [0.5], [0] * 5, [0.25] * 7])
    ]
    rows += [
        (2000, None, [1] * 5),
        (2020, 9, [0.2] * 5),
        (None, 1, [1] * 5),
        rows[0],
        rows[1],
    ]
    actual = mined(rows, 20, block_rows=16, shard_rows=50, batch_anchors=12)
    assert len(actual) > 2000 and actual == naive_hard_negative_triples(rows, 20)


def test_prunes_most_blocks_of_clustered_vectors_without_changing_results(
    mined, monkeypatch
):
    original_plan_reads = hard_negatives.plan_reads
    read_counts = []

    def spy_plan_reads(*args):
        plan = original_plan_reads(*args)
        read_counts.extend(
            int.from_bytes(row.readers).bit_count() for row in plan.collect()
        )
        return plan

    monkeypatch.setattr(hard_negatives, "plan_reads", spy_plan_reads)
    points = np.random.default_rng(1).normal(size=(8000, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [
        (vec_id, vec_id % 3, vector) for vec_id, vector in enumerate(points.tolist())
    ]
    assert mined(rows, 400, block_rows=16) == naive_hard_negative_triples(rows, 400)
    num_anchors, num_blocks, num_searches = 20, 500, 2
    assert sum(read_counts) < 0.25 * num_anchors * num_blocks * num_searches


def test_scores_large_components_exactly_and_skips_vectors_that_would_overflow(mined):
    rows = [
        (vec_id, vec_id % 2, [3e6 + vec_id / 256 - 1e5 * vec_id, 1 / 256])
        for vec_id in range(20)
    ]
    actual = mined([*rows, (21, 1, [1e30, 1])], 5)
    assert actual and actual == naive_hard_negative_triples(rows, 5)


@pytest.mark.parametrize("rows", [[], [(0, 1, [1.0]), (1, 1, [-1.0]), (2, 2, [-0.5])]])
def test_returns_no_triples_for_empty_input_or_positive_score_below_zero(mined, rows):
    assert mined(rows, 100) == []


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)), np.uint8)
    positions = [row.tobytes() for row in hilbert_positions(cells, bits)]
    path = cells[sorted(range(len(cells)), key=positions.__getitem__)].astype(int)
    assert (
        len(set(positions)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


@given(
    arrays(np.int32, (6, 4), elements=st.integers(-(2**30), 2**30)), st.integers(1, 3)
)
def test_zone_map_bounds_contain_all_scores(matrix, block_size):
    anchors = matrix[:3]
    block = matrix[3 : 3 + block_size]
    lower_bounds, upper_bounds = score_bounds(
        anchors, block.min(axis=0, keepdims=True), block.max(axis=0, keepdims=True)
    )
    for i, scores in enumerate(inner_products(anchors, block).tolist()):
        assert (
            lower_bounds[i].item() <= min(scores)
            and max(scores) <= upper_bounds[i].item()
        )
