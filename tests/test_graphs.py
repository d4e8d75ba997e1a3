"""Tests for connected components, nearest neighbours and ratings on pathological inputs."""

import random
from datetime import date

import numpy as np
import pytest

from boutframe.operators import neighbours
from boutframe.operators.components import connected_components
from boutframe.operators.neighbours import nearest_neighbours
from boutframe.plans import ratings
from tests.helpers import assert_same_rows, values
from tests.naive import ratings as naive


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1200)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "a int, b int"
    )
    groups = {}
    for node, component in connected_components(edges_df).collect():
        groups.setdefault(component, []).append(node)
    assert sorted(map(sorted, groups.values())) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
    assert all(component in members for component, members in groups.items())


def collect_nearest_neighbours(spark, vectors, **options):
    points_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, vector array<double>"
    )
    return values(
        nearest_neighbours(points_df, 3, **options),
        "id",
        "place",
        "neighbour",
        "distance",
    )


def test_multilevel_neighbour_search_with_many_duplicate_points(spark):
    distinct = np.random.default_rng(0).normal(size=(3000, 6))
    vectors = np.vstack([distinct, np.zeros((1500, 6))])
    actual = collect_nearest_neighbours(spark, vectors.tolist(), cell_size=12)
    assert [row[:2] for row in actual] == [
        (point, rank) for point in range(len(vectors)) for rank in (1, 2, 3)
    ]
    assert all(point != neighbour for point, _, neighbour, _ in actual)
    third_nearest = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 3)[3]
        for vector in vectors
    ]
    assert (
        np.mean(
            [
                distance <= third_nearest[point] + 1e-12
                for point, _, _, distance in actual
            ]
        )
        > 0.97
    )


@pytest.mark.parametrize(("cell_size", "levels"), [(12, 2), (3, 3)])
def test_adds_index_level_only_when_top_level_is_full(
    spark, monkeypatch, cell_size, levels
):
    calls = []
    original_search_cells = neighbours._search_cells

    def search_cells_spy(*args, **kwargs):
        calls.append(args)
        return original_search_cells(*args, **kwargs)

    monkeypatch.setattr(neighbours, "_search_cells", search_cells_spy)
    vectors = np.random.default_rng(1).normal(size=(3000, 4))
    actual = collect_nearest_neighbours(spark, vectors.tolist(), cell_size=cell_size)
    third_nearest = [
        np.partition(np.linalg.norm(vectors - vector, axis=1), 3)[3]
        for vector in vectors
    ]
    assert len(calls) == levels and len(actual) == 3 * len(vectors)
    assert (
        np.mean(
            [
                distance <= third_nearest[point] + 1e-12
                for point, _, _, distance in actual
            ]
        )
        > 0.97
    )


def test_fewer_points_than_neighbours(spark):
    assert collect_nearest_neighbours(spark, [[0.0, 0.0], [3.0, 4.0]]) == [
        (0, 1, 1, 5.0),
        (1, 1, 0, 5.0),
    ]


@pytest.mark.parametrize(
    ("name", "tolerance"),
    [("season_elo", 1e-9), ("bradley_terry", 1e-2), ("win_graph_rank", 1e-3)],
)
def test_ratings_with_undefeated_fighter_and_many_rematches(spark, name, tolerance):
    rng = random.Random(0)
    fighters = [f"fighter {i}" for i in range(40)]
    matchups = [
        (
            *rng.choices([*fighters, None, "Unknown Fighter"], k=2),
            rng.choice([*"WLDN", None]),
        )
        for _ in range(200)
    ]
    matchups += [("champion", rng.choice(fighters), "W") for _ in range(200)]
    matchups += [(fighters[0], fighters[1], rng.choice("WWL")) for _ in range(200)]
    fight_dates = [date(2001, 1, 1), date(2002, 1, 1), date(2009, 1, 1), None]
    bouts = [
        {
            "fighter_a": a,
            "fighter_b": b,
            "res_a": result,
            "fight_date": rng.choice(fight_dates),
        }
        for a, b, result in matchups
    ]
    actual_df = getattr(ratings, name)(spark.createDataFrame(bouts).coalesce(1))
    assert_same_rows(actual_df, getattr(naive, name)(bouts), rel=tolerance)


def test_bradley_terry_converges_when_one_sided_matchup_dominates(spark):
    rng = random.Random(0)
    matchups = [rng.sample("abcdefghijklmnopqrst", 2) for _ in range(150)] + [
        ["a", "b"]
    ] * 20_000
    bouts = [{"fighter_a": a, "fighter_b": b, "res_a": "W"} for a, b in matchups]
    assert_same_rows(
        ratings.bradley_terry(spark.createDataFrame(bouts)),
        naive.bradley_terry(bouts),
        rel=1e-2,
    )
