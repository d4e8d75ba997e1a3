"""Tests comparing the rating, grouping and approximation jobs with exact results on the sample tables."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from boutframe.plans.form import compute_form_before_date
from boutframe.schemas import METRICS
from tests.helpers import assert_same_rows, make_input_df
from tests.naive import matching, ratings


@pytest.mark.parametrize(
    ("job", "exact", "tolerance"),
    [
        ("season_elo", ratings.season_elo, 1e-9),
        ("bradley_terry_strength", ratings.bradley_terry, 1e-2),
        ("win_graph_rank", ratings.win_graph_rank, 1e-3),
    ],
)
def test_ratings(result, table, job, exact, tolerance):
    assert_same_rows(
        result(job), exact(matching.bouts(table("fighter_fights"))), rel=tolerance
    )


def test_name_alias_groups(result, table):
    bout_counts = Counter(row["fighter"] for row in table("fighter_fights"))
    ungrouped = {
        *bout_counts,
        *(
            row[side]
            for row in table("odds_raw")
            for side in ("fighter_a", "fighter_b")
        ),
    } - {None}
    matches = matching.find_fuzzy_matches(ungrouped, ungrouped)
    expected = []
    while ungrouped:
        group = [ungrouped.pop()]
        for name in group:
            group += matches[name].keys() & ungrouped
            ungrouped -= matches[name].keys()
        canonical = min(group, key=lambda name: (-bout_counts[name], name))
        expected += [
            {"spelling": name, "canonical": canonical, "group_size": len(group)}
            for name in group
        ]
    assert_same_rows(result("name_alias_groups"), expected)


@pytest.fixture(scope="module")
def careers(table):
    metrics_by_fighter = defaultdict(list)
    for row in table("fighter_fights"):
        if (
            None not in (counts := [row[name] for name in METRICS])
            and row["fighter"] is not None
        ):
            metrics_by_fighter[row["fighter"]].append(counts)
    return {name: rows for name, rows in metrics_by_fighter.items() if len(rows) >= 3}


@pytest.fixture(scope="module")
def profiles(careers):
    means = np.array([np.mean(rows, axis=0) for rows in careers.values()])
    return dict(
        zip(careers, (means - means.mean(axis=0)) / means.std(axis=0), strict=True)
    )


def test_similar_fighters(result, profiles):
    vectors = np.array(list(profiles.values()))
    neighbours_by_fighter = defaultdict(list)
    for row in sorted(result("similar_fighters"), key=lambda row: row["place"]):
        neighbours_by_fighter[row["fighter"]].append(row)
    assert neighbours_by_fighter.keys() == profiles.keys()

    true_positives = 0
    for name, rows in neighbours_by_fighter.items():
        assert [row["place"] for row in rows] == [1, 2, 3, 4, 5]
        assert len({row["neighbour"] for row in rows} - {name}) == 5
        assert rows == sorted(rows, key=lambda row: (row["distance"], row["neighbour"]))
        fifth_nearest = np.sort(np.linalg.norm(vectors - profiles[name], axis=1))[5]
        for row in rows:
            assert row["distance"] == pytest.approx(
                np.linalg.norm(profiles[name] - profiles[row["neighbour"]])
            )
            true_positives += row["distance"] <= fifth_nearest + 1e-9
    assert true_positives >= 0.98 * 5 * len(profiles)


def test_fighter_style_clusters(result, careers, profiles):
    rows = result("fighter_style_clusters")
    assert {row["fighter"]: row["bouts"] for row in rows} == {
        name: len(bouts) for name, bouts in careers.items()
    }
    points = np.array([profiles[row["fighter"]] for row in rows])
    labels = np.array([row["style_no"] - 1 for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) == labels
        )
        >= 0.97
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.67 * (points**2).sum()


def test_approx_active_fighters(result, table):
    names = defaultdict(list)
    for row in table("fighter_fights"):
        if row["fighter"] is not None and row["fight_date"]:
            names[row["weight_class"], row["fight_date"].year].append(row["fighter"])
    rows = result("approx_active_fighters")
    assert sorted((row["weight_class"], row["season"]) for row in rows) == sorted(names)
    for row in rows:
        seasons = [
            names[row["weight_class"], row["season"] - offset] for offset in range(3)
        ]
        assert row["appearances"] == len(seasons[0])
        assert row["fighters"] == pytest.approx(len(set(seasons[0])), rel=0.05, abs=2)
        assert row["fighters_3y"] == pytest.approx(
            len(set().union(*seasons)), rel=0.05, abs=2
        )


def test_approx_stat_quantiles(result, table):
    groups = defaultdict(list)
    for row in table("fighter_fights"):
        for name in (name for name in METRICS if row[name] is not None):
            groups[row["weight_class"], name].append(row[name])
    rows = result("approx_stat_quantiles")
    assert sorted((row["weight_class"], row["metric"]) for row in rows) == sorted(
        groups
    )
    for row in rows:
        samples = np.array(groups[row["weight_class"], row["metric"]])
        assert (row["n_values"], row["min_value"], row["max_value"]) == (
            len(samples),
            samples.min(),
            samples.max(),
        )
        for percentile in (25, 50, 75, 99):
            estimate = row[f"p{percentile}"]
            assert estimate in samples
            assert (samples < estimate).sum() <= (percentile / 100 + 0.005) * len(
                samples
            )
            assert (samples <= estimate).sum() >= int(
                (percentile / 100 - 0.005) * len(samples)
            )


def test_listed_name_matches(result, table):
    listing_counts = Counter(
        row[side] for row in table("odds_raw") for side in ("fighter_a", "fighter_b")
    )
    bout_counts = Counter(row["fighter"] for row in table("fighter_fights"))
    matches = matching.find_fuzzy_matches(listing_counts, bout_counts)
    expected = [
        {"listed_name": name, "listings": listing_counts[name]}
        | {
            "fighter": fighter,
            "bouts": None if fighter is None else bout_counts[fighter],
            "distance": distance,
        }
        for name in listing_counts.keys() - {None}
        for fighter, distance in (matches[name] or {None: None}).items()
    ]
    assert_same_rows(result("listed_name_matches"), expected)


def test_fighter_form_merged_names(spark, result, table):
    canonical = {
        row["spelling"]: row["canonical"] for row in result("name_alias_groups")
    }
    renamed = [
        row | {"fighter": canonical.get(row["fighter"])}
        for row in table("fighter_fights")
    ]
    assert_same_rows(
        result("fighter_form_merged_names"),
        compute_form_before_date(make_input_df(spark, "fighter_fights", renamed)),
    )
