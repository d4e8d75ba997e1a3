"""Compare the odds and model-table jobs with brute-force reference implementations on the sample tables."""

from collections import Counter, defaultdict
from statistics import mean

import pytest
from boutframe.schemas import METRICS
from tests.helpers import assert_same_rows, omit_columns
from tests.naive import matching, pages


@pytest.fixture(scope="module")
def bouts(table):
    return matching.bouts(table("fighter_fights"))


@pytest.fixture(scope="module")
def candidates(bouts, table):
    return matching.candidates(bouts, matching.clean_listings(table("odds_raw")))


@pytest.fixture(scope="module")
def matches(bouts, candidates):
    null_listings = [
        {"odds_date": None, "fighter_a_odds": None, "fighter_b_odds": None}
    ]
    return [
        bout
        | {
            "fighter_a_ml": listing["fighter_a_odds"],
            "fighter_b_ml": listing["fighter_b_odds"],
        }
        for bout in bouts
        for listing in candidates[bout["fight_pk"]] or null_listings
        if listing["odds_date"] in (None, bout["fight_date"])
    ]


@pytest.fixture(scope="module")
def best(bouts, table):
    return matching.best_matches(bouts, table("odds_raw"))


def test_stream_odds_match(result, best):
    assert_same_rows(
        result("stream_odds_match"),
        [omit_columns(row, "res_a") for row in best if row["distance"] is not None],
    )


def count_match_outcomes_by_limit(fighter_fights, odds_raw):
    all_bouts = matching.bouts(fighter_fights)
    candidates = matching.candidates(
        all_bouts, matching.clean_listings(odds_raw), limit=3
    )
    for max_distance in range(4):
        counter_names = "candidate_pairs same_date_pairs undated_pairs unmatched dropped matched_once matched_many"
        counts = Counter(dict.fromkeys(counter_names.split(), 0))
        for bout in all_bouts:
            dates = [
                listing["odds_date"]
                for listing in candidates[bout["fight_pk"]]
                if listing["distance"] <= max_distance
            ]
            same_date = dates.count(bout["fight_date"]) if bout["fight_date"] else 0
            undated = dates.count(None)
            counts.update(
                candidate_pairs=len(dates),
                same_date_pairs=same_date,
                undated_pairs=undated,
            )
            outcome = {0: "dropped", 1: "matched_once"}.get(
                same_date + undated, "matched_many"
            )
            counts[outcome if dates else "unmatched"] += 1
        yield {"max_dist": max_distance, **counts}


def join_form_features(bouts, form_rows, columns):
    form_by_key = {(row["fight_pk"], row["side"]): row for row in form_rows}
    return [
        omit_columns(bout, "res_a")
        | {"res": None if bout["res_a"] is None else int(bout["res_a"] == "W")}
        | {
            f"{name}_{suffix}": form_by_key[bout["fight_pk"], side][name]
            for side, suffix in enumerate("ab", 1)
            for name in columns
        }
        for bout in bouts
    ]


def test_model_table(result, matches):
    expected = join_form_features(matches, result("fighter_form"), METRICS)
    assert_same_rows(
        result("model_table"), [omit_columns(row, "fight_date") for row in expected]
    )


def test_model_table_point_in_time(result, best):
    expected = join_form_features(
        best, result("fighter_form_before_date"), ["prior_bouts", *METRICS]
    )
    assert_same_rows(
        result("model_table_point_in_time"),
        [omit_columns(row, "distance", "mirrored") for row in expected],
    )


def test_upcoming_matchup_features(result, table):
    upcoming_matchups = {
        (
            row["fighter_a"],
            row["fighter_b"],
            matching.parse_price(row["fighter_a_odds"]),
            matching.parse_price(row["fighter_b_odds"]),
        )
        for row in table("odds_raw")
        if row["card"] == "Future Events"
        and None not in (row["fighter_a"], row["fighter_b"])
    }
    fuzzy_matches = matching.find_fuzzy_matches(
        [name for row in upcoming_matchups for name in row[:2]],
        [row["fighter"] for row in table("fighter_fights")],
    )
    current_form = {row["fighter"]: row for row in result("stream_current_form")}

    def build_side_features(suffix, name, price):
        matched_name = min(
            fuzzy_matches[name],
            key=lambda candidate: (fuzzy_matches[name][candidate], candidate),
            default=None,
        )
        form = current_form.get(matched_name, {})
        features = {
            "fighter": name,
            "matched": matched_name,
            "prior_bouts": form.get("bouts", 0),
        }
        features |= {metric: form.get(metric, 0.0) for metric in METRICS}
        return {f"{column}_{suffix}": value for column, value in features.items()} | {
            f"fighter_{suffix}_ml": price
        }

    expected = [
        build_side_features("a", a, price_a) | build_side_features("b", b, price_b)
        for a, b, price_a, price_b in upcoming_matchups
    ]
    assert_same_rows(result("upcoming_matchup_features"), expected)


def filter_matched_decisive_bouts(best_matches):
    return [
        bout
        for bout in best_matches
        if bout["distance"] is not None and bout["res_a"] in ("W", "L")
    ]


def test_market_calibration(result, best):
    bands = defaultdict(list)
    for bout in filter_matched_decisive_bouts(best):
        prices = bout["fighter_a_ml"], bout["fighter_b_ml"]
        probs = [
            100 / (price + 100) if price > 0 else -price / (100 - price)
            for price in prices
        ]
        for price, prob, winning_result in zip(prices, probs, "WL", strict=True):
            bands[max(-1000, min(1000, price // 50 * 50))].append(
                (bout["res_a"] == winning_result, prob, prob / sum(probs))
            )
    expected = []
    for band, sides in bands.items():
        won, implied_probs, fair_probs = zip(*sides, strict=True)
        rates = {
            "win_rate": sum(won) / len(won),
            "mean_implied": mean(implied_probs),
            "mean_fair": mean(fair_probs),
        }
        expected.append(
            {"price_band": band, "sides": len(won), "wins": sum(won)} | rates
        )
    assert_same_rows(result("market_calibration"), expected)


def test_flat_stake_returns(result, best):
    striking_form = {
        (row["fight_pk"], row["side"]): row["sig_strike_landed"]
        for row in result("fighter_form_before_date")
    }
    returns = defaultdict(list)
    for bout in filter_matched_decisive_bouts(best):
        price_a = bout["fighter_a_ml"]
        price_b = bout["fighter_b_ml"]
        form_diff = (
            striking_form[bout["fight_pk"], 1] - striking_form[bout["fight_pk"], 2]
        )
        for strategy, signal in {
            "favourite": price_b - price_a,
            "underdog": price_a - price_b,
            "form": form_diff,
        }.items():
            if signal:
                price = price_a if signal > 0 else price_b
                won = (signal > 0) == (bout["res_a"] == "W")
                returns[strategy, bout["fight_date"].year].append(
                    won * (1 + (price / 100 if price > 0 else 100 / -price))
                )
    expected = []
    for (strategy, season), payouts in returns.items():
        payouts_to_date = [
            payout
            for (other_strategy, year), year_payouts in returns.items()
            if other_strategy == strategy and year <= season
            for payout in year_payouts
        ]
        counts = {
            "strategy": strategy,
            "season": season,
            "bets": len(payouts),
            "wins": sum(map(bool, payouts)),
        }
        expected.append(
            counts
            | {
                "returned": sum(payouts),
                "return_rate": mean(payouts),
                "running_return_rate": mean(payouts_to_date),
            }
        )
    assert_same_rows(result("flat_stake_returns"), expected)
