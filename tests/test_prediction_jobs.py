"""Test the prediction jobs on the sample tables for row coverage and performance on held-out bouts."""

from collections import Counter

import numpy as np
import pytest

from boutframe.schemas import METRICS
from tests.helpers import assert_same_rows, values, omit_columns


def area_under_curve(rows):
    positive_scores = np.array([row["win_prob"] for row in rows if row["res"]])
    negative_scores = np.sort([row["win_prob"] for row in rows if not row["res"]])
    ranks = (
        np.searchsorted(negative_scores, positive_scores, "left")
        + np.searchsorted(negative_scores, positive_scores, "right")
    ) / 2
    return ranks.mean() / len(negative_scores)


def test_win_model(result):
    bouts = [
        row
        for row in result("model_table_point_in_time")
        if row["fight_date"] and row["res"] is not None
    ]
    rows = result("win_model")
    key_columns = ("fight_pk", "fight_date", "res")
    assert values(rows, *key_columns) == values(
        [row for row in bouts if row["fight_date"].year >= 2022], *key_columns
    )
    assert all(0 < row["win_prob"] < 1 for row in rows)
    assert area_under_curve(rows) >= (0.67 if len(rows) >= 10_000 else 0.62)

    base_rate = np.mean([row["res"] for row in bouts if row["fight_date"].year < 2022])
    likelihood_ratios = [
        (
            row["win_prob"] / base_rate
            if row["res"]
            else (1 - row["win_prob"]) / (1 - base_rate)
        )
        for row in rows
    ]
    assert np.log(likelihood_ratios).mean() > 0


def test_walk_forward_validation(result):
    bouts = [
        {
            "fight_pk": row["fight_pk"],
            "season": row["fight_date"].year,
            "res": int(row["res_a"] == "W"),
        }
        for row in result("pair_fighters")
        if row["fight_date"] and row["res_a"] is not None
    ]
    season_sizes = Counter(bout["season"] for bout in bouts)
    train_sizes = {
        season: sum(size for year, size in season_sizes.items() if year < season)
        for season in sorted(season_sizes)[-5:]
    }
    expected = [
        bout | {"train_bouts": train_sizes[bout["season"]]}
        for bout in bouts
        if bout["season"] in train_sizes
    ]
    rows = result("walk_forward_validation")
    assert_same_rows([omit_columns(row, "win_prob") for row in rows], expected)
    assert area_under_curve(rows) >= 0.59


def test_written_walk_forward_metrics_match_reference(result, written):
    metrics = written("walk_forward_validation", "walk_forward_metrics")
    assert len(metrics) == 5
    for season_metrics in metrics:
        rows = [
            row
            for row in result("walk_forward_validation")
            if row["season"] == season_metrics["season"]
        ]
        assert (season_metrics["bouts"], season_metrics["auc"]) == (
            len(rows),
            pytest.approx(area_under_curve(rows), rel=1e-12),
        )


def test_value_bet_backtest(result, written):
    decisive_keys = {
        row["fight_pk"] for row in result("pair_fighters") if row["res_a"] in ("W", "L")
    }
    bouts_with_odds = [
        row
        for row in result("model_table_point_in_time")
        if row["fighter_a_ml"] and row["fight_pk"] in decisive_keys
    ]
    rows = result("value_bet_backtest")
    input_columns = ("fight_pk", "fight_date", "res", "fighter_a_ml", "fighter_b_ml")
    assert values(rows, *input_columns) == values(
        [row for row in bouts_with_odds if row["fight_date"].year >= 2022],
        *input_columns,
    )
    assert area_under_curve(rows) >= (0.69 if len(rows) >= 5_000 else 0.62)
    for row in rows:
        net_payouts = [
            price / 100 if price > 0 else 100 / -price
            for price in (row["fighter_a_ml"], row["fighter_b_ml"])
        ]
        probs = row["win_prob"], 1 - row["win_prob"]
        side = int(
            np.argmax(
                [
                    0,
                    *(
                        prob * (net_payout + 1) - 1
                        for prob, net_payout in zip(probs, net_payouts, strict=True)
                    ),
                ]
            )
        )
        profit = side and (net_payouts[side - 1] if side == 2 - row["res"] else -1)
        assert (row["bet_side"], row["profit"]) == (side, pytest.approx(profit))
    totals = {
        "bets": sum(row["bet_side"] > 0 for row in rows),
        "profit": sum(row["profit"] for row in rows),
    }
    assert_same_rows(written("value_bet_backtest", "value_bet_totals"), [totals])


def test_score_upcoming_matchups(result):
    rows = result("score_upcoming_matchups")
    key_columns = ("fighter_a", "fighter_b", "fighter_a_ml", "fighter_b_ml")
    assert values(rows, *key_columns) == values(
        result("upcoming_matchup_features"), *key_columns
    )
    win_probs = {
        tuple(row[name] for name in key_columns): row["win_prob"] for row in rows
    }
    assert all(0 < prob < 1 for prob in win_probs.values())
    for (a, b, price_a, price_b), prob in win_probs.items():
        assert win_probs.get((b, a, price_b, price_a), 1 - prob) == pytest.approx(
            1 - prob, abs=1e-9
        )

    price_prob_pairs = [
        (a, prob)
        for (_, _, a, b), prob in win_probs.items()
        if min(abs(a or 0), abs(b or 0)) >= 100
    ]
    implied_probs = [
        100 / (price + 100) if price > 0 else -price / (100 - price)
        for price, _ in price_prob_pairs
    ]
    assert (
        np.corrcoef(implied_probs, [prob for _, prob in price_prob_pairs])[0, 1] >= 0.7
    )


def test_finish_method_model(result, table):
    outcome_by_method = {
        "KO/TKO": "ko",
        "TKO": "ko",
        "Submission": "submission",
        "Decision": "decision",
    }
    bouts = [
        row
        for row in table("fighter_fights")
        if row["side"] == 1
        and row["fight_date"]
        and row["finish_method"] in outcome_by_method
    ]
    rows = result("finish_method_model")
    holdout_labels = sorted(
        (row["fight_pk"], outcome_by_method[row["finish_method"]])
        for row in bouts
        if row["fight_date"].year >= 2022
    )
    assert values(rows, "fight_pk", "outcome") == holdout_labels
    for probs in values(rows, "p_ko", "p_submission", "p_decision"):
        assert min(probs) > 0 and sum(probs) == pytest.approx(1, abs=1e-9)

    train_counts = Counter(
        outcome_by_method[row["finish_method"]]
        for row in bouts
        if row["fight_date"].year < 2022
    )
    loss = -np.log([row[f"p_{row['outcome']}"] for row in rows]).mean()
    baseline_loss = -np.log(
        [train_counts[row["outcome"]] / train_counts.total() for row in rows]
    ).mean()
    assert loss < baseline_loss * (0.985 if len(rows) >= 10_000 else 1)


def test_tune_and_explain_win_model(result):
    rows = sorted(result("tune_and_explain_win_model"), key=lambda row: row["place"])
    settings, features = (
        [row for row in rows if row["kind"] == kind] for kind in ("setting", "feature")
    )
    losses = [row["log_loss"] for row in settings]
    assert len(settings) > 1 and losses == sorted(losses) and losses[0] < np.log(2)
    assert {row["name"] for row in features} == {
        "market",
        "prior_bouts",
        "debut",
        *METRICS,
    }
    assert features[0]["name"] == "market" and features[0]["loss_increase"] > 0
