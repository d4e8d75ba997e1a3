"""Reference implementations of the rating models using dense matrices and plain loops."""

from collections import Counter, defaultdict

import numpy as np


def _known(bouts, allowed_results):
    return [
        bout
        for bout in bouts
        if bout["res_a"] in allowed_results
        and len({bout["fighter_a"], bout["fighter_b"]} - {None, "Unknown Fighter"}) == 2
    ]


def _win_matrix(bouts):
    """Return the fighter names and a matrix of win counts indexed by [winner, loser]."""
    pairs = [
        (bout["fighter_a"], bout["fighter_b"])[:: 1 if bout["res_a"] == "W" else -1]
        for bout in _known(bouts, ("W", "L"))
    ]
    index_by_name = {
        name: i for i, name in enumerate({name for pair in pairs for name in pair})
    }
    wins = np.zeros((len(index_by_name), len(index_by_name)))
    for winner, loser in pairs:
        wins[index_by_name[winner], index_by_name[loser]] += 1
    return list(index_by_name), wins


def season_elo(bouts):
    scores = {"W": 1, "D": 0.5, "L": 0}
    dated_bouts = [bout for bout in _known(bouts, scores) if bout["fight_date"]]
    ratings, rows = defaultdict(lambda: 1500.0), []
    for season in sorted({bout["fight_date"].year for bout in dated_bouts}):
        bout_counts, deltas = Counter(), Counter()
        for bout in (bout for bout in dated_bouts if bout["fight_date"].year == season):
            a = bout["fighter_a"]
            b = bout["fighter_b"]
            score = scores[bout["res_a"]]
            for fighter, opponent, actual_score in ((a, b, score), (b, a, 1 - score)):
                bout_counts[fighter] += 1
                deltas[fighter] += 32 * (
                    actual_score
                    - 1 / (1 + 10 ** ((ratings[opponent] - ratings[fighter]) / 400))
                )
        for name, count in bout_counts.items():
            rating_before, ratings[name] = ratings[name], ratings[name] + deltas[name]
            rows.append(
                {
                    "fighter": name,
                    "season": season,
                    "bouts": count,
                    "rating_before": rating_before,
                    "rating_after": ratings[name],
                }
            )
    return rows


def bradley_terry(bouts):
    """Fit a Bradley-Terry model using Newton's method on the log strengths."""
    names, wins = _win_matrix(bouts)
    bout_counts, log_strengths = wins + wins.T, np.zeros(len(names))
    while True:
        p_win = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        p_anchor_win = 1 / (1 + np.exp(-log_strengths))
        gradient = (
            wins.sum(axis=1) + 1 - 2 * p_anchor_win - (bout_counts * p_win).sum(axis=1)
        )
        if np.abs(gradient).max() < 1e-8:
            break
        curvature = bout_counts * p_win * (1 - p_win)
        step = np.linalg.solve(
            np.diag(curvature.sum(axis=1) + 2 * p_anchor_win * (1 - p_anchor_win))
            - curvature,
            gradient,
        )
        log_strengths += step / max(1, np.abs(step).max())
    return [
        {
            "fighter": name,
            "bouts": int(bout_counts[i].sum()),
            "wins": int(wins[i].sum()),
            "strength": float(np.exp(log_strengths[i])),
        }
        for i, name in enumerate(names)
    ]


def win_graph_rank(bouts):
    names, wins = _win_matrix(bouts)
    num_fighters = len(names)
    losses = wins.sum(axis=0)
    transitions = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / num_fighters)
    scores = np.linalg.solve(
        np.eye(num_fighters) - 0.85 * transitions,
        np.full(num_fighters, 0.15 / num_fighters),
    )
    return [
        {
            "fighter": name,
            "wins": int(wins[i].sum()),
            "losses": int(losses[i]),
            "score": float(scores[i]),
        }
        for i, name in enumerate(names)
    ]
