"""Reference implementations of edit distance (dynamic programming) and odds matching (brute force)."""

import calendar
import re
from collections import defaultdict
from datetime import date

import numpy as np

from tests.naive.pages import integer

MONTHS = {
    name.lower(): month
    for names in (calendar.month_name, calendar.month_abbr)
    for month, name in enumerate(names)
}


def edit_distance(a, b, swaps=True):
    cost = [
        [max(i, j) if min(i, j) == 0 else 0 for j in range(len(b) + 1)]
        for i in range(len(a) + 1)
    ]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost[i][j] = min(
                cost[i - 1][j] + 1,
                cost[i][j - 1] + 1,
                cost[i - 1][j - 1] + (a[i - 1] != b[j - 1]),
            )
            if (
                swaps
                and i > 1
                and j > 1
                and a[i - 1] == b[j - 2]
                and a[i - 2] == b[j - 1]
            ):
                cost[i][j] = min(cost[i][j], cost[i - 2][j - 2] + 1)
    return cost[-1][-1]


def find_fuzzy_matches(left_texts, right_texts, swaps=True, limit=2):
    """Map each left text to the right texts within ``limit`` edits and their edit distances.

    Pairs whose character counts already rule out a match skip the edit distance computation.
    """

    def count_chars(text):
        return np.bincount(
            np.array([ord(char) % 32 for char in text], dtype=int), minlength=32
        ).astype(np.int16)

    right_texts = sorted(set(right_texts) - {None})
    right_counts = np.array([count_chars(text) for text in right_texts]).reshape(-1, 32)
    matches = defaultdict(dict)
    for left in set(left_texts) - {None}:
        for i in np.flatnonzero(
            np.abs(right_counts - count_chars(left)).sum(axis=1) <= 2 * limit
        ):
            if (
                distance := (
                    0
                    if left == right_texts[i]
                    else edit_distance(left, right_texts[i], swaps)
                )
            ) <= limit:
                matches[left][right_texts[i]] = distance
    return matches


def key(fighter_a, fighter_b):
    return (
        None if fighter_a is None or fighter_b is None else f"{fighter_a} {fighter_b}"
    )


def parse_price(text):
    return integer(text and text.replace("+", "", 1))


def bouts(fighter_fights):
    side_2_by_fight = {
        row["fight_pk"]: row for row in fighter_fights if row["side"] == 2
    }
    return [
        {
            "fight_pk": a["fight_pk"],
            "fight_date": a["fight_date"],
            "fighter_a": a["fighter"],
            "fighter_b": b["fighter"],
            "res_a": a["res"],
        }
        for a in fighter_fights
        if a["side"] == 1 and (b := side_2_by_fight.get(a["fight_pk"]))
    ]


def clean_listings(odds_raw, ordinal_suffixes="th"):
    cleaned = []
    for row in odds_raw:
        if row["card"] in (None, "Future Events"):
            continue
        tokens = row["card"].split(" ")
        date_match = re.fullmatch(
            rf"(\w+) (\d\d?)(?:{ordinal_suffixes})? (\d{{4}})", " ".join(tokens[-3:])
        )
        try:
            odds_date = date_match and date(
                int(date_match[3]), MONTHS[date_match[1].lower()], int(date_match[2])
            )
        except (KeyError, ValueError):
            odds_date = None
        prices = {
            name: parse_price(row[name])
            for name in ("fighter_a_odds", "fighter_b_odds")
        }
        cleaned.append(
            row
            | prices
            | {
                "card": " ".join(tokens[:-3]) if len(tokens) > 3 else None,
                "odds_date": odds_date,
            }
        )
    return cleaned


def candidates(all_bouts, all_listings, limit=2):
    """Map each ``fight_pk`` to its fuzzy-matched listings, with ``odds_matchup`` and ``distance`` added."""
    listings_by_key = defaultdict(list)
    for listing in all_listings:
        listings_by_key[key(listing["fighter_a"], listing["fighter_b"])].append(listing)
    join_keys = {
        bout["fight_pk"]: key(bout["fighter_a"], bout["fighter_b"])
        for bout in all_bouts
    }
    matches = find_fuzzy_matches(join_keys.values(), listings_by_key, limit=limit)
    return {
        fight_pk: [
            listing | {"odds_matchup": odds_matchup, "distance": distance}
            for odds_matchup, distance in matches[matchup].items()
            for listing in listings_by_key[odds_matchup]
        ]
        for fight_pk, matchup in join_keys.items()
    }


def best_matches(all_bouts, odds_raw):
    valid_listings = [
        row
        for row in clean_listings(odds_raw, "st|nd|rd|th")
        if min(abs(row[f"fighter_{side}_odds"] or 0) for side in "ab") >= 100
    ]
    column_swaps = {
        "fighter_a": "fighter_b",
        "fighter_b": "fighter_a",
        "fighter_a_odds": "fighter_b_odds",
        "fighter_b_odds": "fighter_a_odds",
    }
    mirrored = [
        {column_swaps.get(name, name): value for name, value in row.items()}
        | {"mirrored": True}
        for row in valid_listings
    ]
    candidates_by_fight = candidates(
        all_bouts, [row | {"mirrored": False} for row in valid_listings] + mirrored
    )
    matches = []
    for bout in all_bouts:
        same_date_candidates = [
            (
                row["distance"],
                row["mirrored"],
                row["fighter_a_odds"],
                row["fighter_b_odds"],
            )
            for row in candidates_by_fight[bout["fight_pk"]]
            if row["odds_date"] and row["odds_date"] == bout["fight_date"]
        ]
        best = min(same_date_candidates, default=[None] * 4)
        matches.append(
            bout
            | dict(
                zip(
                    ("distance", "mirrored", "fighter_a_ml", "fighter_b_ml"),
                    best,
                    strict=True,
                )
            )
        )
    return matches
