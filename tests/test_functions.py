"""Tests comparing column expressions with hand-computed values. The malformed inputs are synthetic."""

import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from boutframe.functions import bouts, dates, distance, odds, text
from tests.naive.matching import edit_distance

NBSP = "\N{NO-BREAK SPACE}"

CASES = {
    "trim": (
        text.trim,
        {f"{NBSP}\t a  b\n\N{IDEOGRAPHIC SPACE}": "a  b", " ": "", "à ": "à"},
    ),
    "squish": (text.squish, {f" a {NBSP}\n b ": "a b"}),
    "one_line": (text.one_line, {" a\nb \n": "ab"}),
    "after": (
        lambda value: text.substring_after(value, "."),
        {"a.b.c": "b.c", "a.": "", "abc": None},
    ),
    "split_tail": (
        lambda value: F.array(*text.split_tail(value, 3)),
        {
            "a b c d e": ["a b", "c d e"],
            "c d e": [None, "c d e"],
            " c d e": ["", "c d e"],
            "a b c ": ["a", "b c "],
        },
    ),
    "to_integer": (
        text.to_integer,
        {
            "+7": 7,
            "-007": -7,
            "2147483648": None,
            "1.0": None,
            " 1": None,
            "1\n": None,
            "٣": None,
            "": None,
        },
    ),
    "to_decimal": (
        text.to_decimal,
        {"1.": 1.0, "-.5": -0.5, "1e-4": 0.0001, "NaN": None, "1d": None, ".": None},
    ),
    "parse_long_date": (
        dates.parse_long_date,
        dict.fromkeys(
            ["March 5, 2016", "mar 05, 2016", f"{NBSP}MARCH 5, 2016\n"],
            date(2016, 3, 5),
        )
        | dict.fromkeys(
            [
                "February 30, 2016",
                "Sept 5, 2016",
                "March 5 2016",
                "March 5, 16",
                "2016-03-05",
                "TBA",
            ]
        ),
    ),
    "parse_ordinal_date": (
        dates.parse_ordinal_date,
        {"Nov 12th 2022": date(2022, 11, 12), "NOVEMBER 2 2022": date(2022, 11, 2)}
        | dict.fromkeys(
            ["Oct 22nd 2022", "Nov 12TH 2022", "Nov 31 2022", "Nov 12th 2022 "]
        ),
    ),
    "all_ordinals": (
        lambda value: dates.parse_ordinal_date(value, True),
        {"Oct 22nd 2022": date(2022, 10, 22)},
    ),
    "parse_iso_date": (
        dates.parse_iso_date,
        {"2016-02-29": date(2016, 2, 29), "2015-02-29": None, "2016-02": None},
    ),
    "clock_seconds": (
        dates.clock_seconds,
        {
            "4:35": 275,
            "04:35:00": 275,
            "5:00": 300,
            "4:35:10": None,
            "4:75": None,
            "--": None,
        },
    ),
    "parse_landed_of": (
        lambda value: F.array(*bouts.parse_landed_of(value)),
        {
            "12 of 30": [12, 30],
            "12  of  30": [12, 30],
            "12": [12, None],
            "1 of 2 of 3": [1, None],
            "--": [None, None],
        },
    ),
    "parse_percent": (
        bouts.parse_percent,
        {"57%": 57 * 0.01, "12.5 %": 0.125, "5%%": None, "1e999%": None, "---": None},
    ),
    "method_family": (
        bouts.method_family,
        {"KO/TKO": "KO/TKO", "TKO - Doctor's Stoppage": "TKO"},
    ),
    "opposite_result": (
        bouts.opposite_result,
        {"W": "L", "L": "W", "D": "D", "N": "D", None: "D"},
    ),
    "win_label": (bouts.win_label, {"W": 1, "L": 0, "D": 0, "w": 0, None: None}),
    "scheduled_rounds": (
        lambda value: bouts.scheduled_rounds(value, F.lit(2)),
        {"5 Rnd (5-5-5-5-5)": 5, "No Time Limit": 2, "Unlimited Rnd (10)": 1, None: 2},
    ),
    "division": (
        bouts.division,
        {
            "Women's Flyweight Bout": "Women_Flyweight",
            "Light Heavyweight Bout": "Men_Heavyweight",
        }
        | {
            "Plúmaweight Bout": "Men_Plúmaweight",
            "women's flyweight bout": "Men_flyweight",
        }
        | dict.fromkeys(
            ["Open Weight Bout", "FLYWEIGHT BOUT", "a weight", "x" * 50_000, None],
            "Men_Catchweight",
        ),
    ),
    "fine_division": (
        lambda value: bouts.division(value, keep_light_heavyweight=True),
        {
            "Light Heavyweight Bout": "Men_Light Heavyweight",
            "Light Flyweight": "Men_Flyweight",
        }
        | dict.fromkeys(
            ["Light  Heavyweight", "Heavyweight or Light Heavyweight"],
            "Men_Heavyweight",
        ),
    ),
    "parse_moneyline": (
        odds.parse_moneyline,
        {"+150": 150, "+ 150": 150, f" -200{NBSP}": -200}
        | dict.fromkeys(["n/a", "+1,200", "- 150", "\N{MINUS SIGN}150", ""]),
    ),
    "implied_chance": (
        lambda value: odds.implied_chance(value.cast("int")),
        {"150": 0.4, "-300": 0.75, "100": 0.5},
    ),
    "payout": (lambda value: odds.payout(value.cast("int")), {"150": 1.5, "-200": 0.5}),
    "search_url": (
        odds.search_url,
        {f" Ann {NBSP}D'Lee ": "https://odds.example/search?query=Ann+D'Lee"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_unary_string_function(spark, name):
    function, expected = CASES[name]
    df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("value"))
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_accuracy_handles_zero_attempts_and_nulls(spark):
    cases = {(0, 0): 0.0, (1, 4): 0.25, (1, 0): None, (None, 4): None, (0, None): None}
    actual_df = spark.range(1).select(
        *(
            bouts.accuracy(*(F.lit(count).cast("int") for count in pair))
            for pair in cases
        )
    )
    assert list(actual_df.first()) == list(cases.values())


def test_edit_distances_match_reference(spark):
    letters = "ab\N{BOXING GLOVE}"
    short_words = [
        "".join(word) for length in range(5) for word in product(letters, repeat=length)
    ]
    rng = random.Random(0)
    long_pairs = [
        tuple("".join(rng.choices(letters, k=rng.randint(5, 7))) for _ in "ab")
        for _ in range(10_000)
    ]
    df = spark.createDataFrame(
        [*product(short_words, short_words), *long_pairs], "a string, b string"
    )
    hamming_distance = F.bit_count(
        distance.character_parity_bitmap(df.a).bitwiseXOR(
            distance.character_parity_bitmap(df.b)
        )
    )
    actual_df = df.select(
        "a",
        "b",
        distance.osa_distance(df.a, df.b),
        distance.levenshtein_distance(df.a, df.b),
        hamming_distance,
    )
    for a, b, osa, levenshtein, differing_bits in actual_df.collect():
        exact = edit_distance(a, b), edit_distance(a, b, swaps=False)
        assert (osa, levenshtein) == tuple(
            edits if edits <= 2 else None for edits in exact
        ), (a, b)
        assert differing_bits <= 2 * exact[0]


@pytest.mark.parametrize("limit", [0, 1, 3, 5])
def test_banded_distance_matches_reference_across_limits(spark, limit):
    rng = random.Random(limit)
    letters = "abc\N{BOXING GLOVE}"
    pairs = [
        ["".join(rng.choices(letters, k=rng.randint(0, 9))) for _ in "ab"]
        for _ in range(3_000)
    ]
    df = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    distance_cols = (
        function(df.a, df.b, limit)
        for function in (distance.osa_distance, distance.banded_osa_distance)
    )
    for a, b, *actual in df.select("a", "b", *distance_cols).collect():
        assert (
            actual == [edits if (edits := edit_distance(a, b)) <= limit else None] * 2
        ), (a, b)
