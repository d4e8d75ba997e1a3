"""Generate small, low-cardinality test tables with many ties, duplicates, hot keys and nulls."""

import random
from datetime import date, datetime

from boutframe.schemas import TABLE_SCHEMAS

NAMES = ["Unknown Fighter"] * 4 + [
    "Ann Lee",
    "ann lee",
    " Ann  Lee\xa0",
    "Änn",
    "\N{BOXING GLOVE}",
    "ｚ",
    "",
    " ",
]
RUN_TIMES = [
    f"2021-03-{day:02} 09:15:42{fraction}"
    for day in range(1, 33)
    for fraction in ("", ".96")
]

# Each column is sampled from the first entry whose key is a suffix of its name, falling back to its data type.
VALUES = {
    "fighter": NAMES,
    "fighter_a": NAMES,
    "fighter_b": NAMES,
    "res": ["W", "W", "L", "L", "D", "N", "w"],
    "finish_method": [
        "KO/TKO",
        "TKO",
        "TKO - Doctor",
        "Submission",
        "Decision",
        " Decision - Split",
        "-",
    ],
    "finish_time": ["4:35", "04:35:00", "0:00", "--"],
    "time_format": ["3 Rnd (5-5-5)", "No Time Limit", "Unlimited Rnd (10)"],
    "weight_class": [
        "Women's Flyweight Bout",
        "Light Heavyweight Bout",
        "FLYWEIGHT",
        "Plúmaweight",
    ],
    "date_text": [
        "March 05, 2016",
        "March 05, 2016",
        " MAR 5, 2016",
        "May 1, 2009",
        "February 30, 2016",
        "TBA",
    ],
    "card": [
        "Gala Nov 12th 2022",
        "Gala  Oct 22nd 2022",
        "Nov 2 2022",
        " Nov 2 2022",
        "Future Events",
        "TBA",
        "",
    ],
    "odds": ["+150", "-200", " +150\xa0", "- 150", "+1,200", "0", ""],
    "log_line": [
        f"{time}: {count} fights scraped"
        for time in RUN_TIMES
        for count in (0, 0, 0, 12)
    ]
    + ["", "cut"],
    "string": ["a", "a", "a", "b", "B"],
    "int": [0, 0, 1, 2, 3, 7, 40, -1],
    "bigint": [1, 2, 3],
    "double": [0.0, 0.5],
    "date": [date(2020, 1, 1)] * 3
    + [date(2020, 12, 31), date(2021, 1, 1), date(2023, 6, 1)],
    "timestamp_ntz": [datetime(2025, 1, 1), datetime(2025, 1, 2)],
}
NEVER_NULL = {
    "batch_id",
    "cards",
    "dataset",
    "fetched_at",
    "fights",
    "index_url",
    "url",
}


def generate_edge_case_rows(table: str, num_rows: int = 120) -> list[dict]:
    rng = random.Random(table)
    schema = TABLE_SCHEMAS[table]

    def sample_value(name: str, dtype: str):
        choices = next(
            (values for suffix, values in VALUES.items() if name.endswith(suffix)),
            VALUES[dtype],
        )
        return (
            None
            if name not in NEVER_NULL and rng.random() < 0.1
            else rng.choice(choices)
        )

    row_pool = [
        {name: sample_value(name, dtype) for name, dtype in schema.items()}
        for _ in range(num_rows)
    ]
    rows = [dict(row) for row in rng.choices(row_pool, k=num_rows)]
    for i, row in enumerate(rows):
        if table == "fighter_fights":
            row.update(fight_pk=i // 2, side=1 + i % 2)
        elif table != "odds_raw":
            row[next(iter(schema))] = i
    return rows
