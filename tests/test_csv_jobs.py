"""Tests comparing the CSV jobs with Python's csv module on the sample tables."""

import csv
import io
from collections import Counter
from datetime import date

from boutframe.schemas import BOUT_COLUMNS, FIGHTER_CSV_COLUMNS, ODDS_COLUMNS
from tests.helpers import assert_same_rows, omit_columns
from tests.naive.pages import decimal, integer

PARSERS = {
    "string": str,
    "int": integer,
    "bigint": lambda text: integer(text, bits=64),
    "double": decimal,
    "date": date.fromisoformat,
}


def accepted_records(files, dataset, columns):
    for file in sorted(
        (file for file in files if file["dataset"] == dataset),
        key=lambda file: file["file_id"],
    ):
        text = (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
        records = [
            [field.strip(" \t") for field in record]
            for record in csv.reader(io.StringIO(text, newline=""))
            if record
        ]
        for record_no, record in enumerate(records[1:], 1):
            if len(record) == len(records[0]):
                raw = {
                    name.lower(): text
                    for name, text in zip(records[0], record, strict=True)
                    if text not in ("", "NA")
                }
                parsed = {
                    name: PARSERS[dtype](raw[name]) if name in raw else None
                    for name, dtype in columns.items()
                }
                yield {"file_id": file["file_id"], "record_no": record_no} | parsed


def test_load_fights_csv(result, table):
    assert_same_rows(
        result("load_fights_csv"),
        accepted_records(table("csv_files"), "fights", BOUT_COLUMNS),
    )


def test_load_fighters_csv(result, table):
    records = list(
        accepted_records(table("csv_files"), "fighters", FIGHTER_CSV_COLUMNS)
    )
    rows_per_bout = Counter((row["file_id"], row["fight_pk"]) for row in records)
    seen = Counter()
    expected = []
    for row in records:
        seen[bout_key := (row["file_id"], row["fight_pk"])] += 1
        if row["fight_pk"] is not None and rows_per_bout[bout_key] == 2:
            expected.append(row | {"side": seen[bout_key]})
    assert_same_rows(result("load_fighters_csv"), expected)


def test_load_odds_csv(result, table):
    deduplicated = {}
    for row in accepted_records(table("csv_files"), "odds", ODDS_COLUMNS):
        deduplicated.setdefault(
            tuple(row[name] for name in ODDS_COLUMNS), row | {"copies": 0}
        )["copies"] += 1
    assert_same_rows(result("load_odds_csv"), deduplicated.values())


def as_read_back(row):
    return {name: None if value in ("", "NA") else value for name, value in row.items()}


def add_record_numbers(rows, *excluded):
    return [
        {"record_no": number} | as_read_back(omit_columns(row, *excluded))
        for number, row in enumerate(rows, 1)
    ]


def test_export_fighters_csv(result, table):
    in_file_order = sorted(
        table("fighter_fights"), key=lambda row: (-row["fight_pk"], row["side"])
    )
    assert_same_rows(
        result("export_fighters_csv"), add_record_numbers(in_file_order, "side"), rel=0
    )


def test_export_history_csv(result, table):
    in_file_order = sorted(table("fights_raw"), key=lambda row: -row["row_id"])
    assert_same_rows(
        result("export_history_csv"),
        add_record_numbers(in_file_order, "row_id", "batch_id"),
        rel=0,
    )


def test_export_odds_csv(result, table):
    assert_same_rows(result("export_odds_csv"), map(as_read_back, table("odds_raw")))
