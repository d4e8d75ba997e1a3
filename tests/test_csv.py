"""Tests for CSV read and write edge cases, using synthetic malformed files."""

import csv
import io
import random
import re

from boutframe.plans.deliveries import assign_sides
from boutframe.sources.csv_export import read_numbered_csv, write_csv
from boutframe.sources.csv_reader import write_text_files, read_csv_folder
from tests.helpers import spark_settings, values

COLUMNS = {"name": "string", "count": "int"}


def load(spark, folder, files, columns=COLUMNS):
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return read_csv_folder(spark, str(folder), columns)


def test_handles_header_drift_and_quarantines_malformed_records(spark, tmp_path):
    files = {
        "a": '\N{BYTE ORDER MARK}COUNT,extra,Name\r\n1,x,"Lee, ""Ann""\r\n\r\nJr."\r\n'
        '\r\n2,x\r\n1.5,x, "NA" \r\n3,x,C:\\',
        "b": '\nname\n5\'9" tall\n""\ntoo,long\n"never closed\nkept\n\n""\n"",""',
        "c": "",
        "d": "name,count\n",
    }
    valid_df, quarantine_df = load(spark, tmp_path, files)
    assert values(valid_df, "file_name", "record_no", "name", "count") == [
        ("a", 1, 'Lee, "Ann"\r\n\r\nJr.', 1),
        ("a", 3, None, None),
        ("a", 4, "C:\\", 3),
        ("b", 1, "5'9\" tall", None),
        ("b", 2, None, None),
        ("b", 5, "kept", None),
        ("b", 6, None, None),
    ]
    assert values(quarantine_df, "file_name", "record_no", "record") == [
        ("a", 2, "2,x"),
        ("b", 3, "too,long"),
        ("b", 4, '"never closed'),
        ("b", 7, '"",""'),
    ]


def test_unclosed_quote_does_not_affect_other_records(
    spark, tmp_path, split_everything
):
    lines = [
        "name,count",
        '"two\nlines",1',
        '"cut o',
        *(f"name,{number}" for number in range(3, 5003)),
    ]
    valid_df, quarantine_df = load(spark, tmp_path, {"a": "\n".join(lines)})
    assert values(valid_df, "record_no", "count") == [
        (number, number) for number in (1, *range(3, 5003))
    ]
    assert values(quarantine_df, "record_no", "record", "reason") == [
        (2, '"cut o', "open_quote")
    ]


def test_truncated_record_is_not_closed_by_a_later_quote(
    spark, tmp_path, split_everything
):
    prefix = [
        "name,count",
        '"two\nlines",1',
        '"cut o',
        *(f"name,{number}" for number in range(3, 5002)),
    ]
    endings = {
        "quoted": '"Lee, Ann",5002',
        "comma_first": '", Ann",5002',
        "line_break": '"Lee\r\nAnn",5002\r\n',
        "cut_twice": '"cut again\nname,5003',
        "too_long": 'name",5002,extra\nname,5003',
    }
    valid_df, quarantine_df = load(
        spark,
        tmp_path,
        {name: "\n".join([*prefix, end]) for name, end in endings.items()},
    )
    assert valid_df.filter("record_no != count").isEmpty()
    assert values(valid_df.groupBy("file_name").count(), "count") == [(5001,)] * len(
        endings
    )
    assert values(quarantine_df, "record_no", "record", "reason") == [
        *[(2, '"cut o', "open_quote")] * len(endings),
        (5002, '"cut again', "open_quote"),
        (5002, 'name",5002,extra', "field_count"),
    ]


def test_multiline_record_with_extra_field_is_quarantined_once(spark, tmp_path):
    text = '"extra\nheading",name,count\nx,"Ann\nLee",1,surplus\nx,"Bea\nx,y,z\nCruz",2'
    valid_df, quarantine_df = load(spark, tmp_path, {"a": text})
    assert values(valid_df, "record_no", "name") == [(2, "Bea\nx,y,z\nCruz")]
    assert values(quarantine_df, "record_no", "record", "reason") == [
        (1, 'x,"Ann\nLee",1,surplus', "field_count")
    ]


def naive_parse_records(lines, num_fields):
    """Yield records, joining a line with an unclosed quote to the lines that follow it.

    If that fails, yield the line on its own and backtrack to the next one.
    """

    def count_fields(text):
        first, *rest = csv.reader(io.StringIO(f"{text}\nnext"))
        return len(first) if rest else None

    def is_valid_record(line):
        return (
            re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', f"{line},")
            and count_fields(line) == num_fields
        )

    while lines:
        num_lines = next(
            (
                n
                for n in range(1, len(lines) + 1)
                if count_fields("\n".join(lines[:n])) is not None
            ),
            1,
        )
        record, tail = "\n".join(lines[:num_lines]), lines[1:num_lines]
        is_malformed = any(re.match(r'([^"]|"")*+"[^,]', line) for line in tail) or any(
            map(is_valid_record, tail[-1:])
        )
        if (
            is_malformed
            or count_fields(record) != num_fields
            and any(map(is_valid_record, tail))
        ):
            record, num_lines = lines[0], 1
        if record:
            yield record
        lines = lines[num_lines:]


def test_random_quotes_match_backtracking_reference_parser(
    spark, tmp_path, split_everything
):
    rng = random.Random(1)
    lines = ["".join(rng.choices('a,""', k=rng.randint(0, 4))) for _ in range(1500)]
    valid_df, quarantine_df = load(
        spark, tmp_path, {"a": "\n".join(["name,count", *lines])}
    )
    actual = sorted(
        values(valid_df, "record_no", "record")
        + values(quarantine_df, "record_no", "record")
    )
    assert actual == list(enumerate(naive_parse_records(lines, 2), 1))


def test_reads_large_file_across_multiple_partitions(spark, tmp_path, split_everything):
    rng, buffer = random.Random(0), io.StringIO()
    records = [
        ("".join(rng.choices('ab,"\n', k=rng.randint(1, 12))), number)
        for number in range(1, 2000)
    ]
    records.append(('long "field" ' * 20_000 + "end", 2000))
    csv.writer(buffer).writerows([COLUMNS, *records])
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        valid_df, quarantine_df = load(
            spark, tmp_path, {"large.csv": buffer.getvalue()}
        )
    assert values(valid_df, "record_no", "name", "count") == [
        (number, name, number) for name, number in records
    ]
    assert quarantine_df.isEmpty()


def test_sides_follow_record_order_within_each_file(spark, tmp_path):
    files = {"a": "fight_pk\n7\n8\n9\n7\n9\n9\nNA\nNA\n", "b": "fight_pk\n8\n"}
    valid_df, quarantine_df = assign_sides(
        load(spark, tmp_path, files, {"fight_pk": "bigint"})
    )
    assert values(valid_df, "record_no", "fight_pk", "side") == [(1, 7, 1), (4, 7, 2)]
    assert values(quarantine_df, "reason") == [("no_key",)] * 2 + [("unpaired",)] * 5


def test_write_text_files_preserves_exact_bytes(spark, tmp_path):
    files = {"1.csv": "a,é\r\nno line end", "2.csv": ""}
    folder = tmp_path / "new folder"
    write_text_files(
        spark.createDataFrame(list(files.items()), "file_name string, text string"),
        str(folder),
    )
    assert {file.name: file.read_bytes().decode() for file in folder.iterdir()} == files


def test_export_round_trip_preserves_order_and_values(spark, tmp_path):
    names = [
        " padded ",
        'a "b", c',
        '"',
        "line\nbreak",
        "line\r\nbreak",
        "return\r",
        "back\\",
        '\\"',
        "#4:35",
        "名",
        " ",
        " NA",
    ]
    written = [*names, None, "", "NA"]
    df = spark.createDataFrame(
        [(name, number) for number, name in enumerate(written, 1)],
        "name string, count int",
    )
    write_csv(
        df.repartitionByRange(3, "count").sortWithinPartitions("count"),
        str(tmp_path / "export"),
    )
    actual = values(
        read_numbered_csv(spark, str(tmp_path / "export"), COLUMNS),
        "record_no",
        "count",
        "name",
    )
    assert actual == [
        (number, number, name)
        for number, name in enumerate([*names, None, None, None], 1)
    ]
