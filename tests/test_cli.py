"""Test the command-line interface."""

from datetime import date

import pytest

from boutframe.catalog import JOBS
from boutframe.cli import build_parser, main
from boutframe.sources.store import SnapshotTable
from tests.helpers import add_input_file, values


def test_multi_table_job_writes_each_table_to_output_dir(spark, tmp_path):
    lines = [
        "2021-03-07 09:15:42.96: 12 fights scraped",
        "2021-02-30 09:15:42: 1 fights scraped",
        " ",
        None,
    ]
    add_input_file(
        tmp_path,
        "run_log_lines",
        [
            {"line_id": line_id, "index_url": "index", "log_line": line}
            for line_id, line in enumerate(lines)
        ],
    )
    main(["parse_run_log", "--input", str(tmp_path), "--output", str(tmp_path / "out")])
    output_dfs = [
        SnapshotTable(spark, str(tmp_path / "out"), name).read()
        for name in ("logged_runs", "logged_runs_quarantine")
    ]
    assert [values(df, "line_id") for df in output_dfs] == [[(0,)], [(1,)]]


def test_help_shows_description_for_every_job(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_csv_import_feeds_downstream_jobs_in_same_dir(spark, tmp_path):
    lines = [
        "Page,cards,date,fights,fighter_1_Fighter,fighter_1_res,Method,time",
        'index,card,"May 4, 2019",main-event,Ann Lee,L,Submission,4:35',
        'index,card,"May 4, 2019",opener,Ann Lee,W,Decision - Split,5:00',
    ]
    (csv_path := tmp_path / "history.csv").write_text("\n".join(lines))
    tables_dir = str(tmp_path / "tables")
    with pytest.raises(ValueError, match="lacks date_text"):
        main(
            [
                "import_csv",
                "--input",
                str(csv_path),
                "--output",
                tables_dir,
                "--renames",
                "date=referee",
            ]
        )
    main(
        [
            "import_csv",
            "--input",
            str(csv_path),
            "--output",
            tables_dir,
            "--renames",
            "Page=index_url",
        ]
    )
    for job in ("fighter_rows", "prefight_record"):
        main([job, "--input", tables_dir, "--output", tables_dir])
    assert values(
        SnapshotTable(spark, tables_dir, "prefight_record").read(), "fight_pk", "streak"
    ) == [(1, 0), (2, 1)]
    side_1_df = (
        SnapshotTable(spark, tables_dir, "fighter_fights").read().filter("side = 1")
    )
    assert values(
        side_1_df, "fight_pk", "fight_date", "finish_method", "finish_time"
    ) == [
        (1, date(2019, 5, 4), "Decision", "5:00"),
        (2, date(2019, 5, 4), "Submission", "4:35"),
    ]
