"""Run a job on a folder of tables."""

import argparse
import inspect
from collections.abc import Sequence

from boutframe.catalog import JOBS, JobRegistry
from boutframe.session import TABLE_VERSION, build_session
from boutframe.sources.store import publish_snapshots


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, **common_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", **common_kwargs)
    else:
        parser.add_argument(
            flag,
            type=int if parameter.annotation == int | None else type(default),
            **common_kwargs,
        )


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and an option for each of the job's keyword arguments."""
    parser = argparse.ArgumentParser(prog="boutframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", required=True, help="the folder of the output tables"
        )
        command.add_argument(
            "--table-version",
            choices=("delivered", "stored"),
            help="if the input has a table twice",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name not in ("spark", "input_dir", "output_dir"):
                _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    input_dir = options.pop("input")
    output_dir = options.pop("output")
    job = jobs[name]
    spark = build_session(f"boutframe {name}")
    if version := options.pop("table_version"):
        spark.conf.set(TABLE_VERSION, version)
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = publish_snapshots(
            output_dir, **{name: job(spark, input_dir, **options)}
        )
    print(f"{name}: {result.count()} rows; tables are in {output_dir}")
