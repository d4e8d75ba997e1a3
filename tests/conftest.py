"""Shared fixtures for the Spark session, sample tables and cached job results."""

import os
from functools import cache
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from boutframe.catalog import JOBS
from boutframe.session import (
    MAX_BLOCK_PAIRS,
    MAX_BROADCAST_KEYS,
    MAX_GROUP_ROWS,
    build_session,
)
from boutframe.sources.store import SnapshotTable
from tests.helpers import spark_settings


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:MetaspaceSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("boutframe tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def input_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture(scope="session")
def table(input_dir):
    """Return a cached function that reads a sample table as a list of dicts."""
    return cache(
        lambda table_name: pq.read_table(
            f"{input_dir}/{table_name}.parquet"
        ).to_pylist()
    )


@pytest.fixture(scope="session")
def output_dir(tmp_path_factory):
    """Return a function that maps a job name to the output directory for its run on the sample tables."""
    return cache(lambda job_name: str(tmp_path_factory.mktemp(job_name)))


@pytest.fixture(scope="session")
def result(spark, input_dir, output_dir):
    """Return a function that runs a job on the sample tables and caches its rows, so each job runs once."""

    def run_job(job_name):
        options = (
            {"output_dir": output_dir(job_name)}
            if "output_dir" in signature(JOBS[job_name]).parameters
            else {}
        )
        return JOBS[job_name](spark, input_dir, **options).toArrow().to_pylist()

    return cache(run_job)


@pytest.fixture(scope="session")
def written(spark, result, output_dir):
    """Return a function that reads the rows of a table that a job wrote as a side output."""

    def read_output_table(job_name, table_name):
        result(job_name)
        return (
            SnapshotTable(spark, output_dir(job_name), table_name)
            .read()
            .toArrow()
            .to_pylist()
        )

    return read_output_table


@pytest.fixture
def split_everything(spark):
    """Lower the thresholds so that small inputs exercise the code paths for large tables and skewed keys."""
    with spark_settings(
        spark, {MAX_GROUP_ROWS: 3, MAX_BLOCK_PAIRS: 2_000, MAX_BROADCAST_KEYS: 0}
    ):
        yield
