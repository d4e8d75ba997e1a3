"""Command-line entry point that runs one corpus job on a directory of tables."""

from boutframe.catalog import discover_jobs
from boutframe.cli import main
from boutframe.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
