"""Data quality checks on the history, stored pages and run logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.archive import Archive
from boutframe.functions.odds import ODDS_SITE
from boutframe.plans import quality, run_log, site_health
from boutframe.schemas import PAGE_KINDS
from boutframe.scratch import resolve_output_dir
from boutframe.sources.store import publish_snapshots
from boutframe.sources.tables import (
    read_repartitioned_pages,
    read_page_stores,
    read_table,
)


def history_violations(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the rule violations of each stored bout, and also write a violation count per rule."""
    output_dir = resolve_output_dir(spark, output_dir)
    violations = publish_snapshots(
        output_dir,
        violations=quality.find_rule_violations(
            read_table(spark, input_dir, "fights_raw")
        ),
    )
    publish_snapshots(
        output_dir,
        violation_counts=violations.groupBy("rule_name").agg(
            F.count("*").alias("bouts")
        ),
    )
    return violations


def round_total_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the statistics on current fight pages whose per-round values do not sum to the bout total."""
    return quality.round_total_mismatches(
        read_repartitioned_pages(spark, input_dir, "fight_pages")
    )


def fight_page_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the results and statistics that changed between successive fetches of the same fight page."""
    return quality.find_page_revisions(
        read_repartitioned_pages(spark, input_dir, "fight_pages")
    )


def page_lookup(
    spark: SparkSession, input_dir: str, site: str = ODDS_SITE
) -> DataFrame:
    """Resolve every link on the current pages against the page store, to find what a backfill would need to fetch."""
    return site_health.resolve_links(read_page_stores(spark, input_dir), site)


def selector_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the monthly hit rate of each page element used in extraction, to identify when a layout changed."""
    return site_health.compute_part_hit_rates(
        {
            kind: read_repartitioned_pages(spark, input_dir, f"{kind}_pages")
            for kind in PAGE_KINDS
        }
    )


def parse_run_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse text logs of weekly runs into a table with the gap since the previous run, and quarantine invalid lines."""
    lines = read_table(spark, input_dir, "run_log_lines")
    runs = run_log.with_gap_days(run_log.logged_runs(lines))
    return publish_snapshots(
        output_dir,
        logged_runs=runs,
        logged_runs_quarantine=run_log.find_invalid_lines(lines),
    )


def idle_run_streaks(
    spark: SparkSession, input_dir: str, min_runs: int = 3
) -> DataFrame:
    """Find streaks of consecutive runs that attempted nothing, which may mean that a selector has stopped matching.

    Runs are read from the text logs, and from the archive's run log if the input directory has one.
    """
    archive_log = Archive(spark, input_dir).run_log
    runs = run_log.logged_runs(
        read_table(spark, input_dir, "run_log_lines", missing_ok=archive_log.exists())
    )
    if archive_log.exists():
        runs = runs.unionByName(
            archive_log.read().withColumnRenamed("finished_at", "run_at"),
            allowMissingColumns=True,
        )
    return run_log.find_idle_streaks(runs, min_runs)
