"""Backfill an archive from stored pages by replaying its weekly runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutframe.archive import Archive
from boutframe.plans import replay
from boutframe.plans.ingest import to_next_batch
from boutframe.plans.run_log import LINE_FORMAT
from boutframe.schemas import to_ddl
from boutframe.scratch import materialize, releases_steps
from boutframe.sources.store import AppendTable, TextLog


class Backfill:
    """A resumable replay of an archive's weekly runs.

    All pending weeks are planned together, then executed in order. Each run appends a batch if it has bouts, then
    writes a text log line. Both are labelled ``week_<date>_<attempts>``, so the line can be recovered from the batch
    label if the run is interrupted between the two writes.
    """

    def __init__(self, archive: Archive):
        self.archive = archive
        self.log = TextLog(archive.spark, archive.folder, "replay_log_text")
        self.plans = AppendTable(archive.spark, archive.folder, "replay_plans")

    def catch_up(
        self, index_pages: DataFrame, card_pages: DataFrame, fight_pages: DataFrame
    ) -> None:
        """Replay all weekly runs after the last logged one."""
        unlogged_labels = set(self.archive.history.labels()) - set(self.log.labels())
        for label in sorted(
            label for label in unlogged_labels if label.startswith("week_")
        ):
            self._log_run(label)
        last_run_date = (
            date.fromisoformat(label.split("_")[1])
            if (label := self.log.last_label())
            else date.min
        )
        if run_dates := [
            d
            for d in replay.get_run_dates(index_pages, card_pages, fight_pages)
            if d > last_run_date
        ]:
            self._make_runs(run_dates, index_pages, card_pages, fight_pages)

    def added_bouts(self) -> DataFrame:
        """Return all backfilled bouts with their ``run_date``. Call only after :meth:`catch_up` completes."""
        if not self.plans.exists():
            return self.archive.spark.createDataFrame(
                [], to_ddl(replay.REPLAYED_COLUMNS)
            )
        # Each plan was executed only up to the start date of the next plan (exclusive).
        end_dates = F.lit([*self.plans.labels()[1:], str(date.max)])
        return (
            self.plans.read()
            .filter(F.col("run_date") < end_dates[F.col("plan_no")].cast("date"))
            .drop("plan_no")
        )

    @releases_steps
    def _make_runs(self, run_dates: Sequence[date], *page_tables: DataFrame) -> None:
        history = self.archive.history
        index = self.archive.index
        plan = replay.replay_runs(*page_tables, index.cards(), run_dates)
        bouts = self.plans.append(
            plan.bouts.withColumn("plan_no", F.lit(len(self.plans.labels()))),
            str(run_dates[0]),
        )
        attempts_by_date = dict(plan.attempts.collect())
        max_ids = index.catch_up()
        batch_dates = sorted(
            run_date for (run_date,) in bouts.select("run_date").distinct().collect()
        )
        batch_no = F.array_position(
            F.lit(batch_dates).cast("array<date>"), F.col("run_date")
        )
        batches = materialize(to_next_batch(bouts, max_ids, batch_no=batch_no))
        for run_date in run_dates:
            label = f"week_{run_date}_{attempts_by_date.get(run_date, 0)}"
            if run_date in batch_dates:
                history.append(
                    batches.filter(
                        F.col("batch_id")
                        == max_ids.batch_id + batch_dates.index(run_date) + 1
                    ),
                    label,
                )
            self._log_run(label)
        index.catch_up()

    def _log_run(self, label: str) -> None:
        _, run_date, attempts = label.split("_")
        self.log.append(LINE_FORMAT % (f"{run_date} 23:59:59", int(attempts)), label)
