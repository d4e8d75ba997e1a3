"""Manage the append-only raw bout history and its derived tables in a single output folder.

Every step is safe to rerun after an interruption. The history is the source of truth for progress. The card index
and each derived table are labelled with the history version they were built from.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boutframe.functions.dates import utc_now
from boutframe.functions.distance import MAX_DISTANCE
from boutframe.parallel import run_in_parallel
from boutframe.plans import cleaning, ingest, model_tables, odds_pages, run_log
from boutframe.plans.page_store import Pages
from boutframe.scratch import materialize
from boutframe.sources.csv_export import write_fighters_csv
from boutframe.sources.keyed_pages import KeyedPages
from boutframe.sources.store import (
    AppendTable,
    ExportFolder,
    MergeTable,
    SnapshotTable,
    TextLog,
    files_version,
    fingerprint,
    last_write_wins,
    publish_snapshots,
)
from boutframe.sources.tables import read_table, get_stored_table


class CardIndex:
    """Index of ingested cards and maximum IDs, used to avoid scanning the history during ingestion.

    Each write's label records the number of history appends indexed and their maximum IDs. If the index falls
    behind after an interrupted run or an external append, it first reads only the missing appends.
    """

    _LABEL = re.compile(r"appends([0-9]+)_row(-?[0-9]+)_batch(-?[0-9]+)")

    def __init__(self, history: AppendTable, output_dir: str):
        self.history = history
        self.table = AppendTable(
            history.spark, output_dir, "seen_cards", {"cards": "string"}
        )

    def cards(self) -> DataFrame:
        """Return all cards with a stored bout. Cards that received more bouts later appear more than once."""
        self.catch_up()
        return self.table.read()

    def catch_up(self) -> ingest.MaxIds:
        """Index any new appends and return the history's maximum row and batch IDs."""
        label_match = self._LABEL.fullmatch(self.table.last_label() or "")
        num_indexed, row_id, batch_id = (
            map(int, label_match.groups()) if label_match else (0, 0, 0)
        )
        if num_indexed > (num_appends := len(self.history.labels())):
            raise RuntimeError(
                f"{self.table.path} covers appends that the history has lost. Remove it to rebuild it."
            )
        if num_indexed < num_appends:
            new_rows = self.history.read(skip=num_indexed)
            max_row_id, max_batch_id = new_rows.agg(
                F.max("row_id"), F.max("batch_id")
            ).first()
            row_id = max(row_id, max_row_id or 0)
            batch_id = max(batch_id, max_batch_id or 0)
            self.table.append(
                new_rows.select("cards").distinct(),
                f"appends{num_appends}_row{row_id}_batch{batch_id}",
            )
        return ingest.MaxIds(row_id, batch_id)


class Archive:
    """A persisted bout history and its related tables."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir
        self.history = get_stored_table(spark, output_dir, "fights_raw")
        self.index = CardIndex(self.history, output_dir)
        self.rejects = MergeTable(
            spark, output_dir, "ingest_rejects", last_write_wins("stage", "url")
        )
        self.run_log = AppendTable(spark, output_dir, "run_log")
        self.run_log_text = TextLog(spark, output_dir, "run_log_text")
        self.run_counts = SnapshotTable(spark, output_dir, "run_counts")
        self.fighters = get_stored_table(spark, output_dir, "fighter_fights")
        self.fighters_csv = ExportFolder(spark, output_dir, "fighter_fights_csv")
        self.odds = get_stored_table(spark, output_dir, "odds_raw")
        self.model_table = SnapshotTable(spark, output_dir, "model_table")

    def start_from(self, history: DataFrame) -> None:
        """Seed the archive with an existing history, unless it already has one."""
        if not self.history.exists():
            self.history.append(history, "start")

    def pages(self, input_dir: str, *kinds: str) -> list[Pages]:
        """Return the input pages of each kind, updating and using the URL-keyed store where one exists."""
        stores = [KeyedPages(self.spark, self.folder, kind) for kind in kinds]
        return [
            store.lookup(input_dir) or read_table(self.spark, input_dir, store.name)
            for store in stores
        ]

    def added_bouts(self) -> DataFrame:
        """Return all history rows appended after the initial load."""
        return self.history.read(skip=1)

    def add(self, result: ingest.IngestResult) -> None:
        """Upsert new rejects and append any bouts as the next batch."""
        self._add_rejects(result.rejects)
        if not result.bouts.isEmpty():
            self.add_bouts(result.bouts)

    def add_bouts(
        self, bouts: DataFrame, label: str = "", oldest_first: Sequence[Column] = ()
    ) -> None:
        """Append bouts to the history as the next batch and update the card index."""
        self.history.append(
            ingest.to_next_batch(bouts, self.index.catch_up(), oldest_first), label
        )
        self.index.catch_up()

    def compact(self) -> None:
        """Compact the history, verifying that every batch is complete in the new files, then compact the index."""
        self.history.compact(check_by=["batch_id"])
        self.index.catch_up()
        if len(self.index.table.folders()) > 1:
            self.index.table.compact()

    def run(
        self,
        result: ingest.IngestResult,
        counts: DataFrame,
        batch_label: str = "",
        rebuild: Callable[[], object] | None = None,
    ) -> None:
        """:meth:`add` an ingest result, ``rebuild`` downstream tables, and log the run exactly once.

        Counts cannot be recomputed once the bouts are in the history, so they are persisted first. A restart
        with nothing left to append logs the persisted counts. A replayed micro-batch whose ``batch_label`` is
        already logged does not count as a new run.
        """
        was_interrupted = self._run_label() in self.history.labels()
        is_logged = False
        if result.bouts.isEmpty():
            self._add_rejects(result.rejects)
            if was_interrupted:
                counts = self.run_counts.read()
            else:
                is_logged = bool(batch_label) and batch_label in self.run_log.labels()
        else:
            if was_interrupted:
                self.log_run(self.run_counts.read())
            pre_append_tasks = partial(self._store_counts, counts), partial(
                self._add_rejects, result.rejects
            )
            counts, _ = run_in_parallel(self.spark, *pre_append_tasks)
            self.history.append(
                ingest.to_next_batch(result.bouts, self.index.catch_up()),
                self._run_label(),
            )
        run_in_parallel(self.spark, self.index.catch_up, *filter(None, [rebuild]))
        if not is_logged:
            self.log_run(counts, batch_label)

    def log_run(self, counts: DataFrame, batch_label: str = "") -> None:
        """Append counts to the run log with the next ``run_no`` and a timestamp, and add a text log line.

        Any lines missing because of an interrupted run are written first.
        """
        run_no = F.lit(self._run_no()).alias("run_no")
        self.run_log.append(
            counts.select(run_no, "*", utc_now().alias("finished_at")), batch_label
        )
        pending_runs = self.run_log.read(
            skip=int(self.run_log_text.last_label() or 0)
        ).groupBy("run_no")
        line_expr = run_log.log_line(F.max("finished_at"), F.sum("fights_attempted"))
        for pending_run_no, line in sorted(pending_runs.agg(line_expr).collect()):
            self.run_log_text.append(line, str(pending_run_no))

    def log_idle_run(self) -> None:
        """Log a run that had no index page to read."""
        zero_counts = [
            f"0L AS {name}"
            for name in ("new_cards", "fights_attempted", "fights_stored")
        ]
        self.log_run(
            self.spark.range(1).selectExpr("string(NULL) AS index_url", *zero_counts)
        )

    def refresh_fighters(self, keep_light_heavyweight: bool = False) -> DataFrame:
        """Return the fighter table, rebuilding it and its CSV export only if the history or the option changed."""
        version = fingerprint([self.history.version(), str(keep_light_heavyweight)])
        if self.fighters.last_label() != version:
            bouts = cleaning.clean_fights(self.history.read(), keep_light_heavyweight)
            self.fighters.replace(cleaning.fighter_rows(bouts), version)
        if self.fighters_csv.last_label() != version:
            self.fighters_csv.replace(self.fighters.read(), write_fighters_csv, version)
        return self.fighters.read()

    def refresh_odds(
        self,
        fighter_fights: DataFrame,
        odds_raw: DataFrame,
        search_pages: Pages,
        profile_pages: Pages,
        site: str,
    ) -> DataFrame:
        """Merge ``odds_raw`` and the listings of the latest date's fighters into the odds history and return it.

        Only new listings are written. Previously ingested ``odds_raw`` files are not read again.
        """
        fighters = materialize(
            odds_pages.get_latest_date_fighters(fighter_fights, site)
        )
        listings, rejects = odds_pages.collect_odds(
            fighters, search_pages, profile_pages, site
        )
        run_in_parallel(
            self.spark,
            lambda: publish_snapshots(self.folder, odds_refresh_rejects=rejects),
            lambda: self._merge_odds(odds_raw, listings),
        )
        return self.odds.read()

    def refresh_model_table(
        self,
        odds_raw: DataFrame,
        all_ordinals: bool = False,
        chronological_ties: bool = False,
        max_dist: int = MAX_DISTANCE,
        **precomputed: DataFrame,
    ) -> DataFrame:
        """Return the model table, rebuilding it only if the fighter table, the odds or an option changed.

        Any ``precomputed`` intermediate results are forwarded to :func:`~boutframe.plans.model_tables.model_table`.
        """
        options = (all_ordinals, chronological_ties, max_dist)
        version = fingerprint(
            [self.fighters.version(), files_version(odds_raw), str(options)]
        )
        if self.model_table.last_label() != version:
            model_df = model_tables.model_table(
                self.fighters.read(), odds_raw, *options, **precomputed
            )
            self.model_table.replace(model_df, version)
        return self.model_table.read()

    def _add_rejects(self, rejects: DataFrame) -> None:
        """Upsert new rejects. Call before appending bouts, since later runs skip any card with a stored bout."""
        if not self.rejects.exists():
            self.rejects.upsert(rejects)
        elif not (new_rejects := rejects.subtract(self.rejects.read())).isEmpty():
            self.rejects.upsert(new_rejects)

    def _merge_odds(self, odds_raw: DataFrame, listings: DataFrame) -> None:
        is_from_archive = self.odds.exists() and set(odds_raw.inputFiles()) <= set(
            self.odds.read().inputFiles()
        )
        if (
            is_from_archive
            or (version := files_version(odds_raw)) in self.odds.labels()
        ):
            self.odds.append_new(listings)
        else:
            self.odds.append_new(
                odds_raw.unionByName(listings), version, even_if_none=True
            )

    def _store_counts(self, counts: DataFrame) -> DataFrame:
        label = self._run_label()
        if (
            self.run_counts.last_label() == label
            and counts.subtract(self.run_counts.read()).isEmpty()
        ):
            return counts
        return self.run_counts.replace(counts, label)

    def _run_no(self) -> int:
        return len(self.run_log.labels()) + 1

    def _run_label(self) -> str:
        return f"run{self._run_no()}"
