"""End-to-end pipeline that ingests new files and publishes the difficulty report under one root folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.logs import log, stage
from stockpot.operators.difficulty import DEFAULT_KEYWORD
from stockpot.operators.feed import validate_added_keys
from stockpot.plans.ingest.backfill import backfill, find_day_folders
from stockpot.plans.ingest.compaction import TARGET_FILE_BYTES, compact
from stockpot.plans.ingest.reconciliation import reconcile
from stockpot.plans.ingest.salvage import reingest_salvaged
from stockpot.plans.reports.difficulty import publish_difficulty_report
from stockpot.sources.feed import FeedZones, read_lines
from stockpot.sources.files import Folder
from stockpot.sources.streams import BatchLimit
from stockpot.streaming.ingest import (
    has_started_batch,
    has_unfinished_batch,
    ingest_feed,
)


class CorruptionThresholdError(RuntimeError):
    """Raised when a day's percentage of corrupted lines is too high to publish a report."""


class LoadModeConflictError(RuntimeError):
    """A root that is filled by the ingest was to be backfilled, or the other way round."""


class Application:
    """Pipeline operations on one root folder. JSON files land in ``input``; everything else is in ``output``.

    A root is loaded by either incremental ingestion or backfills. Ingestion partitions by run date and
    backfills partition by input folder date, so mixing them would lose some lines and duplicate others.
    """

    def __init__(
        self, spark: SparkSession, root: str, limit: BatchLimit = BatchLimit()
    ):
        self.spark = spark
        self.limit = limit
        self.input_folder = f"{root}/input"
        self.checkpoint = f"{root}/output/checkpoint"
        self.zones = FeedZones(
            spark, f"{root}/output/validated", f"{root}/output/corrupted"
        )
        self.report_path = f"{root}/output/difficulty_report"
        self._backfilled = Folder(spark, f"{root}/output/filled_by_backfill")

    def ingest(self, run_date: date | None = None) -> None:
        """Ingest files that landed since the last run, routing their lines to the validated or corrupted zone."""
        if self._backfilled.exists():
            raise LoadModeConflictError(
                "this root is filled by backfills, whose files the ingest would take again"
            )
        ingest_feed(
            self.spark,
            self.input_folder,
            self.checkpoint,
            self.zones,
            run_date,
            self.limit,
        )

    def check(self, day: date, max_corrupted_percent: float) -> None:
        """Raise ``CorruptionThresholdError`` if an execution date's corrupted lines exceed ``max_corrupted_percent``."""
        n_corrupted = self.zones.corrupted.read([day]).count()
        n_lines = n_corrupted + self.zones.validated.read([day]).count()
        message = f"{n_corrupted} of the {n_lines} lines of {day} are corrupted"
        if 100 * n_corrupted > max_corrupted_percent * n_lines:
            raise CorruptionThresholdError(message)
        log.info(message)

    def report(self, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
        """Publish the difficulty report for all data ingested so far and read it back."""
        return publish_difficulty_report(
            self.zones.validated, self.report_path, keyword
        )

    def reconcile(self) -> DataFrame:
        """Reconcile the input folder's current line count against the zones."""
        return reconcile(
            read_lines(self.spark, [self.input_folder], recursive=True),
            self.zones,
            per_day=False,
        )

    def backfill(self, start_date: date, end_date: date) -> list[date]:
        """Rebuild a date range in both zones from ``input/YYYY/MM/DD`` and return the dates that had input."""
        if has_started_batch(self.spark, self.checkpoint):
            raise LoadModeConflictError(
                "this root is filled by the ingest; backfill into a new root"
            )
        if find_day_folders(self.spark, self.input_folder, start_date, end_date):
            self._backfilled.create()
        return backfill(self.spark, self.input_folder, self.zones, start_date, end_date)

    def salvage(self, run_date: date | None = None) -> int:
        """Recover intact records from malformed lines into the validated zone and return their count.

        Records that were already recovered are not added again.
        """
        self._require_finished_ingest()
        return reingest_salvaged(self.zones, run_date)

    def widen(self, keys: Sequence[str]) -> None:
        """Add top-level JSON keys to the schema as string columns, which are null for existing records."""
        validate_added_keys(
            list(dict.fromkeys([*self.zones.validated.added_columns(), *keys]))
        )
        for key in keys:
            self.zones.validated.add_column(key)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact the validated zone's small files and return a summary per partition."""
        self._require_finished_ingest()
        return compact(self.zones.validated, target_bytes)

    def _require_finished_ingest(self) -> None:
        # If a partial batch were rewritten under another name, replaying it could no longer overwrite it.
        if has_unfinished_batch(self.spark, self.checkpoint):
            raise RuntimeError(
                "the last ingest stopped in the middle of a batch; run it again first"
            )


def run_application(
    spark: SparkSession,
    root: str,
    run_date: date | None = None,
    keyword: str = DEFAULT_KEYWORD,
    limit: BatchLimit = BatchLimit(),
    max_corrupted_percent: float | None = None,
) -> DataFrame:
    """Ingest new files under a root folder and, on success, publish the difficulty report.

    If ``max_corrupted_percent`` is set and exceeded for the run date, the run fails and the previous report is kept.
    """
    application = Application(spark, root, limit)
    run_date = run_date or date.today()
    with stage("application"):
        application.ingest(run_date)
        if max_corrupted_percent is not None:
            application.check(run_date, max_corrupted_percent)
        return application.report(keyword)
