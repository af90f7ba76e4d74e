"""Quarantine days that fail data quality checks, excluding them from reports until manually accepted."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit, when

from stockpot.functions.durations import sum_minutes
from stockpot.logs import stage
from stockpot.operators.joins import lookup_join
from stockpot.plans.ingest.archive_zone import ARCHIVE_RECORD_SCHEMA, process_archive
from stockpot.plans.quality.deliveries import DAILY_CHECKS, run_daily_checks
from stockpot.sources.files import Folder
from stockpot.sources.scratch import new_scratch_path, store_with_stats
from stockpot.sources.tables import read_table
from stockpot.sources.zones import Zone

_LOAD_NAME = "archive"


class QuarantinedArchive:
    """A ``validated`` zone for reports and a ``held`` quarantine zone, where ``held_for`` lists the day's failed checks."""

    def __init__(self, spark: SparkSession, folder: str):
        self.validated = Zone(spark, f"{folder}/validated", ARCHIVE_RECORD_SCHEMA)
        self.held = Zone(
            spark, f"{folder}/held", {"held_for": "string", **ARCHIVE_RECORD_SCHEMA}
        )
        self._accepted = Folder(spark, folder) / "accepted"

    def store(self, archive: DataFrame) -> None:
        """Validate the full archive and route each day to one zone. Released days are not quarantined again."""
        failed_checks = concat_ws(
            ",", *(when(col(check), check) for check in DAILY_CHECKS)
        ).alias("held_for")
        is_accepted = (
            col("arrival_date")
            .cast("string")
            .isin([marker.name for marker in self._accepted.children()])
        )
        with stage("checking and storing the archive"):
            check_results = (
                run_daily_checks(archive)
                .filter((col("n_records") > 0) & ~is_accepted)
                .select("arrival_date", failed_checks)
            )
            failures = store_with_stats(
                check_results.filter("held_for != ''"), "failing-days"
            )
            labeled = lookup_join(
                archive, failures, "arrival_date", spread_by="record_id", how="left"
            )
            # Safe to collect: one row per day.
            quarantined_days = {row.arrival_date for row in failures.rows.collect()}
            self.held.write_load(
                process_archive(labeled.filter("held_for IS NOT NULL")), _LOAD_NAME
            )
            self.validated.remove_days(quarantined_days)
            self.validated.write_load(
                process_archive(labeled.filter("held_for IS NULL")), _LOAD_NAME
            )
            self.held.remove_days(set(self.held.days()) - quarantined_days)

    def release(self, days: Sequence[date]) -> None:
        """Move any of ``days`` that are quarantined to the validated zone. Rerun if interrupted."""
        if days_to_release := set(days) & set(self.held.days()):
            with stage(f"releasing {len(days_to_release)} days"):
                for day in days_to_release:
                    (self._accepted / day.isoformat()).create()
                self.validated.write_load(self.held.read(days_to_release), _LOAD_NAME)
                self.held.remove_days(days_to_release)

    def summary(self) -> DataFrame:
        """Return each stored day's ``zone``, record count, total minutes and quarantine reason."""
        validated = self.validated.read().withColumn("zone", lit("validated"))
        records = validated.unionByName(
            self.held.read().withColumn("zone", lit("held")), allowMissingColumns=True
        )
        metrics = expr("count(1) AS n_records"), sum_minutes().alias("total_minutes")
        return records.groupBy("execution_date", "zone").agg(
            *metrics, expr("max(held_for) AS held_for")
        )


def hold_and_release_days(
    spark: SparkSession,
    data_dir: str,
    accepted_days: Sequence[date] = (),
    folder: str | None = None,
) -> DataFrame:
    """Load the archive with failing days quarantined, release each accepted day, and summarize all days."""
    zones = QuarantinedArchive(
        spark, folder or new_scratch_path(spark, "checked-archive")
    )
    zones.store(read_table(spark, data_dir, "recipe_archive"))
    for day in accepted_days:
        zones.release([day])
    return zones.summary()
