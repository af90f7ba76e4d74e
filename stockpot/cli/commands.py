"""CLI command definitions and registry."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.operators.difficulty import DEFAULT_KEYWORD
from stockpot.plans.changes import arrivals, edits, history, identity, reach
from stockpot.plans.changes.catalog import RecipeCatalog
from stockpot.plans.ingest import archive_zone, holding, reconciliation
from stockpot.plans.ingest.application import Application, run_application
from stockpot.plans.ingest.compaction import TARGET_FILE_BYTES
from stockpot.plans.ingredients import amounts, combinations, lines, substitutes
from stockpot.plans.models import bands, cooking_time, families
from stockpot.plans.models.difficulty import predict_difficulty
from stockpot.plans.profile import overview
from stockpot.plans.profile import times as time_profile
from stockpot.plans.quality import deliveries, feed, records
from stockpot.plans.quality import times as time_checks
from stockpot.plans.records import cleaning, selection
from stockpot.plans.reports import difficulty, keywords, sensitivity
from stockpot.sources.streams import BatchLimit
from stockpot.sources.tables import read_table
from stockpot.streaming.archive_comparison import compare_with_archive
from stockpot.streaming.corruption import watch_corruption
from stockpot.streaming.difficulty_alerts import alert_difficulty_changes
from stockpot.streaming.difficulty_report import maintain_difficulty_report
from stockpot.streaming.edit_sessions import track_edit_sessions
from stockpot.streaming.event_log import log_events_once
from stockpot.streaming.hourly_changes import count_hourly_changes

Command = Callable[..., DataFrame | None]


def run(
    spark: SparkSession,
    root: str,
    run_date: date | None = None,
    keyword: str = DEFAULT_KEYWORD,
    batch_bytes: int = BatchLimit.size,
    max_corrupted_percent: float | None = None,
) -> DataFrame:
    """Ingest the new JSON files in ROOT/input, then publish the difficulty report as CSV."""
    return run_application(
        spark, root, run_date, keyword, BatchLimit(batch_bytes), max_corrupted_percent
    )


def ingest(
    spark: SparkSession,
    root: str,
    run_date: date | None = None,
    batch_bytes: int = BatchLimit.size,
) -> None:
    """Ingest the new JSON files in ROOT/input, routing each line to the validated or corrupted zone."""
    Application(spark, root, BatchLimit(batch_bytes)).ingest(run_date)


def report(spark: SparkSession, root: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Publish the difficulty report for all ingested data."""
    return Application(spark, root).report(keyword)


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile line counts in ROOT/input against the validated and corrupted zones."""
    return Application(spark, root).reconcile()


def backfill(spark: SparkSession, root: str, first_day: date, last_day: date) -> None:
    """Backfill a date range in the validated and corrupted zones from ROOT/input/YYYY/MM/DD."""
    Application(spark, root).backfill(first_day, last_day)


def compact(
    spark: SparkSession, root: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in the validated zone."""
    return Application(spark, root).compact(target_bytes)


def salvage(spark: SparkSession, root: str, run_date: date | None = None) -> None:
    """Recover intact fields from quarantined lines into the validated zone, skipping existing records."""
    Application(spark, root).salvage(run_date)


def widen(spark: SparkSession, root: str, keys: Sequence[str]) -> None:
    """Add top-level JSON keys to the validated zone's schema for future ingests."""
    Application(spark, root).widen(keys)


def release_days(
    spark: SparkSession, folder: str, accepted_days: Sequence[date]
) -> DataFrame:
    """Release quarantined days to the validated zone of a directory written by hold_and_release_days."""
    archive = holding.QuarantinedArchive(spark, folder)
    archive.release(accepted_days)
    return archive.summary()


def create_catalog(spark: SparkSession, data_dir: str, catalog: str) -> None:
    """Create a catalog from the latest record of each recipe in the data directory's archive."""
    RecipeCatalog(spark, catalog).create(read_table(spark, data_dir, "recipe_archive"))


def merge_catalog(spark: SparkSession, data_dir: str, catalog: str) -> None:
    """Merge the data directory's change events into a catalog."""
    RecipeCatalog(spark, catalog).merge(read_table(spark, data_dir, "recipe_changes"))


def read_catalog(spark: SparkSession, catalog: str) -> DataFrame:
    """Read the current version of every recipe in a catalog."""
    return RecipeCatalog(spark, catalog).read()


APPLICATION_COMMANDS: tuple[Command, ...] = (
    run,
    ingest,
    report,
    reconcile,
    backfill,
    compact,
    salvage,
    widen,
)
TABLE_COMMANDS: tuple[Command, ...] = (
    create_catalog,
    merge_catalog,
    read_catalog,
    release_days,
)
STREAMING_JOBS: tuple[Command, ...] = (
    maintain_difficulty_report,
    watch_corruption,
    compare_with_archive,
    log_events_once,
    alert_difficulty_changes,
    count_hourly_changes,
    track_edit_sessions,
)
BATCH_JOBS: tuple[Command, ...] = (
    cleaning.preprocess_recipes,
    cleaning.read_recipe_json,
    cleaning.duration_minutes,
    cleaning.published_dates,
    cleaning.clean_recipe_text,
    selection.recipes_with_ingredient,
    archive_zone.read_execution_day,
    holding.hold_and_release_days,
    reconciliation.reconcile_ingest,
    difficulty.difficulty_report,
    difficulty.difficulty_report_csv,
    difficulty.current_difficulty_report,
    difficulty.difficulty_cube,
    sensitivity.difficulty_report_variants,
    keywords.difficulty_report_all_keywords,
    keywords.food_group_report,
    keywords.keyword_share_by_year,
    keywords.quickest_recipes_per_keyword,
    keywords.approx_time_quantiles,
    overview.zero_time_share,
    overview.ingredient_share,
    overview.mean_prep_and_cook,
    overview.publications_per_year,
    overview.site_scorecard,
    time_profile.cooking_time_percentiles,
    time_profile.cooking_time_histogram,
    time_profile.time_by_yield,
    records.field_completeness,
    records.record_rule_violations,
    records.repeated_records,
    records.keyword_false_hits,
    time_checks.strict_duration_audit,
    time_checks.cooking_time_outliers,
    time_checks.daily_difficulty_drift,
    feed.feed_schema_drift,
    feed.feed_file_completeness,
    feed.resent_feed_files,
    feed.salvage_broken_lines,
    deliveries.arrival_day_checks,
    deliveries.feed_delivery_delays,
    deliveries.quarantine_causes,
    history.latest_recipe_versions,
    history.recipe_time_history,
    history.catalog_snapshot_diff,
    history.daily_available_recipes,
    edits.recipe_field_changes,
    edits.ingredient_line_changes,
    edits.difficulty_transitions,
    edits.edit_outcomes_by_site,
    arrivals.late_arrival_profile,
    reach.approx_changed_recipes,
    identity.moved_recipe_groups,
    lines.structure_ingredient_lines,
    lines.approx_common_ingredient_lines,
    amounts.ingredient_amounts_per_serving,
    combinations.ingredient_pairs,
    combinations.frequent_ingredient_sets,
    substitutes.ingredient_substitutes,
    bands.fitted_difficulty_bands,
    cooking_time.estimate_missing_times,
    predict_difficulty,
    families.cluster_recipes,
)
COMMANDS = {
    command.__name__: command
    for command in (
        *APPLICATION_COMMANDS,
        *TABLE_COMMANDS,
        *STREAMING_JOBS,
        *BATCH_JOBS,
    )
}
