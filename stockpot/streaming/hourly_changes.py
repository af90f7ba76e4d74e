"""Count edits by event-time hour and difficulty."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from stockpot.functions.dates import MICROS_PER_SECOND, epoch_micros, floor_to_hour
from stockpot.functions.durations import (
    difficulty,
    mean_minutes_from_seconds,
    total_minutes,
    minutes_to_seconds,
)
from stockpot.schema import RECIPE_FIELDS, Schema
from stockpot.sources.batch_tables import BatchTable
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.sources.tables import TABLE_SCHEMAS
from stockpot.streaming.event_log import uncounted_events
from stockpot.streaming.runs import run_available_now
from stockpot.streaming.totals import increment_totals

HOURLY_STATS_SCHEMA: Schema = {
    "hour_start": "timestamp_ntz",
    "difficulty": "string",
    "n_events": "bigint",
    "avg_total_cooking_time": "double",
    "total_seconds": "double",
}


def count_hourly_changes(
    changes: DataFrame, folder: str, max_delay_hours: int = 24
) -> DataFrame:
    """Maintain and return event counts and mean cook time by ``changed_at`` hour and difficulty in ``<folder>/hours``.

    Events with no edit time, or that arrived more than ``max_delay_hours`` after it, are quarantined with all columns in
    ``<folder>/set_aside``. Events may arrive out of order, and each is counted or quarantined exactly once.
    """
    spark = changes.sparkSession
    stats_table = KeyedTable(
        spark,
        f"{folder}/hours",
        HOURLY_STATS_SCHEMA,
        ["hour_start", "difficulty"],
        min_buckets=1,
    )
    quarantine_table = BatchTable(
        spark, f"{folder}/set_aside", TABLE_SCHEMAS["recipe_changes"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with uncounted_events(batch_df, folder, batch_id) as events:
            quarantine_table.append(
                events.filter("aside IS NOT NULL").select("*", "aside.*"), batch_id
            )
            stats_table.upsert(
                _update_hourly_stats(events.filter("aside IS NULL"), stats_table),
                batch_id,
            )

    is_on_time = (
        epoch_micros("arrived_at") - epoch_micros("changed_at")
        <= max_delay_hours * 3600 * MICROS_PER_SECOND
    )
    stream_df = changes.select(
        "event_id",
        "changed_at",
        "arrived_at",
        total_minutes().alias("total_cook_time"),
        when(is_on_time, None).otherwise(struct(*RECIPE_FIELDS)).alias("aside"),
    )
    run_available_now(
        stream_df, "hourly changes", f"{folder}/checkpoint", process_batch
    )
    return stats_table.read().drop("total_seconds")


def _update_hourly_stats(events: DataFrame, stats_table: KeyedTable) -> DataFrame:
    """Return updated aggregates for each hour and difficulty present in ``events``."""
    increments_df = events.select(
        floor_to_hour("changed_at").alias("hour_start"),
        difficulty().alias("difficulty"),
        expr("1L AS n_events"),
        minutes_to_seconds().alias("total_seconds"),
    )
    avg_minutes = mean_minutes_from_seconds(col("total_seconds"), col("n_events"))
    return increment_totals(stats_table, increments_df).withColumn(
        "avg_total_cooking_time", avg_minutes
    )
