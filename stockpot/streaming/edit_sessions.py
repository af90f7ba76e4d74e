"""Sessionize each recipe's edits by inactivity gap.

Spark's session windows require a watermark and drop late data. This job accepts arbitrarily
late edits, which may merge two stored sessions into one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod

from stockpot.functions.dates import MICROS_PER_SECOND, epoch_micros
from stockpot.operators.versions import IS_VERSION
from stockpot.schema import Schema
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.streaming.event_log import uncounted_events
from stockpot.streaming.runs import run_available_now

SESSION_SCHEMA: Schema = {
    "url": "string",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "n_edits": "bigint",
    "last_event_id": "bigint",
}


def track_edit_sessions(
    changes: DataFrame, folder: str, gap_minutes: int = 30
) -> DataFrame:
    """Upsert edit sessions into ``<folder>/sessions``, and return all sessions, including open ones.

    A gap of more than ``gap_minutes`` between two edits of a recipe starts a new session.
    Events may arrive out of order. A batch rewrites sessions only for the recipes it contains.
    """
    session_table = KeyedTable(
        changes.sparkSession, f"{folder}/sessions", SESSION_SCHEMA, ["url"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with uncounted_events(batch_df, folder, batch_id) as events:
            partial_df = _build_partial_sessions(events, gap_minutes).unionByName(
                session_table.read(events.select("url").distinct())
            )
            session_table.upsert(
                _merge_partial_sessions(partial_df, gap_minutes), batch_id
            )

    versions_df = changes.filter(IS_VERSION).select(
        "event_id", "url", "changed_at", "arrived_at"
    )
    run_available_now(
        versions_df, "edit sessions", f"{folder}/checkpoint", process_batch
    )
    return session_table.read()


def _build_partial_sessions(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate edits into partial sessions, using time buckets of ``gap_minutes``.

    A URL's edits within a bucket always share a session, so they reduce to one row regardless of their number.
    """
    micros = epoch_micros("changed_at")
    time_bucket = (micros - pmod(micros, gap_minutes * 60 * MICROS_PER_SECOND)).alias(
        "slot"
    )
    partial_df = events.groupBy("url", time_bucket).agg(
        expr("min(changed_at) AS session_start"),
        expr("max(changed_at) AS session_end"),
        expr("count(1) AS n_edits"),
        expr("max_by(event_id, struct(changed_at, event_id)) AS last_event_id"),
    )
    return partial_df.drop("slot")


def _merge_partial_sessions(partial_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each URL's partial sessions that overlap or are at most ``gap_minutes`` apart."""
    window_prefix = "PARTITION BY url ORDER BY session_start, last_event_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    within_gap = f"session_start - max(session_end) OVER ({window_prefix} 1 PRECEDING) <= INTERVAL {gap_minutes} MINUTES"
    return (
        partial_df.withColumn("opens", expr(f"IF({within_gap}, 0, 1)"))
        .withColumn("session", expr(f"sum(opens) OVER ({window_prefix} CURRENT ROW)"))
        .groupBy("url", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(session_end) AS session_end"),
            expr("sum(n_edits) AS n_edits"),
            expr(
                "max_by(last_event_id, struct(session_end, last_event_id)) AS last_event_id"
            ),
        )
    )
