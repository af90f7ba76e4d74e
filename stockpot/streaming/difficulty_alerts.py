"""Alert on edits that change a recipe's difficulty.

Each recipe's current version is stored in a table rather than in per-key streaming state, which
would cause skew by sending all events for the most edited URL to a single task.
"""

from pyspark.sql import DataFrame

from stockpot.operators.preprocess import with_difficulty
from stockpot.operators.sequences import KeySequences, RunningAggregate
from stockpot.operators.versions import IS_VERSION, get_latest_events
from stockpot.schema import Schema
from stockpot.sources.batch_tables import BatchTable
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.sources.scratch import cached
from stockpot.streaming.runs import run_available_now

_VERSION_SCHEMA: Schema = {
    "event_id": "bigint",
    "url": "string",
    "changed_at": "timestamp_ntz",
}
CURRENT_STATE_SCHEMA: Schema = {**_VERSION_SCHEMA, "difficulty": "string"}
ALERT_SCHEMA: Schema = {
    **_VERSION_SCHEMA,
    "old_difficulty": "string",
    "new_difficulty": "string",
}


def alert_difficulty_changes(changes: DataFrame, folder: str) -> DataFrame:
    """Append an alert to ``<folder>/alerts`` for each difficulty change, and return all alerts.

    Events are processed in arrival order. Only a later edit supersedes the current version, so stale
    and redelivered events are ignored. A recipe's first event does not raise an alert.
    """
    spark = changes.sparkSession
    state_table = KeyedTable(
        spark, f"{folder}/current_versions", CURRENT_STATE_SCHEMA, ["url"]
    )
    alert_table = BatchTable(spark, f"{folder}/alerts", ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The state table is written last, so any batch committed to it has already written its alerts.
        if state_table.version() >= batch_id:
            return
        with cached(batch_df), cached(
            _get_superseding_events(batch_df, state_table)
        ) as superseding_df:
            changed_df = superseding_df.filter("difficulty != old_difficulty")
            alert_table.append(
                changed_df.withColumnRenamed("difficulty", "new_difficulty"), batch_id
            )
            state_table.upsert(
                get_latest_events(superseding_df, ["difficulty"]), batch_id
            )

    versions_df = with_difficulty(changes.filter(IS_VERSION)).select(
        *CURRENT_STATE_SCHEMA, "arrived_at"
    )
    run_available_now(
        versions_df, "difficulty alerts", f"{folder}/checkpoint", process_batch
    )
    return alert_table.read()


def _get_superseding_events(batch_df: DataFrame, state_table: KeyedTable) -> DataFrame:
    """Return events that supersede the current version on arrival, with its difficulty as ``old_difficulty``."""
    stored_df = state_table.read(batch_df.select("url").distinct())
    # Stored versions have a null arrival time, so they sort before incoming events for the same URL.
    timeline_df = batch_df.distinct().unionByName(stored_df, allowMissingColumns=True)
    version_sql = "struct(changed_at, event_id, difficulty)"
    sequences = KeySequences(batch_df, "url", ("arrived_at", "event_id"))
    return (
        sequences.with_running(
            timeline_df, replaced=RunningAggregate("max", version_sql)
        )
        .filter(
            f"arrived_at IS NOT NULL AND (replaced IS NULL OR {version_sql} > replaced)"
        )
        .selectExpr(*CURRENT_STATE_SCHEMA, "replaced.difficulty AS old_difficulty")
    )
