"""Deduplicate the at-least-once change stream into a log that contains each event exactly once."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockpot.operators.preprocess import process_fields
from stockpot.schema import VALIDATED_RECORD_SCHEMA, Schema
from stockpot.sources.scratch import store
from stockpot.sources.zones import Zone, rebalance_by_date
from stockpot.streaming.runs import run_available_now

LOGGED_EVENT_SCHEMA: Schema = {
    "event_id": "bigint",
    "changed_at": "timestamp_ntz",
    **VALIDATED_RECORD_SCHEMA,
}
_COUNTED_EVENT_SCHEMA: Schema = {"event_id": "bigint", "execution_date": "date"}


def deduplicate_against_log(
    deliveries: DataFrame, event_log: Zone, load: str
) -> DataFrame:
    """Deduplicate a batch by event ID and drop events already logged by another load.

    The log itself tracks seen IDs, so there is no expiry or growing state store. Duplicates share an
    arrival time and the log is partitioned by arrival date, so only IDs for the batch's dates are read.
    """
    dated_df = deliveries.withColumn("execution_date", expr("date(arrived_at)"))
    days = [day for (day,) in dated_df.select("execution_date").distinct().collect()]
    logged_ids_df = event_log.read(days, except_load=load).select("event_id")
    return dated_df.dropDuplicates(["event_id"]).join(
        logged_ids_df, "event_id", "left_anti"
    )


@contextmanager
def uncounted_events(
    deliveries: DataFrame, folder: str, batch_id: int
) -> Iterator[DataFrame]:
    """Yield events not seen in any other batch of the job, then record their IDs in ``<folder>/counted_events``."""
    id_log = Zone(
        deliveries.sparkSession, f"{folder}/counted_events", _COUNTED_EVENT_SCHEMA
    )
    load = f"batch-{batch_id}"
    events = store(deduplicate_against_log(deliveries, id_log, load), "new-events")
    yield events
    id_log.write_load(rebalance_by_date(events), load)


def log_events_once(changes: DataFrame, folder: str) -> DataFrame:
    """Process new events, append them to the ``<folder>/log`` zone, and return the log.

    Events may arrive out of order and be redelivered any number of batches or runs later.
    """
    event_log = Zone(changes.sparkSession, f"{folder}/log", LOGGED_EVENT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id}"
        # A batch spans few dates, so rebalancing by date would save too few files to justify a second shuffle.
        event_log.write_load(
            process_fields(deduplicate_against_log(batch_df, event_log, load)), load
        )

    run_available_now(changes, "event log", f"{folder}/checkpoint", process_batch)
    return event_log.read()
