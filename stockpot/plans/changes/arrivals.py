"""Metrics on late and out-of-order change events, for deciding how much lateness a streaming job must allow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockpot.functions.dates import MICROS_PER_SECOND, epoch_micros
from stockpot.operators.sequences import KeySequences, RunningAggregate
from stockpot.sources.tables import read_table

LATE_AFTER_SECONDS = 86_400


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, undated, late (by more than a day) and out-of-order events per arrival day.

    An event is out of order (``n_overtaken``) if a later edit of the same recipe arrived before it.
    """
    # Events without a url share the key '' and are split like any other hot key.
    deliveries = read_table(spark, data_dir, "recipe_changes").selectExpr(
        "coalesce(url, '') AS url", "arrived_at", "changed_at", "event_id"
    )
    events = deliveries.groupBy(deliveries.columns).agg(
        expr("count(1) AS n_deliveries")
    )
    # Break arrival-time ties by edit time, so simultaneous arrivals never mark each other as out of order.
    sequences = KeySequences(
        deliveries, "url", ("arrived_at", "changed_at", "event_id")
    )
    return (
        sequences.with_running(
            events, newest_before=RunningAggregate("max", "changed_at")
        )
        .withColumn(
            "delay",
            (epoch_micros("arrived_at") - epoch_micros("changed_at"))
            / MICROS_PER_SECOND,
        )
        .groupBy(expr("date(arrived_at) AS arrival_day"))
        .agg(
            expr("count(1) AS n_events"),
            expr("sum(n_deliveries - 1) AS n_redelivered"),
            expr("count_if(changed_at IS NULL) AS n_undated"),
            expr(f"count_if(delay > {LATE_AFTER_SECONDS}) AS n_late"),
            expr("count_if(url != '' AND newest_before > changed_at) AS n_overtaken"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )
