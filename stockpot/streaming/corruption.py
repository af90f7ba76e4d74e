"""Monitor the percentage of corrupted feed lines over a 24-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockpot.functions.dates import floor_to_hour
from stockpot.operators.feed import classify_lines
from stockpot.schema import Schema
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.streaming.runs import run_available_now
from stockpot.streaming.totals import increment_totals

WINDOW_SCHEMA: Schema = {
    "window_start": "timestamp_ntz",
    "n_lines": "bigint",
    "n_corrupted": "bigint",
    "corrupted_pct": "double",
    "alert": "boolean",
}


def watch_corruption(
    lines: DataFrame, folder: str, alert_percent: float = 10
) -> DataFrame:
    """Count non-blank and corrupted lines in 24-hour windows sliding every 6 hours, and return all windows.

    A window is flagged while more than ``alert_percent`` of its lines are corrupted. Open windows
    are published too, so spikes are visible immediately. Each batch increments the stored counts,
    so lines may arrive out of order and arbitrarily late.
    """
    table = KeyedTable(
        lines.sparkSession,
        f"{folder}/windows",
        WINDOW_SCHEMA,
        ["window_start"],
        min_buckets=1,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("quarter").agg(
            expr("count(1) AS n_lines"), expr("count(reason) AS n_corrupted")
        )
        starts_sql = "explode(transform(array(0, 6, 12, 18), back -> quarter - make_dt_interval(0, back))) AS window_start"
        windows_df = increment_totals(
            table, counts_df.selectExpr(starts_sql, "n_lines", "n_corrupted")
        ).selectExpr(
            "*",
            "100 * n_corrupted / n_lines AS corrupted_pct",
            f"100 * n_corrupted > {alert_percent} * n_lines AS alert",
        )
        table.upsert(windows_df, batch_id)

    classified_df = classify_lines(lines).select(
        "reason", floor_to_hour("arrived_at", every=6).alias("quarter")
    )
    run_available_now(
        classified_df, "corruption alerts", f"{folder}/checkpoint", process_batch
    )
    return table.read()
