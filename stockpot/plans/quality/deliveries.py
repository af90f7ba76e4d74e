"""Delivery checks: daily anomalies, late-arriving files and causes of corruption."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockpot.functions.dates import MICROS_PER_SECOND, epoch_micros
from stockpot.operators.feed import classify_lines
from stockpot.operators.preprocess import with_difficulty
from stockpot.sources.tables import read_table

DAILY_CHECKS = ("lost_times", "unusual_volume")
# Quarantine causes and their SQL conditions, in priority order: the first match is used.
CORRUPTION_CAUSES = {
    "no_content": "reason = 'empty'",
    "bad_syntax": "opens AND closes",
    "end_lost": "opens",
    "start_lost": "closes",
    "not_an_object": "reason = 'malformed'",
}


def arrival_day_checks(
    spark: SparkSession,
    data_dir: str,
    volume_factor: float = 2.0,
    zero_time_points: float = 20.0,
) -> DataFrame:
    """Check every calendar day from the archive's first arrival to its last, including days with no arrivals.

    ``finding`` is "no_arrivals" for an empty day; "low_volume" or "high_volume" if the record count differs from
    that weekday's median by more than a factor of ``volume_factor``; "times_lost" if the percentage of records
    without a time is more than ``zero_time_points`` percentage points above the daily median; and null otherwise.
    """
    check_results = run_daily_checks(
        read_table(spark, data_dir, "recipe_archive"), volume_factor, zero_time_points
    )
    finding_sql = """CASE WHEN n_records = 0 THEN 'no_arrivals'
                      WHEN unusual_volume THEN IF(n_records < usual_records, 'low_volume', 'high_volume')
                      WHEN lost_times THEN 'times_lost' END"""
    return check_results.withColumn("finding", expr(finding_sql)).drop(*DAILY_CHECKS)


def run_daily_checks(
    archive: DataFrame, volume_factor: float = 2.0, zero_time_points: float = 20.0
) -> DataFrame:
    """Return each calendar day's metrics, their median baselines and a failure flag per check in ``DAILY_CHECKS``."""
    records = with_difficulty(archive)
    daily_counts = records.groupBy("arrival_date").agg(
        expr("count(1) AS n"), expr("count_if(total_cook_time = 0) AS n_zero")
    )
    gap_end_sql = (
        "coalesce(lead(arrival_date) OVER (ORDER BY arrival_date) - 1, arrival_date)"
    )
    unusual_volume_sql = f"greatest(n_records, usual_records) > least(n_records, usual_records) * {volume_factor}D"
    # Unpartitioned windows are safe here: there is only one row per day.
    return (
        daily_counts.withColumn("gap_end", expr(gap_end_sql))
        .withColumn(
            "day",
            expr("explode(sequence(unix_date(arrival_date), unix_date(gap_end)))"),
        )
        .withColumn("n_records", expr("IF(day = unix_date(arrival_date), n, 0)"))
        .withColumn("zero_pct", expr("try_divide(100 * n_zero, n_records)"))
        .selectExpr(
            "date_from_unix_date(day) AS arrival_date",
            "n_records",
            "median(n_records) OVER (PARTITION BY pmod(day, 7)) AS usual_records",
            "zero_pct",
            "median(zero_pct) OVER () AS usual_zero_pct",
        )
        .withColumn(
            "lost_times", expr(f"zero_pct > usual_zero_pct + {zero_time_points}D")
        )
        .withColumn("unusual_volume", expr(unusual_volume_sql))
    )


def feed_delivery_delays(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Measure file delivery latency from the sender to the input directory, per arrival day.

    Late files matter because their lines are written under a later execution date than they belong to.
    ``n_undated`` counts files that are missing from the sender's manifest or have no ``sent_at`` timestamp.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    landed_files = lines.groupBy("file_id").agg(
        expr("min(arrived_at) AS arrived_at"), expr("count(1) AS n_lines")
    )
    is_late_sql = f"delay > {late_after_seconds}"
    return (
        landed_files.join(read_table(spark, data_dir, "feed_files"), "file_id", "left")
        .withColumn(
            "delay",
            (epoch_micros("arrived_at") - epoch_micros("sent_at")) / MICROS_PER_SECOND,
        )
        .groupBy(expr("date(arrived_at) AS arrival_day"))
        .agg(
            expr("count(1) AS n_files"),
            expr("count_if(delay IS NULL) AS n_undated"),
            expr(f"count_if({is_late_sql}) AS n_late"),
            expr(f"sum(IF({is_late_sql}, n_lines, 0)) AS n_late_lines"),
            expr("avg(delay) AS avg_delay_seconds"),
            expr("max(delay) AS max_delay_seconds"),
        )
    )


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrupted lines by arrival day and cause, with an example line ID to help the sender fix them."""
    lines = classify_lines(read_table(spark, data_dir, "feed_lines")).selectExpr(
        "line_id",
        "date(arrived_at) AS arrival_day",
        "reason",
        r"corrupt_record RLIKE r'\A\s*\{' AS opens",
        r"corrupt_record RLIKE r'\}\s*\z' AS closes",
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{cause}'"
        for cause, condition in CORRUPTION_CAUSES.items()
    )
    # Drop valid lines after aggregating. Filtering first would evaluate the cleaning expressions twice per line.
    cause_counts = lines.groupBy(
        "arrival_day", expr(f"CASE {when_clauses} END AS cause")
    ).agg(expr("count(reason) AS n_lines"), expr("min(line_id) AS example_line_id"))
    return cause_counts.filter("n_lines > 0")
