"""Data quality checks on cooking times: duration parsing errors, outliers and daily drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from stockpot.functions.durations import (
    DIFFICULTIES,
    has_calendar_part,
    is_plain_duration,
    is_strict_duration,
    lenient_minutes,
    strict_minutes,
)
from stockpot.functions.text import site
from stockpot.operators.joins import lookup_join
from stockpot.operators.preprocess import filter_timed_records, with_difficulty
from stockpot.operators.quantiles import compute_time_percentiles
from stockpot.schema import TIME_FIELDS
from stockpot.sources.scratch import store_with_stats
from stockpot.sources.tables import read_table

PARSE_TOLERANCE_MINUTES = 1e-6


def strict_duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations that the lenient parser cannot convert reliably.

    ``finding`` is "invalid" for values that are not ISO 8601, "calendar" for values with years or months,
    and "misread" when the correct value, reported as ``strict_minutes``, differs from the lenient result.
    """
    archive_df = read_table(spark, data_dir, "recipe_archive")
    durations_df = archive_df.unpivot(
        "record_id", list(TIME_FIELDS), "field_name", "raw_value"
    ).filter("raw_value != ''")
    parsed_df = durations_df.filter(~is_plain_duration("raw_value")).withColumns(
        {
            "lenient_minutes": lenient_minutes("raw_value"),
            "true_minutes": strict_minutes("raw_value"),
        }
    )
    finding = (
        when(~is_strict_duration("raw_value"), "invalid")
        .when(has_calendar_part("raw_value"), "calendar")
        .when(
            expr(f"abs(true_minutes - lenient_minutes) > {PARSE_TOLERANCE_MINUTES}"),
            "misread",
        )
    )
    findings_df = parsed_df.withColumn("finding", finding).filter("finding IS NOT NULL")
    return findings_df.selectExpr(
        "record_id",
        "field_name",
        "raw_value",
        "finding",
        "lenient_minutes",
        "IF(finding = 'misread', true_minutes, NULL) AS strict_minutes",
    )


def cooking_time_outliers(
    spark: SparkSession, data_dir: str, spreads: float = 3.0
) -> DataFrame:
    """Return records whose total time is more than ``spreads`` interquartile ranges above their site's Q3."""
    archive_df = read_table(spark, data_dir, "recipe_archive")
    records_df = filter_timed_records(archive_df).select(
        "record_id", site().alias("site"), "total_cook_time"
    )
    quartiles_df = compute_time_percentiles(records_df, "site", (25, 75))
    thresholds = store_with_stats(
        quartiles_df.selectExpr(
            "site", f"p75 + {spreads}D * (p75 - p25) AS upper_fence"
        ),
        "fences",
    )
    joined_df = lookup_join(records_df, thresholds, "site", spread_by="record_id")
    return joined_df.filter("total_cook_time > upper_fence").select(
        "record_id", "site", "total_cook_time", "upper_fence"
    )


def daily_difficulty_drift(
    spark: SparkSession, data_dir: str, baseline_days: int = 7
) -> DataFrame:
    """Compare each arrival date's difficulty distribution with that of the preceding ``baseline_days`` days.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    records_df = with_difficulty(read_table(spark, data_dir, "recipe_archive"))
    daily_counts_df = records_df.groupBy("arrival_date").agg(
        expr("count(1) AS n_records"),
        *(
            expr(f"count_if(difficulty = '{level}') AS n_{level}")
            for level in DIFFICULTIES
        ),
    )
    # The window is unpartitioned, but its input is only one row per day.
    window_sql = f"OVER (ORDER BY unix_date(arrival_date) RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    share_diffs = (
        f"abs(n_{level} / n_records - sum(n_{level}) {window_sql} / sum(n_records) {window_sql})"
        for level in DIFFICULTIES
    )
    return daily_counts_df.selectExpr(
        "arrival_date",
        "n_records",
        f"coalesce(sum(n_records) {window_sql}, 0) AS n_baseline",
        f"({' + '.join(share_diffs)}) / 2 AS drift",
    )
