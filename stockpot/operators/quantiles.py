"""Exact percentiles of cooking times per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Times are whole seconds below 2**38 minutes, giving at most 2**22 buckets of up to 2**22 distinct values each.
_RANGE_MINUTES = 2**16


def compute_time_percentiles(
    records: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_records``, ``min_minutes``, ``p<percentile>`` and ``max_minutes`` for each group.

    Uses the nearest-rank method: percentile p is the ``total_cook_time`` at rank ceil(p * n / 100), without
    interpolation. Records are pre-aggregated to a count per distinct time. Cumulative counts are then computed
    within and across time buckets, so window partitions stay bounded regardless of group size.
    """
    counts = records.groupBy(group_col, "total_cook_time").agg(expr("count(1) AS n"))
    counts = counts.withColumn(
        "time_range", expr(f"floor(total_cook_time / {_RANGE_MINUTES})")
    )
    buckets = (
        counts.groupBy(group_col, "time_range")
        .agg(expr("sum(n) AS n"))
        .selectExpr(
            f"{group_col} AS range_group",
            "time_range AS range_number",
            f"sum(n) OVER (PARTITION BY {group_col} ORDER BY time_range) - n AS n_below",
            f"sum(n) OVER (PARTITION BY {group_col}) AS n_records",
        )
    )
    # A null-safe join adds no IS NOT NULL filter to either side, so both reuse one scan and shuffle of the counts.
    joined = counts.join(
        buckets, expr(f"{group_col} <=> range_group AND time_range <=> range_number")
    )
    cumulative_count_sql = f"n_below + sum(n) OVER (PARTITION BY {group_col}, time_range ORDER BY total_cook_time)"
    percentile_template = "min(total_cook_time) FILTER (WHERE last_position * 100 >= {0} * n_records) AS p{0}"
    return (
        joined.withColumn("last_position", expr(cumulative_count_sql))
        .groupBy(group_col, "n_records")
        .agg(
            expr("min(total_cook_time) AS min_minutes"),
            *(
                expr(percentile_template.format(percentile))
                for percentile in percentiles
            ),
            expr("max(total_cook_time) AS max_minutes"),
        )
    )
