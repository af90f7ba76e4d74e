"""Row count reconciliation between the input and the zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, zeroifnull

from stockpot.functions.durations import sum_minutes
from stockpot.functions.json_lines import is_blank
from stockpot.logs import stage
from stockpot.operators.feed import classify_lines
from stockpot.sources.feed import FeedZones
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table


def reconcile(lines: DataFrame, zones: FeedZones, per_day: bool = True) -> DataFrame:
    """Compare input ``raw_line`` counts with the zones' row counts, per ``execution_date`` or in total.

    ``balanced`` is true if the input count equals the sum of the blank, validated and corrupted counts.
    Salvaged records are excluded because their source lines are already counted as corrupted.
    Raises an error if a zone's files do not match its schema.
    """
    zones.validated.check_schema()
    zones.corrupted.check_schema()
    group_keys = ["execution_date"] if per_day else []
    received = lines.select(*group_keys, is_blank("raw_line").alias("is_blank"))
    validated = zones.validated.read().selectExpr(
        *group_keys, "1 AS validated", "0 AS corrupted", "total_cook_time"
    )
    salvaged = zones.salvaged.read().selectExpr(
        *group_keys, "-1", "0", "-total_cook_time"
    )
    stored = validated.union(salvaged).union(
        zones.corrupted.read().selectExpr(*group_keys, "0", "1", "0D")
    )
    metrics = (
        received.unionByName(stored, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            expr("count(is_blank) AS n_lines"),
            expr("count_if(is_blank) AS n_blank"),
            expr("zeroifnull(sum(validated)) AS n_validated"),
            expr("zeroifnull(sum(corrupted)) AS n_corrupted"),
            zeroifnull(sum_minutes()).alias("validated_minutes"),
        )
    )
    return metrics.withColumn(
        "balanced", expr("n_lines = n_blank + n_validated + n_corrupted")
    )


def reconcile_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all feed lines into the two zones, partitioned by arrival date, and reconcile each date."""
    folder = folder or new_scratch_path(spark, "reconciled-zones")
    zones = FeedZones(spark, f"{folder}/validated", f"{folder}/corrupted")
    lines = read_table(spark, data_dir, "feed_lines").selectExpr(
        "raw_line",
        "string(file_id) AS source_file",
        "date(arrived_at) AS execution_date",
    )
    with stage("storing the feed lines"):
        zones.write_load(classify_lines(lines), "feed-lines")
    return reconcile(lines, zones)
