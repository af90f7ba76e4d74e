"""Distribution of total cooking time across records with a valid time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, try_divide

from stockpot.functions.durations import mean_minutes_from_seconds, minutes_to_seconds
from stockpot.functions.text import clean_text, contains_keyword, parse_yield_amount
from stockpot.operators.preprocess import filter_timed_records
from stockpot.operators.quantiles import compute_time_percentiles
from stockpot.sources.tables import read_table


def cooking_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentiles, minimum and maximum of total time per difficulty."""
    return compute_time_percentiles(
        filter_timed_records(read_table(spark, data_dir, "recipe_archive")),
        "difficulty",
        (50, 90, 99),
    )


def cooking_time_histogram(
    spark: SparkSession, data_dir: str, band_minutes: int = 15, n_bands: int = 17
) -> DataFrame:
    """Count all records and beef records per band of total time. The last band has no upper bound."""
    records = filter_timed_records(
        read_table(spark, data_dir, "recipe_archive")
    ).select(
        expr(f"least(floor(total_cook_time / {band_minutes}), {n_bands - 1}) AS band"),
        lit(True).alias("is_record"),
        contains_keyword(clean_text("ingredients"), "beef").alias("has_beef"),
    )
    all_bands = spark.range(n_bands, numPartitions=1).toDF("band")
    band_counts = (
        records.unionByName(all_bands, allowMissingColumns=True)
        .groupBy("band")
        .agg(
            expr("count_if(is_record) AS n_records"),
            expr("count_if(has_beef) AS n_beef"),
        )
    )
    return band_counts.selectExpr(
        f"CAST(band * {band_minutes} AS INT) AS from_minutes",
        "n_records",
        "n_beef",
        "try_divide(100 * sum(n_records) OVER (ORDER BY band), sum(n_records) OVER ()) AS cumulative_pct",
    )


def time_by_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean total time for each amount parsed from the free-text yield. An amount of 0 means unknown.

    Yield strings have low cardinality, so records are pre-aggregated by string and each is cleaned only once.
    """
    records = filter_timed_records(read_table(spark, data_dir, "recipe_archive"))
    totals_by_text = records.groupBy("recipe_yield").agg(
        expr("count(1) AS n"), F.sum(minutes_to_seconds()).alias("seconds")
    )
    stats_by_amount = (
        totals_by_text.withColumn(
            "yield_amount", parse_yield_amount(clean_text("recipe_yield"))
        )
        .groupBy("yield_amount")
        .agg(
            expr("sum(n) AS n_records"),
            mean_minutes_from_seconds(F.sum("seconds"), F.sum("n")).alias(
                "avg_total_cooking_time"
            ),
        )
    )
    return stats_by_amount.withColumn(
        "minutes_per_unit", try_divide("avg_total_cooking_time", "yield_amount")
    )
