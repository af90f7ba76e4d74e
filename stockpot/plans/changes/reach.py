"""Approximate distinct counts of changed recipes, computed from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_agg

from stockpot.logs import stage
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table

# HyperLogLog sketches with 2**14 registers: at most 16 KiB each, with a standard error of 0.8%.
SKETCH_BITS = 14


def build_daily_summaries(changes: DataFrame) -> DataFrame:
    """Aggregate each arrival day into a delivery count and a sketch of its urls."""
    by_day = changes.filter("url != ''").groupBy(
        expr("date(arrived_at) AS arrival_day")
    )
    return by_day.agg(
        expr("count(1) AS n_deliveries"),
        hll_sketch_agg("url", SKETCH_BITS).alias("urls"),
    )


def estimate_changed_recipe_counts(summaries: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct recipe counts by merging sketches."""
    # The unpartitioned windows are safe: there is only one row per day.
    estimate_template = "hll_sketch_estimate(hll_union_agg(urls) OVER (ORDER BY unix_date(arrival_day) RANGE {} PRECEDING))"
    return summaries.selectExpr(
        "arrival_day",
        "n_deliveries",
        "hll_sketch_estimate(urls) AS recipes_day",
        f"{estimate_template.format(6)} AS recipes_week",
        f"{estimate_template.format('UNBOUNDED')} AS recipes_to_date",
    )


def approx_changed_recipes(
    spark: SparkSession, data_dir: str, summary_path: str | None = None
) -> DataFrame:
    """Write daily change event summaries to a new table and estimate all distinct counts from that table."""
    summaries = build_daily_summaries(read_table(spark, data_dir, "recipe_changes"))
    summary_path = summary_path or new_scratch_path(spark, "daily-summaries")
    with stage("daily summaries"):
        summaries.write.parquet(summary_path)
    return estimate_changed_recipe_counts(
        spark.read.schema(summaries.schema).parquet(summary_path)
    )
