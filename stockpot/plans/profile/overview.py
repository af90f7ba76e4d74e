"""Summary statistics for the archive, computed over all records, including duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, nullifzero

from stockpot.functions.dates import lenient_date
from stockpot.functions.durations import lenient_minutes, mean_minutes, total_minutes
from stockpot.functions.text import clean_text, contains_keyword, site
from stockpot.operators.difficulty import DEFAULT_KEYWORD
from stockpot.operators.preprocess import process_field, with_difficulty
from stockpot.schema import TIME_FIELDS
from stockpot.sources.tables import read_table


def zero_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of records without a valid time, which the reports exclude as bad data."""
    return _compute_percentage(
        read_table(spark, data_dir, "recipe_archive"), total_minutes() == 0, "zero"
    )


def ingredient_share(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Compute the percentage of records whose ingredients contain ``keyword``."""
    archive = read_table(spark, data_dir, "recipe_archive")
    return _compute_percentage(
        archive, contains_keyword(clean_text("ingredients"), keyword), "matching"
    )


def _compute_percentage(
    records: DataFrame, condition: Column, metric_name: str
) -> DataFrame:
    flags = records.select(condition.alias("holds"))
    counts = flags.selectExpr(
        "count(1) AS n_records", f"count_if(holds) AS n_{metric_name}"
    )
    return counts.withColumn(
        f"{metric_name}_pct", expr(f"try_divide(100 * n_{metric_name}, n_records)")
    )


def mean_prep_and_cook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean preparation time and mean cooking time. Missing times count as 0."""
    archive = read_table(spark, data_dir, "recipe_archive")
    return archive.withColumns(
        {field: lenient_minutes(field) for field in TIME_FIELDS}
    ).agg(
        expr("count(1) AS n_records"),
        mean_minutes("prep_time").alias("avg_prep_time"),
        mean_minutes("cook_time").alias("avg_cook_time"),
    )


def publications_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per publication year, with the year-over-year change and a flag for the peak year."""
    archive = read_table(spark, data_dir, "recipe_archive")
    year = F.year(lenient_date("date_published")).alias("publication_year")
    yearly_counts = (
        archive.select(year)
        .groupBy("publication_year")
        .agg(expr("count(publication_year) AS n_records"))
    )
    # Unpartitioned windows are safe here: there is one row per year, so fewer than 10,000.
    prior_year_count_sql = "sum(n_records) OVER (ORDER BY publication_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return yearly_counts.filter("n_records > 0").selectExpr(
        "publication_year",
        "n_records",
        f"n_records - coalesce({prior_year_count_sql}, 0) AS change_from_prior_year",
        "n_records = max(n_records) OVER () AS is_peak",
    )


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source site by volume, missing times, missing images, beef records and mean cooking time."""
    records = with_difficulty(read_table(spark, data_dir, "recipe_archive")).select(
        site().alias("site"),
        process_field("url").alias("url"),
        process_field("image").alias("image"),
        nullifzero("total_cook_time").alias("usable_time"),
        contains_keyword(clean_text("ingredients"), "beef").alias("has_beef"),
    )
    return records.groupBy("site").agg(
        expr("count(1) AS n_records"),
        expr("count(DISTINCT url) AS n_urls"),
        expr("count_if(usable_time IS NULL) AS n_zero_time"),
        expr("count_if(image IS NULL) AS n_no_image"),
        expr("count_if(has_beef) AS n_beef"),
        mean_minutes("usable_time").alias("avg_total_cooking_time"),
    )
