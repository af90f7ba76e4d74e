"""Sensitivity analysis of the difficulty report against known limitations of its rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from stockpot.functions.durations import difficulty, has_calendar_part, strict_minutes
from stockpot.functions.text import clean_text, contains_whole_word
from stockpot.operators.difficulty import DEFAULT_KEYWORD
from stockpot.operators.preprocess import with_difficulty, filter_by_ingredient
from stockpot.schema import TIME_FIELDS
from stockpot.sources.tables import read_table


def difficulty_report_variants(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    plausible_minutes: int = 1440,
) -> DataFrame:
    """Compute the baseline ("published") difficulty report and one variant per stricter rule in a single pass.

    "whole_word" matches whole words only, so "beefsteak" does not match "beef". "plausible_times" excludes totals
    above ``plausible_minutes``. "strict_durations" parses days and fractions, and treats values that are not
    ISO 8601, or that contain years or months, as 0. ``change`` is the variant's average minus the baseline average.
    """
    records_df = with_difficulty(
        filter_by_ingredient(read_table(spark, data_dir, "recipe_archive"), keyword)
    )
    total_minutes = col("total_cook_time")
    cook_minutes, prep_minutes = (
        when(~has_calendar_part(field), strict_minutes(field)).otherwise(0)
        for field in TIME_FIELDS
    )
    variants = {
        "published": total_minutes,
        "whole_word": when(
            contains_whole_word(clean_text("ingredients"), keyword), total_minutes
        ),
        "plausible_times": when(total_minutes <= plausible_minutes, total_minutes),
        "strict_durations": cook_minutes + prep_minutes,
    }
    unpivoted_df = (
        records_df.withColumns(variants)
        .unpivot([], list(variants), "variant", "minutes")
        .filter("minutes != 0")
    )
    report_df = unpivoted_df.groupBy(
        "variant", difficulty("minutes").alias("difficulty")
    ).agg(expr("count(1) AS n_records"), expr("avg(minutes) AS avg_total_cooking_time"))
    baseline_avg_sql = "max(IF(variant = 'published', avg_total_cooking_time, NULL)) OVER (PARTITION BY difficulty)"
    return report_df.withColumn(
        "change", expr(f"avg_total_cooking_time - {baseline_avg_sql}")
    )
