"""Difficulty report aggregations shared by batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from stockpot.functions.durations import difficulty, mean_minutes
from stockpot.functions.text import contains_keyword
from stockpot.schema import Schema

DEFAULT_KEYWORD = "beef"
REPORT_SCHEMA: Schema = {"difficulty": "string", "avg_total_cooking_time": "double"}


def average_by_difficulty(records: DataFrame, *group_cols: str) -> DataFrame:
    """Return the record count and mean ``total_cook_time`` (two decimals) by ``group_cols`` and difficulty."""
    return records.groupBy(*group_cols, difficulty().alias("difficulty")).agg(
        expr("count(1) AS n_records"),
        F.round(mean_minutes(), 2).alias("avg_total_cooking_time"),
    )


def ingredient_report(records: DataFrame, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Average total cooking time by difficulty for processed records whose ingredients contain ``keyword``.

    Results are sorted by average, descending. Records with a total time of 0 are excluded as invalid.
    """
    matching = records.filter(contains_keyword(col("ingredients"), keyword)).filter(
        "total_cook_time != 0"
    )
    return (
        average_by_difficulty(matching)
        .select(*REPORT_SCHEMA)
        .orderBy(desc("avg_total_cooking_time"))
    )
