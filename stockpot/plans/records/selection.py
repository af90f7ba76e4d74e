"""Filter recipes by ingredient."""

from pyspark.sql import DataFrame, SparkSession

from stockpot.operators.difficulty import DEFAULT_KEYWORD
from stockpot.operators.preprocess import (
    process_field,
    filter_timed_records,
    filter_by_ingredient,
)
from stockpot.sources.tables import read_table


def recipes_with_ingredient(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Return records that contain the ingredient and have a usable cooking time, along with their difficulty."""
    matching_df = filter_timed_records(
        filter_by_ingredient(read_table(spark, data_dir, "recipe_archive"), keyword)
    )
    return matching_df.select(
        "record_id",
        process_field("name").alias("name"),
        process_field("url").alias("url"),
        "total_cook_time",
        "difficulty",
    )
