"""The full preprocessing pipeline and its individual steps. None of them requires a shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockpot.functions.durations import difficulty
from stockpot.operators.feed import parse_lines
from stockpot.operators.preprocess import preprocess, process_field
from stockpot.schema import (
    RECIPE_FIELDS,
    TEXT_FIELDS,
    TIME_FIELDS,
    VALIDATED_RECORD_SCHEMA,
)
from stockpot.sources.tables import read_table


def preprocess_recipes(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Preprocess all archive records and add the run date, which defaults to today."""
    return preprocess(read_table(spark, data_dir, "recipe_archive"), run_date).select(
        "record_id", *VALIDATED_RECORD_SCHEMA
    )


def read_recipe_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed line into the nine raw fields and a status of parsed, blank or malformed."""
    return parse_lines(read_table(spark, data_dir, "feed_lines")).select(
        "line_id", "status", *RECIPE_FIELDS
    )


def duration_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cook, prep and total time in minutes, along with its difficulty."""
    minutes_df = _read_processed_fields(spark, data_dir, TIME_FIELDS)
    return minutes_df.withColumn(
        "total_cook_time", expr("cook_time + prep_time")
    ).withColumn("difficulty", difficulty())


def published_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's publication date, or null if it cannot be parsed."""
    return _read_processed_fields(spark, data_dir, ("date_published",))


def clean_recipe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four cleaned free-text fields of each record."""
    return _read_processed_fields(spark, data_dir, TEXT_FIELDS)


def _read_processed_fields(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...]
) -> DataFrame:
    archive_df = read_table(spark, data_dir, "recipe_archive")
    return archive_df.select(
        "record_id", *(process_field(field).alias(field) for field in fields)
    )
