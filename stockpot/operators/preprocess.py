"""Transform raw recipe fields into the processed records stored in data zones and read by reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_date, expr, lit

from stockpot.functions.dates import lenient_date
from stockpot.functions.durations import difficulty, lenient_minutes, total_minutes
from stockpot.functions.expressions import evaluate_once, quoted
from stockpot.functions.text import clean_text, contains_keyword
from stockpot.schema import RECIPE_FIELDS, TEXT_FIELDS, TIME_FIELDS


def process_field(field: str, column: str | None = None) -> Column:
    """Return an expression that parses or cleans a recipe field read from ``column`` (default: the field name)."""
    column = column or field
    if field in TIME_FIELDS:
        return lenient_minutes(column)
    if field in TEXT_FIELDS:
        return clean_text(column)
    if field == "date_published":
        return lenient_date(column)
    return expr(f"nullif({quoted(column)}, '')")


def process_fields(raw_df: DataFrame) -> DataFrame:
    """Process the nine recipe fields and add ``total_cook_time``. Other columns pass through.

    Durations are converted to minutes, the publication date is parsed, free text is cleaned and empty strings
    become null. The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    processed_df = raw_df.withColumns(
        {field: process_field(field) for field in RECIPE_FIELDS}
    )
    return processed_df.withColumn("total_cook_time", expr("cook_time + prep_time"))


def preprocess(raw_df: DataFrame, run_date: date | None = None) -> DataFrame:
    """Process raw records and add the run's ``execution_date``, which defaults to the current date."""
    return process_fields(raw_df).withColumn(
        "execution_date", lit(run_date) if run_date else current_date()
    )


def with_difficulty(raw_df: DataFrame) -> DataFrame:
    """Add ``total_cook_time`` and ``difficulty`` to raw records, leaving the raw fields unchanged."""
    return raw_df.withColumn(
        "total_cook_time", evaluate_once(total_minutes())
    ).withColumn("difficulty", difficulty())


def filter_timed_records(raw_df: DataFrame) -> DataFrame:
    """Return raw records with a nonzero total time, adding ``total_cook_time`` and ``difficulty``."""
    return with_difficulty(raw_df).filter("total_cook_time != 0")


def filter_by_ingredient(raw_df: DataFrame, keyword: str) -> DataFrame:
    """Return raw records whose cleaned ingredients contain ``keyword``."""
    return raw_df.filter(contains_keyword(clean_text("ingredients"), keyword))
