"""The difficulty report: average total cooking time by difficulty for recipes containing an ingredient."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, when, year

from stockpot.functions.dates import lenient_date
from stockpot.functions.durations import (
    difficulty,
    lenient_minutes,
    mean_minutes_from_seconds,
    minutes_to_seconds,
)
from stockpot.functions.expressions import evaluate_once
from stockpot.functions.text import clean_text, contains_keyword
from stockpot.logs import stage
from stockpot.operators.difficulty import (
    DEFAULT_KEYWORD,
    REPORT_SCHEMA,
    average_by_difficulty,
    ingredient_report,
)
from stockpot.operators.preprocess import (
    filter_timed_records,
    with_difficulty,
    filter_by_ingredient,
)
from stockpot.operators.versions import IS_VERSION, get_latest_per_url
from stockpot.plans.ingest.archive_zone import store_archive
from stockpot.schema import TIME_FIELDS
from stockpot.sources.csv_reports import read_report, write_report
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table
from stockpot.sources.zones import Zone


def publish_difficulty_report(
    zone: Zone, report_path: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Overwrite the CSV report for an entire zone, sorted by descending average, and read it back."""
    with stage(f"difficulty report for {keyword!r}"):
        write_report(
            ingredient_report(zone.read(), keyword),
            report_path,
            desc("avg_total_cooking_time"),
        )
    return read_report(zone.spark, report_path, REPORT_SCHEMA)


def difficulty_report(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Compute the difficulty report from the raw archive, sorted by descending average, without writing any data."""
    matching_df = filter_timed_records(
        filter_by_ingredient(read_table(spark, data_dir, "recipe_archive"), keyword)
    )
    return (
        average_by_difficulty(matching_df)
        .select(*REPORT_SCHEMA)
        .orderBy(desc("avg_total_cooking_time"))
    )


def difficulty_report_csv(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    zone_path: str | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Load the archive into a zone and publish that zone's difficulty report as CSV."""
    zone = store_archive(spark, data_dir, zone_path)
    return publish_difficulty_report(
        zone, report_path or new_scratch_path(spark, "difficulty-report"), keyword
    )


def current_difficulty_report(
    spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Compute the difficulty report with recipes deduplicated to their latest version.

    Change events always take precedence over archive records. Each version is projected to its cooking
    time and a match flag first, to avoid shuffling recipe text.
    """
    fields = ("url", "ingredients", *TIME_FIELDS)
    archive_df = read_table(spark, data_dir, "recipe_archive").filter("url != ''")
    changes_df = read_table(spark, data_dir, "recipe_changes").filter(IS_VERSION)
    versions_df = changes_df.selectExpr(
        "true AS is_event", "changed_at AS made_at", "event_id AS id", *fields
    ).union(
        archive_df.selectExpr(
            "false", "CAST(arrival_date AS TIMESTAMP_NTZ)", "record_id", *fields
        )
    )
    flagged_df = with_difficulty(versions_df).withColumn(
        "matches", contains_keyword(clean_text("ingredients"), keyword)
    )
    latest_df = get_latest_per_url(
        flagged_df, ("is_event", "made_at", "id"), ("matches", "total_cook_time")
    )
    report_df = average_by_difficulty(
        latest_df.filter("matches AND total_cook_time != 0")
    )
    return report_df.withColumnRenamed("n_records", "n_recipes")


def difficulty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of record counts and average times by publication year, difficulty and ``has_beef``.

    Subtotals are labeled "all". The input is pre-aggregated so the cube does not expand each record eight times.
    """
    dimensions = {
        "publication_year": coalesce(
            year(lenient_date("date_published")).cast("string"), lit("unknown")
        ),
        "difficulty": difficulty(),
        "has_beef": when(
            contains_keyword(clean_text("ingredients"), "beef"), "yes"
        ).otherwise("no"),
    }
    records_df = (
        read_table(spark, data_dir, "recipe_archive")
        .withColumns({field: lenient_minutes(field) for field in TIME_FIELDS})
        .withColumn("total_cook_time", evaluate_once(expr("cook_time + prep_time")))
        .filter("total_cook_time != 0")
        .withColumns(dimensions)
    )
    aggregated_df = records_df.groupBy(*dimensions).agg(
        expr("count(1) AS n"),
        F.sum(minutes_to_seconds("prep_time")).alias("prep_seconds"),
        F.sum(minutes_to_seconds("cook_time")).alias("cook_seconds"),
    )
    n_records = F.sum("n")
    cube_df = aggregated_df.cube(*dimensions).agg(
        n_records.alias("n_records"),
        mean_minutes_from_seconds(F.sum("prep_seconds"), n_records).alias(
            "avg_prep_time"
        ),
        mean_minutes_from_seconds(F.sum("cook_seconds"), n_records).alias(
            "avg_cook_time"
        ),
        mean_minutes_from_seconds(
            expr("sum(prep_seconds + cook_seconds)"), n_records
        ).alias("avg_total_cooking_time"),
    )
    return cube_df.fillna("all", list(dimensions))
