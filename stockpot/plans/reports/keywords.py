"""Reports covering all ingredient keywords. Each report scans the archive only once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    col,
    desc,
    explode,
    expr,
    row_number,
    year,
)

from stockpot.functions.dates import lenient_date
from stockpot.functions.text import clean_text
from stockpot.logs import stage
from stockpot.operators.difficulty import average_by_difficulty
from stockpot.operators.keywords import read_vocabulary
from stockpot.operators.preprocess import filter_timed_records, with_difficulty
from stockpot.operators.versions import get_latest_archive_records
from stockpot.schema import Schema
from stockpot.sources.csv_reports import read_report, write_report
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table

KEYWORD_REPORT_SCHEMA: Schema = {
    "keyword": "string",
    "difficulty": "string",
    "n_records": "bigint",
    "avg_total_cooking_time": "double",
}
QUANTILE_ACCURACY = 400


def difficulty_report_all_keywords(
    spark: SparkSession, data_dir: str, report_path: str | None = None
) -> DataFrame:
    """Publish the difficulty report for all keywords as one CSV, sorted by keyword and then descending average."""
    vocabulary = read_vocabulary(spark, data_dir)
    records_df = filter_timed_records(read_table(spark, data_dir, "recipe_archive"))
    matches_df = records_df.withColumn(
        "number", explode(vocabulary.substrings(clean_text("ingredients")))
    )
    report_df = average_by_difficulty(matches_df, "number").withColumn(
        "keyword", vocabulary.keyword("number")
    )
    report_path = report_path or new_scratch_path(spark, "keyword-report")
    with stage("difficulty report for all keywords"):
        write_report(
            report_df.select(*KEYWORD_REPORT_SCHEMA),
            report_path,
            "keyword",
            desc("avg_total_cooking_time"),
        )
    return read_report(spark, report_path, KEYWORD_REPORT_SCHEMA)


def food_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difficulty report for each food group (an ingredient list entry and all its descendants).

    A record is counted once per group, even if it matches several of the group's keywords.
    """
    vocabulary = read_vocabulary(spark, data_dir)
    records_df = filter_timed_records(read_table(spark, data_dir, "recipe_archive"))
    memberships_df = records_df.withColumn(
        "group", explode(vocabulary.food_groups(clean_text("ingredients")))
    )
    return average_by_difficulty(memberships_df, "group").select(
        vocabulary.group_id("group").alias("keyword_id"),
        "difficulty",
        "n_records",
        "avg_total_cooking_time",
    )


def keyword_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each keyword's share of records and rank per publication year, including keywords with no matches."""
    vocabulary = read_vocabulary(spark, data_dir)
    archive_df = read_table(spark, data_dir, "recipe_archive")
    dated_df = archive_df.withColumn(
        "publication_year", year(lenient_date("date_published"))
    ).dropna(subset="publication_year")
    # Append the sentinel -1 to every record so that yearly totals are computed in the same pass.
    matches_df = dated_df.withColumn(
        "number",
        explode(array_append(vocabulary.substrings(clean_text("ingredients")), -1)),
    )
    counts_df = matches_df.groupBy("publication_year", "number").agg(
        expr("count(1) AS n")
    )
    # Fan out each yearly total to all keywords so that those with no matches also get a row.
    fan_out_sql = f"explode(IF(number < 0, sequence(-1L, {len(vocabulary) - 1}L), array(number))) AS receiver"
    return (
        counts_df.selectExpr("*", fan_out_sql)
        .filter("receiver >= 0")
        .groupBy("publication_year", "receiver")
        .agg(
            expr("sum(IF(number < 0, 0, n)) AS n_matching"),
            expr("sum(IF(number < 0, n, 0)) AS n_records"),
        )
        .withColumn("keyword", vocabulary.keyword("receiver"))
        .selectExpr(
            "publication_year",
            "keyword",
            "n_matching",
            "100 * n_matching / n_records AS matching_pct",
            "rank() OVER (PARTITION BY publication_year ORDER BY n_matching DESC) AS year_rank",
        )
    )


def quickest_recipes_per_keyword(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the ``places`` quickest recipes per keyword, using each recipe's latest archive version.

    Spark applies the limit within each task before the shuffle, so frequent keywords do not cause skew.
    """
    vocabulary = read_vocabulary(spark, data_dir)
    archive_df = read_table(spark, data_dir, "recipe_archive")
    tagged_df = with_difficulty(archive_df).withColumn(
        "numbers", vocabulary.substrings(clean_text("ingredients"))
    )
    latest_df = get_latest_archive_records(
        tagged_df, ["name", "numbers", "total_cook_time"]
    ).filter("total_cook_time != 0")
    matches_df = latest_df.withColumn("number", explode("numbers"))
    rank = row_number().over(
        Window.partitionBy("number").orderBy("total_cook_time", "record_id")
    )
    quickest_df = matches_df.withColumn("place", rank).filter(col("place") <= places)
    return quickest_df.select(
        vocabulary.keyword("number").alias("keyword"),
        "place",
        "record_id",
        "url",
        clean_text("name").alias("name"),
        "total_cook_time",
    )


def approx_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of total cooking time per keyword, with a rank error of at most 0.25%."""
    vocabulary = read_vocabulary(spark, data_dir)
    records_df = filter_timed_records(read_table(spark, data_dir, "recipe_archive"))
    matches_df = records_df.withColumn(
        "number", explode(vocabulary.substrings(clean_text("ingredients")))
    )
    quantiles_df = matches_df.groupBy("number").agg(
        expr("count(1) AS n_records"),
        expr(
            f"percentile_approx(total_cook_time, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY}) AS quantiles"
        ),
    )
    return quantiles_df.withColumn("keyword", vocabulary.keyword("number")).selectExpr(
        "keyword",
        "n_records",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )
