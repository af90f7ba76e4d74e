"""Data quality checks on archive records: completeness, rule violations, duplicates and keyword false positives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, when

from stockpot.functions.text import clean_text, fingerprint
from stockpot.operators.keywords import read_vocabulary
from stockpot.operators.preprocess import process_fields
from stockpot.schema import CONTENT_FIELDS, RECIPE_FIELDS
from stockpot.sources.tables import read_table

# Maps each rule name to a SQL predicate that is true when a processed record violates it.
QUALITY_RULES = {
    "no_name": "name IS NULL",
    "no_ingredients": "ingredients IS NULL",
    "no_url": "url IS NULL",
    "zero_time": "total_cook_time = 0",
    "no_date": "coalesce(raw_date, '') = ''",
    "bad_date": "raw_date != '' AND date_published IS NULL",
    "future_date": "date_published > arrival_date",
}
_LONG_VALUE_BYTES = 100


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, populated and distinct raw values per field and arrival date."""
    archive_df = read_table(spark, data_dir, "recipe_archive")
    unpivoted_df = archive_df.unpivot(
        "arrival_date", list(RECIPE_FIELDS), "field_name", "value"
    )
    is_long_value = expr(f"octet_length(value) > {_LONG_VALUE_BYTES}")
    value_counts_df = unpivoted_df.groupBy(
        "arrival_date",
        "field_name",
        expr("length(value) AS length"),
        expr("trim(value) != '' AS filled"),
        when(is_long_value, fingerprint("value"))
        .otherwise(expr("CAST(value AS BINARY)"))
        .alias("identity"),
    ).agg(expr("count(1) AS n"))
    return value_counts_df.groupBy("arrival_date", "field_name").agg(
        expr("sum(IF(filled IS NULL, n, 0)) AS n_null"),
        expr("sum(IF(NOT filled, n, 0)) AS n_blank"),
        expr("sum(IF(filled, n, 0)) AS n_filled"),
        expr("count_if(filled) AS n_distinct"),
        expr("max(IF(filled, length, NULL)) AS max_length"),
    )


def record_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record and violated quality rule. Valid records produce no rows."""
    archive_df = read_table(spark, data_dir, "recipe_archive")
    records_df = process_fields(
        archive_df.selectExpr("*", "date_published AS raw_date")
    )
    violations_sql = ", ".join(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in QUALITY_RULES.items()
    )
    checks_df = records_df.selectExpr(
        "record_id", f"explode(array({violations_sql})) AS rule_name", "arrival_date"
    )
    return checks_df.filter("rule_name IS NOT NULL")


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate records, which match on all processed fields and inflate counts."""
    records_df = process_fields(read_table(spark, data_dir, "recipe_archive"))
    groups_df = (
        records_df.withColumn("content", fingerprint(*CONTENT_FIELDS))
        .groupBy("url", "content")
        .agg(
            expr("min(record_id) AS first_record_id"),
            expr("count(1) AS n_copies"),
            expr("min(arrival_date) AS first_arrival"),
            expr("max(arrival_date) AS last_arrival"),
        )
    )
    return groups_df.filter("n_copies > 1").select(
        "first_record_id", "url", "n_copies", "first_arrival", "last_arrival"
    )


def keyword_false_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count false positives per keyword: matches found only inside other words, such as "egg" in "eggplant"."""
    vocabulary = read_vocabulary(spark, data_dir)
    archive_df = read_table(spark, data_dir, "recipe_archive")
    n_keywords = len(vocabulary)
    matches_df = archive_df.select(
        explode(vocabulary.substrings_and_words(clean_text("ingredients"))).alias("hit")
    )
    all_keywords_df = spark.range(n_keywords, numPartitions=1).toDF("number")
    counts_df = (
        matches_df.selectExpr(
            f"hit % {n_keywords} AS number", f"hit >= {n_keywords} AS is_word"
        )
        .unionByName(all_keywords_df, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            expr("count_if(NOT is_word) AS n_substring"),
            expr("count_if(is_word) AS n_whole_word"),
        )
    )
    return counts_df.withColumn("keyword", vocabulary.keyword("number")).selectExpr(
        "keyword",
        "n_substring",
        "n_whole_word",
        "n_substring - n_whole_word AS n_false_hits",
    )
