"""Diffs and metrics for recipe edits. An edit is a pair of consecutive versions of one recipe."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, equal_null, expr, when

from stockpot.functions.durations import difficulty, mean_minutes
from stockpot.functions.text import clean_text, fingerprint, site, split_text_lines
from stockpot.operators.preprocess import process_fields, process_field, with_difficulty
from stockpot.operators.versions import (
    filter_valid_versions,
    pair_with_previous_version,
    build_version_sequences,
)
from stockpot.schema import CONTENT_FIELDS, TEXT_FIELDS, TIME_FIELDS
from stockpot.sources.tables import read_table


def recipe_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edit and changed field, with the old and new raw values.

    Values that are equal after processing, such as PT90M and PT1H30M, count as unchanged.
    Only fields whose raw values differ are processed.
    """
    struct_template = (
        "struct('{0}' AS field_name, previous_{0} AS old_value, {0} AS new_value)"
    )
    field_structs = ", ".join(map(struct_template.format, CONTENT_FIELDS))
    candidates = (
        pair_with_previous_version(
            read_table(spark, data_dir, "recipe_changes"), CONTENT_FIELDS
        )
        .selectExpr(
            "event_id", "url", "previous_event_id", f"inline(array({field_structs}))"
        )
        .filter("NOT old_value <=> new_value")
    )
    changed = candidates.filter(~_equal_after_processing())
    return changed.select(
        "event_id", "field_name", "url", "previous_event_id", "old_value", "new_value"
    )


def _equal_after_processing() -> Column:
    def is_unchanged(field: str) -> Column:
        return equal_null(
            process_field(field, "old_value"), process_field(field, "new_value")
        )

    return (
        when(col("field_name").isin(*TEXT_FIELDS), is_unchanged("name"))
        .when(col("field_name").isin(*TIME_FIELDS), is_unchanged("cook_time"))
        .when(col("field_name") == "date_published", is_unchanged("date_published"))
        .otherwise(is_unchanged("image"))
    )


def get_ingredient_edits(changes: DataFrame) -> DataFrame:
    """Return the edits whose raw ``ingredients`` differ from ``previous_ingredients``."""
    return pair_with_previous_version(changes, ["ingredients"]).filter(
        "NOT ingredients <=> previous_ingredients"
    )


def ingredient_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ingredient lines added or removed by each edit, ignoring order and duplicates."""
    lines = get_ingredient_edits(
        read_table(spark, data_dir, "recipe_changes")
    ).withColumns(
        {
            "old": split_text_lines(clean_text("previous_ingredients")),
            "new": split_text_lines(clean_text("ingredients")),
        }
    )
    diff_expr = (
        "map('added', array_except(new, old), 'removed', array_except(old, new))"
    )
    return lines.selectExpr(
        "event_id", "url", f"explode({diff_expr}) AS (change_kind, lines)"
    ).selectExpr("event_id", "explode(lines) AS ingredient_line", "url", "change_kind")


def difficulty_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit count, recipe count and mean change in minutes for each difficulty transition."""
    edits = pair_with_previous_version(
        with_difficulty(read_table(spark, data_dir, "recipe_changes")),
        ["total_cook_time"],
    )
    return (
        edits.withColumn("change", expr("total_cook_time - previous_total_cook_time"))
        .groupBy(
            difficulty("previous_total_cook_time").alias("from_difficulty"),
            difficulty().alias("to_difficulty"),
        )
        .agg(
            expr("count(1) AS n_edits"),
            expr("count(DISTINCT url) AS n_recipes"),
            mean_minutes("change").alias("avg_minutes_change"),
        )
    )


def edit_outcomes_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wasted edits per site: no-ops and reverts of the previous edit.

    Versions are compared by a fingerprint of their processed fields, so no recipe text is shuffled.
    """
    sequences = build_version_sequences(read_table(spark, data_dir, "recipe_changes"))
    changes = process_fields(read_table(spark, data_dir, "recipe_changes"))
    versions = filter_valid_versions(
        changes.withColumn("content", fingerprint(*CONTENT_FIELDS)), ["content"]
    )
    with_lag1 = sequences.with_previous(sequences.thinned(versions), ["content"])
    with_lag1 = with_lag1.withColumnRenamed("previous_content", "before")
    with_lag2 = sequences.with_previous(with_lag1, ["before"]).filter(
        "before IS NOT NULL"
    )
    site_counts = with_lag2.groupBy(site().alias("site")).agg(
        expr("count(1) AS n_edits"),
        expr("count_if(content = before) AS n_unchanged"),
        expr("count_if(content != before AND content = previous_before) AS n_undoing"),
    )
    return site_counts.withColumn(
        "wasted_pct", expr("100 * (n_unchanged + n_undoing) / n_edits")
    )
