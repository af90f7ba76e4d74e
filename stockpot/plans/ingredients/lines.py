"""Split, parse and count the lines of the free-text ingredients column."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, posexplode

from stockpot.functions.expressions import evaluate_once
from stockpot.functions.ingredient_lines import (
    LINE_FIELDS,
    parse_amount,
    parse_ingredient_line,
    strip_markup,
    split_lines,
    normalize_unit,
)
from stockpot.functions.text import clean_text, split_text_lines
from stockpot.operators.keywords import Vocabulary, read_vocabulary
from stockpot.sources.tables import read_table

TASKS_PER_MERGE = 256


def structure_ingredient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archive record's ingredients into one row per line, with quantity, unit, food and note."""
    lines = explode_ingredient_lines(
        read_table(spark, data_dir, "recipe_archive").select("record_id", "ingredients")
    )
    return parse_ingredient_lines(lines, read_vocabulary(spark, data_dir))


def explode_ingredient_lines(records: DataFrame) -> DataFrame:
    """Explode raw ``ingredients`` into one row per non-empty ``ingredient_line``, with its ``line_no``."""
    other_columns = [column for column in records.columns if column != "ingredients"]
    cleaned = records.withColumn(
        "ingredients", clean_text("ingredients", join_words=False)
    )
    lines = cleaned.select(
        *other_columns, posexplode(split_lines(strip_markup("ingredients")))
    )
    return lines.selectExpr(
        *other_columns, "pos + 1 AS line_no", "col AS ingredient_line"
    )


def parse_ingredient_lines(lines: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Parse each ``ingredient_line`` into quantity, unit, food and preparation note.

    "2 to 3 large onions, diced" yields ``quantity`` 2, ``quantity_max`` 3, a null ``unit``, ``food``
    "onions" and ``note`` "large, diced". ``keyword`` is the first vocabulary entry matched in the
    line, ignoring accents. A size in parentheses, as in "2 (14 oz) cans", is added to the note.
    Missing fields are null, and no rows are dropped.
    """
    parsed = lines.withColumn(
        "parts", evaluate_once(parse_ingredient_line("ingredient_line"))
    ).selectExpr(
        *lines.columns,
        *(
            f"trim(parts[{index}]) AS {field}"
            for index, field in enumerate(LINE_FIELDS)
        ),
    )
    remark_sql = "IF(remark = '', NULL, trim(BOTH ', ' FROM translate(replace(remark, ' (', ', '), '()', '')))"
    return parsed.select(
        *lines.columns,
        parse_amount("amount", "dozen").alias("quantity"),
        parse_amount("amount_to", "dozen").alias("quantity_max"),
        normalize_unit("unit").alias("unit"),
        expr("nullif(food, '') AS food"),
        expr(
            f"nullif(array_join(array_remove(array(size, unit_size, qualifier, {remark_sql}), ''), ', '), '') AS note"
        ),
        vocabulary.keyword(
            vocabulary.first_food(expr("concat_ws(' ', food, remark)"))
        ).alias("keyword"),
    )


def approx_common_ingredient_lines(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the cleaned lines that make up at least ``min_share`` of all lines, with estimated counts.

    Each task builds a fixed-size frequent-items sketch, so no lines are shuffled. The count error is
    less than ``min_share / 4`` of all lines, and no line with a share below ``min_share / 2`` is reported.
    """
    # The sketch's error bound is 3.5 / max_items_tracked of the total item count.
    max_items_tracked = math.ceil(16 / min_share)
    k = math.ceil(2 / min_share)
    archive = read_table(spark, data_dir, "recipe_archive")
    lines = archive.select(
        explode(split_text_lines(clean_text("ingredients"))).alias("line")
    )
    # Merge in two stages so that no single task has to combine every task's sketch.
    sketches = (
        lines.withColumn(
            "merge_group", expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}")
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(line, {max_items_tracked}) AS sketch"),
            expr("count(1) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark fails when combining zero sketches.
    top_k = sketches.groupBy(lit("all")).agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {k}) AS top"
        ),
        expr("sum(n) AS total_lines"),
    )
    estimates = top_k.selectExpr(
        "inline(top) AS (ingredient_line, estimated_count)", "total_lines"
    )
    return estimates.filter(f"estimated_count >= {0.75 * min_share}D * total_lines")
