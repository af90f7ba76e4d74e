"""Ingredient amounts per serving, in metric units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stockpot.functions.ingredient_lines import to_metric_measure
from stockpot.functions.servings import with_servings
from stockpot.operators.keywords import read_vocabulary
from stockpot.plans.ingredients.lines import (
    explode_ingredient_lines,
    parse_ingredient_lines,
)
from stockpot.sources.tables import read_table


def ingredient_amounts_per_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical amount of each ingredient per serving, for purchase planning and outlier detection.

    Weights are converted to the ``measure`` "gram" and volumes to "milliliter". Other units are unchanged,
    and unitless quantities use "piece". Ranges use their midpoint. The typical amount is the geometric
    mean, which is robust to occasional typos. It is computed over ``n_lines`` lines; ``n_without_servings``
    counts those excluded because the recipe yield has no serving count. Lines are pre-aggregated so that
    each distinct line is parsed once.
    """
    archive = read_table(spark, data_dir, "recipe_archive")
    lines = explode_ingredient_lines(
        with_servings(archive.select("ingredients", "recipe_yield"))
    )
    line_stats = lines.groupBy("ingredient_line").agg(
        expr("count(1) AS n_all"),
        expr("count(servings) AS n"),
        expr("sum(ln(servings)) AS log_servings"),
    )
    return (
        parse_ingredient_lines(line_stats, read_vocabulary(spark, data_dir))
        .withColumn("metric", to_metric_measure("unit"))
        .withColumn(
            "amount",
            expr("(quantity + coalesce(quantity_max, quantity)) / 2 * metric.size"),
        )
        .filter("keyword IS NOT NULL AND amount > 0")
        .groupBy("keyword", "metric.measure")
        .agg(
            expr("sum(n) AS n_lines"),
            expr(
                "exp(try_divide(sum(n * ln(amount) - log_servings), sum(n))) AS typical_amount"
            ),
            expr("sum(n_all - n) AS n_without_servings"),
        )
    )
