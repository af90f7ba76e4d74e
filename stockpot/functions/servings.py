"""Parsing of serving counts from free-text recipe yields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, regexp_extract, trim

from stockpot.functions.expressions import evaluate_once
from stockpot.functions.ingredient_lines import (
    QUANTITY_PATTERN,
    parse_amount,
    strip_markup,
)
from stockpot.functions.text import clean_text

# Yield units that count as one serving each. Loaves, tins, litres and similar units are excluded.
SERVING_NOUNS = "serving serve portion people person piece slice cookie muffin bar square roll pancake".split()

_PREFIX_PATTERN = (
    "(?:(?:serves|servings|feeds|for|makes|yields?|about|around|up to):? )*+"
)
_SUFFIX_PATTERN = (
    rf"(?: (?:{'|'.join(SERVING_NOUNS)})s?\b.*+| ?[.!]?| ?[,(] ?\D.*+| \(.*+)"
)
_SERVINGS_PATTERN = rf"(?s)\A{_PREFIX_PATTERN}{QUANTITY_PATTERN}{_SUFFIX_PATTERN}\z"


def with_servings(raw_df: DataFrame) -> DataFrame:
    """Replace ``recipe_yield`` with ``servings``: 5 for "Serves 4-6", 24 for "2 dozen", null for "1 loaf" or 0."""
    other_cols = raw_df.drop("recipe_yield").columns
    cleaned_df = raw_df.withColumn(
        "recipe_yield", clean_text("recipe_yield", join_words=False)
    )
    stripped_df = cleaned_df.select(
        *other_cols,
        evaluate_once(trim(strip_markup("recipe_yield"))).alias("recipe_yield"),
    )
    group_names = ("fewest", "most", "dozen")
    parsed_df = stripped_df.withColumns(
        {
            name: regexp_extract("recipe_yield", _SERVINGS_PATTERN, i)
            for i, name in enumerate(group_names, 1)
        }
    )
    parsed_df = parsed_df.withColumn("most", expr("IF(most = '', fewest, most)"))
    midpoint = (parse_amount("fewest", "dozen") + parse_amount("most", "dozen")) / 2
    return parsed_df.select(
        *other_cols, evaluate_once(midpoint).alias("servings")
    ).withColumn("servings", expr("nullif(servings, 0)"))
