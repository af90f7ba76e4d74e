"""Ingredient co-occurrence and frequent itemsets.

Pairs where one keyword is a substring of the other ("egg", "egg yolks") co-occur trivially and are excluded.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size, transform

from stockpot.functions.text import clean_text
from stockpot.operators.itemsets import find_frequent_itemsets, count_item_pairs
from stockpot.operators.keywords import Vocabulary, read_vocabulary
from stockpot.sources.scratch import store
from stockpot.sources.tables import read_table


def ingredient_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each keyword pair. A ``lift`` above 1 indicates above-chance co-occurrence."""
    vocabulary = read_vocabulary(spark, data_dir)
    pairs = _get_non_substring_pairs(
        _read_baskets(spark, data_dir, vocabulary), vocabulary
    )
    lift_sql = "double(n_both) * n_baskets / (double(n_a) * n_b) AS lift"
    return pairs.selectExpr("keyword_a", "keyword_b", "n_both", lift_sql)


def frequent_ingredient_sets(
    spark: SparkSession, data_dir: str, min_percent: float = 2.0, max_size: int = 5
) -> DataFrame:
    """Find all itemsets of two to ``max_size`` keywords that occur in at least ``min_percent`` of the records."""
    if max_size < 2 or min_percent <= 0:
        raise ValueError("max_size must be at least 2 and min_percent above 0")
    vocabulary = read_vocabulary(spark, data_dir)
    baskets = store(_read_baskets(spark, data_dir, vocabulary), "baskets")
    min_support_count = math.ceil(Fraction(str(min_percent)) * baskets.count() / 100)
    itemsets = find_frequent_itemsets(
        baskets,
        _get_non_substring_pairs(baskets, vocabulary),
        min_support_count,
        max_size,
    )
    return itemsets.select(
        array_join(
            transform("items", lambda item: vocabulary.keyword(item)), "|"
        ).alias("keywords"),
        size("items").alias("set_size"),
        col("n_baskets").alias("n_records"),
    )


def _read_baskets(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary
) -> DataFrame:
    archive = read_table(spark, data_dir, "recipe_archive")
    return archive.select(
        vocabulary.substrings(clean_text("ingredients")).alias("items")
    )


def _get_non_substring_pairs(baskets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    pairs = count_item_pairs(baskets, len(vocabulary))
    keyword_pairs = pairs.withColumns(
        {
            "keyword_a": vocabulary.keyword("item_a"),
            "keyword_b": vocabulary.keyword("item_b"),
        }
    )
    return keyword_pairs.filter(
        "NOT contains(keyword_a, keyword_b) AND NOT contains(keyword_b, keyword_a)"
    )
