"""Learn ingredient substitutes from recipe edits and co-occurrence.

Two signals are combined. Edits that swap one food for another are direct but sparse evidence. Context
similarity (co-occurrence with the same other foods) is indirect but available for every food.
Context similarity, weighted by food group, forms the prior, which the observed swaps then update.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, expr

from stockpot.functions.text import clean_text
from stockpot.operators.itemsets import item_products, count_item_pairs
from stockpot.operators.keywords import Vocabulary, read_vocabulary
from stockpot.plans.changes.edits import get_ingredient_edits
from stockpot.sources.tables import read_table

# Prior strength as a pseudo-count of swaps, which limits the influence of a single noisy swap.
PRIOR_SWAPS = 20
# Prior mass assigned to foods in the same group; about three in four swaps are within a group.
SAME_GROUP_SHARE = 0.75


def ingredient_substitutes(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` substitutes for each ingredient; see ``rank_substitutes``."""
    archive = read_table(spark, data_dir, "recipe_archive")
    changes = read_table(spark, data_dir, "recipe_changes")
    return rank_substitutes(archive, changes, read_vocabulary(spark, data_dir), places)


def rank_substitutes(
    archive: DataFrame, changes: DataFrame, vocabulary: Vocabulary, places: int = 5
) -> DataFrame:
    """Rank the ``substitute`` candidates for each ``ingredient`` and keep the top ``places``.

    ``score`` estimates the probability that an editor replacing the ingredient picks this food. The
    supporting evidence is included: ``n_swaps`` in either direction, ``context_similarity`` from 0 to 1,
    and the ``same_food_group`` flag.
    """
    swaps = extract_food_swaps(changes, vocabulary).selectExpr(
        "least(removed, added) AS item_a",
        "greatest(removed, added) AS item_b",
        "true AS is_swap",
    )
    evidence = (
        swaps.unionByName(
            compute_context_similarities(archive, vocabulary), allowMissingColumns=True
        )
        .groupBy("item_a", "item_b")
        .agg(
            expr("count(is_swap) AS n_swaps"),
            expr("coalesce(max(similarity), 0) AS context_similarity"),
        )
        .withColumn(
            "same_food_group",
            arrays_overlap(vocabulary.parents("item_a"), vocabulary.parents("item_b")),
        )
        .withColumn("item", expr("explode(array(item_a, item_b))"))
        .withColumn("other", expr("IF(item = item_a, item_b, item_a)"))
    )
    # Any food in the same group is a plausible substitute. The many foods outside it need high similarity.
    affinity_sql = (
        "IF(same_food_group, 1 + context_similarity, pow(context_similarity, 4))"
    )
    group_share_sql = (
        f"IF(same_food_group, {SAME_GROUP_SHARE}D, {1 - SAME_GROUP_SHARE}D)"
    )
    prior_sql = f"{group_share_sql} * coalesce(try_divide({affinity_sql}, sum({affinity_sql}) OVER (PARTITION BY item, same_food_group)), 0)"
    score_sql = f"(n_swaps + {PRIOR_SWAPS} * {prior_sql}) / (sum(n_swaps) OVER (PARTITION BY item) + {PRIOR_SWAPS})"
    ranked = evidence.withColumn("score", expr(f"round({score_sql}, 6)")).withColumn(
        "place",
        expr("row_number() OVER (PARTITION BY item ORDER BY score DESC, other)"),
    )
    return ranked.filter(col("place") <= places).select(
        vocabulary.keyword("item").alias("ingredient"),
        "place",
        vocabulary.keyword("other").alias("substitute"),
        "score",
        "n_swaps",
        "context_similarity",
        "same_food_group",
    )


def extract_food_swaps(changes: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``removed`` and ``added`` food of each edit that replaces exactly one food and keeps the others."""
    foods = get_ingredient_edits(changes).select(
        vocabulary.foods(clean_text("previous_ingredients")).alias("old"),
        vocabulary.foods(clean_text("ingredients")).alias("new"),
    )
    differences = foods.selectExpr(
        "size(old) AS n_old",
        "array_except(old, new) AS gone",
        "array_except(new, old) AS come",
    )
    swap_sql = "struct(gone[0] AS removed, come[0] AS added)"
    return differences.selectExpr(
        f"inline(IF(n_old > 1 AND size(gone) = 1 AND size(come) = 1, array({swap_sql}), NULL))"
    )


def compute_context_similarities(
    archive: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the cosine ``similarity`` between the context vectors of two foods, for ``item_a`` < ``item_b``.

    A food's context vector holds its positive pointwise mutual information (PPMI) with every other
    food. Baskets are deduplicated first, so a frequently copied recipe carries no more weight
    than any other.
    """
    baskets = archive.select(
        vocabulary.foods(clean_text("ingredients")).alias("items")
    ).distinct()
    ppmi_weights = (
        count_item_pairs(baskets, len(vocabulary))
        .selectExpr(
            "stack(2, item_a, item_b, item_b, item_a) AS (food, companion)",
            "ln(n_both / n_a * n_baskets / n_b) AS information",
        )
        .filter("information > 0")
        .withColumn(
            "weight",
            expr(
                "information / sqrt(sum(information * information) OVER (PARTITION BY food))"
            ),
        )
    )
    # Each collected list is bounded by the vocabulary size, regardless of the number of recipes.
    weights_by_context = ppmi_weights.groupBy("companion").agg(
        expr("collect_list(struct(food, weight)) AS foods")
    )
    similarities = item_products(
        weights_by_context.selectExpr("foods.food AS items", "foods.weight AS weights")
    )
    return similarities.filter("item_a < item_b").selectExpr(
        "item_a", "item_b", "round(product, 6) AS similarity"
    )
