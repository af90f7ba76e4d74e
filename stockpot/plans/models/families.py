"""Cluster recipes into families by their ingredients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from stockpot.functions.text import clean_text
from stockpot.logs import stage
from stockpot.operators.keywords import read_vocabulary
from stockpot.operators.kmeans import fit_centroids, nearest_centroid
from stockpot.sources.scratch import store
from stockpot.sources.tables import read_table


def cluster_recipes(
    spark: SparkSession, data_dir: str, n_families: int = 8, seed: int = 0
) -> DataFrame:
    """Assign each record with at least one keyword to a family, using k-means on binary keyword features."""
    vocabulary = read_vocabulary(spark, data_dir)
    items = vocabulary.substrings(clean_text("ingredients")).alias("items")
    baskets = store(
        read_table(spark, data_dir, "recipe_archive").select("record_id", items),
        "baskets",
    )
    records = baskets.filter("size(items) > 0")
    with stage("fitting the recipe families"):
        centroids = fit_centroids(records, len(vocabulary), n_families, seed)
    cluster_id = nearest_centroid("items", centroids).alias("cluster_id")
    return records.select("record_id", size("items").alias("n_keywords"), cluster_id)
