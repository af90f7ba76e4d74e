"""Entity resolution for recipes that move between urls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from stockpot.functions.text import clean_text, fingerprint
from stockpot.operators.components import connected_components
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store, store_with_stats
from stockpot.sources.tables import read_table


def moved_recipe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every url with its group's minimum url and size.

    Two urls are linked if they ever had the same cleaned name and ingredients, and each group is a
    connected component. Urls with the same content link only to the minimum url among them, so a
    heavily duplicated recipe produces a star graph instead of an edge for every pair.
    """
    pages = store(
        _read_content_fingerprints(spark, data_dir), "url-contents"
    ).selectExpr("*", "_metadata.row_index AS row")
    url_bounds = (
        pages.dropna()
        .groupBy("content")
        .agg(expr("min(url) AS hub"), expr("max(url) AS last_url"))
    )
    hubs = store_with_stats(
        url_bounds.filter("hub != last_url").drop("last_url"), "shared-contents"
    )
    links = lookup_join(pages.dropna(), hubs, "content", spread_by="row").filter(
        "url != hub"
    )
    edges = links.selectExpr("hub AS a", "url AS b").distinct()
    components = connected_components(edges).withColumnRenamed("node", "url")

    groups = components.groupBy("component").agg(
        expr("min(url) AS group_url"), expr("count(1) AS group_size")
    )
    members = lookup_join(
        components, store_with_stats(groups, "url-groups"), "component", spread_by="url"
    )
    urls = pages.select("url").distinct().join(members, "url", "left")
    return urls.selectExpr(
        "url",
        "coalesce(group_url, url) AS group_url",
        "coalesce(group_size, 1) AS group_size",
    )


def _read_content_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's url and content fingerprint. The fingerprint is null if name or ingredients are missing."""
    archive, changes = (
        read_table(spark, data_dir, table)
        .filter("url != ''")
        .select("url", "name", "ingredients")
        for table in ("recipe_archive", "recipe_changes")
    )
    cleaned = archive.union(changes).withColumns(
        {field: clean_text(field) for field in ("name", "ingredients")}
    )
    content_hash = when(
        expr("name IS NOT NULL AND ingredients IS NOT NULL"),
        fingerprint("name", "ingredients"),
    )
    return cleaned.select("url", content_hash.alias("content"))
