"""Item co-occurrence counting and frequent itemset mining.

A basket is a sorted array of distinct item IDs from a fixed vocabulary. Pairs are counted by matrix
multiplication within each task, so Spark only has to aggregate partial counts. Larger itemsets are
built by extending the frequent itemsets in each basket, which avoids enumerating every combination.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, expr

from stockpot.functions.expressions import collection_literal
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store, store_with_stats

MATRIX_CELLS = 4_000_000


def item_products(baskets: DataFrame) -> DataFrame:
    """Sum the nonzero weight products across baskets for each pair with ``item_a`` <= ``item_b``.

    ``baskets`` has an ``items`` column and an optional ``weights`` column. Without weights, ``product``
    is the number of baskets containing both items, and the diagonal holds each item's own count.
    """
    # float32 is faster and exact for counts up to 2**24, which exceeds the number of baskets in a batch.
    columns, dtype = (
        (["items", "weights"], np.float64)
        if "weights" in baskets.columns
        else (["items"], np.float32)
    )

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for items, matrix in _iter_basket_matrices(batches, dtype):
            for row_slice in _iter_row_slices(len(items), width=len(items)):
                products = np.triu(
                    matrix[row_slice] @ matrix.T, row_slice.start
                ).astype(np.float64)
                a, b = np.nonzero(products)
                yield pa.record_batch(
                    {
                        "item_a": items[row_slice][a],
                        "item_b": items[b],
                        "product": products[a, b],
                    }
                )

    partials = baskets.select(*columns).mapInArrow(
        compute_partial_products, "item_a bigint, item_b bigint, product double"
    )
    return partials.groupBy("item_a", "item_b").agg(expr("sum(product) AS product"))


def count_item_pairs(baskets: DataFrame, n_items: int) -> DataFrame:
    """Count the baskets containing each pair with ``item_a`` < ``item_b`` in a single pass.

    Each row has the pair count ``n_both``, the per-item counts ``n_a`` and ``n_b``, and the total ``n_baskets``.
    """
    # Append a sentinel item to every basket; its count is the total number of baskets.
    products = store(
        item_products(baskets.selectExpr(f"array_append(items, {n_items}) AS items")),
        "item-products",
    )
    # Safe to collect: one row per vocabulary item.
    item_counts = dict(
        products.filter("item_a = item_b")
        .selectExpr("item_a", "bigint(product)")
        .collect()
    )
    counts_array = collection_literal(
        [item_counts.get(item, 0) for item in range(n_items + 1)], "array<bigint>"
    )
    pairs = products.filter(f"item_a < item_b AND item_b < {n_items}").withColumn(
        "counts", counts_array
    )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "bigint(product) AS n_both",
        "counts[int(item_a)] AS n_a",
        "counts[int(item_b)] AS n_b",
        f"counts[{n_items}] AS n_baskets",
    )


def find_frequent_itemsets(
    baskets: DataFrame, pairs: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find all itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``pairs`` holds rows from ``count_item_pairs``; omitting a pair also excludes all of its supersets.
    The result has ``items``, sorted ascending, and ``n_baskets``. Each itemset size takes one pass over
    the distinct baskets, pruning their prefixes by joining against the frequent itemsets of each smaller
    size before extending them with subsequent items.
    """
    pairs = store(
        pairs.filter(col("n_both") >= min_baskets).select("item_a", "item_b", "n_both"),
        "frequent-pairs",
    )
    # Safe to collect: at most one row per vocabulary item.
    pair_items = sorted(
        item
        for (item,) in pairs.selectExpr("explode(array(item_a, item_b))")
        .distinct()
        .collect()
    )
    pruned = baskets.select(
        array_intersect("items", collection_literal(pair_items, "array<bigint>")).alias(
            "basket"
        )
    )
    weighted_baskets = store(
        pruned.groupBy("basket").agg(expr("count(1) AS weight")), "weighted-baskets"
    )

    # Itemsets are keyed by a chained 64-bit hash of their items. A prefix is an itemset plus its last item's position.
    seeds = pairs.selectExpr(
        "xxhash64(item_a, item_b) AS key",
        "array(item_a, item_b) AS items",
        "n_both AS n_baskets",
    )
    levels = [store_with_stats(seeds, "sets")]
    # Baskets are small but expensive to process, so repartition rather than let file size determine parallelism.
    repartitioned = weighted_baskets.repartition(
        baskets.sparkSession.sparkContext.defaultParallelism
    )
    prefixes = _extend_prefixes(
        repartitioned.selectExpr("*", "posexplode(basket) AS (place, key)")
    )
    while len(levels) + 1 < max_size and levels[-1].n_rows:
        prefixes = _extend_prefixes(
            lookup_join(prefixes, levels[-1], "key", spread_by="basket")
        )
        counts = (
            prefixes.groupBy("key")
            .agg(expr("sum(weight) AS n_baskets"))
            .filter(col("n_baskets") >= min_baskets)
        )
        levels.append(
            store_with_stats(
                _generate_candidates(levels[-1].rows, pairs).join(counts, "key"), "sets"
            )
        )
    return reduce(DataFrame.union, (level.rows.drop("key") for level in levels))


def _extend_prefixes(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with each subsequent item in its basket, producing one row per extension."""
    items = prefixes.selectExpr(
        "basket",
        "weight",
        "key",
        "place AS last_place",
        "posexplode(basket) AS (place, item)",
    )
    return items.filter("place > last_place").selectExpr(
        "basket", "weight", "place", "xxhash64(key, item) AS key"
    )


def _generate_candidates(level: DataFrame, pairs: DataFrame) -> DataFrame:
    """Generate (k+1)-item candidates from k-itemsets that share a prefix and whose last items form a frequent pair."""
    itemsets = level.selectExpr(
        "key",
        "slice(items, 1, size(items) - 1) AS stem",
        "element_at(items, -1) AS item_a",
    )
    extended = itemsets.join(pairs.select("item_a", "item_b"), "item_a")
    candidates = extended.join(
        itemsets.selectExpr("stem", "item_a AS item_b"), ["stem", "item_b"], "left_semi"
    )
    return candidates.selectExpr(
        "xxhash64(key, item_b) AS key", "concat(stem, array(item_a, item_b)) AS items"
    )


def _iter_basket_matrices(
    batches: Iterable[pa.RecordBatch], dtype: type
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each batch's sorted distinct items and an item-by-basket matrix of ``weights`` (ones if unweighted).

    Batches are split in half until the matrix fits in ``MATRIX_CELLS`` or only one basket remains.
    The matrix width is then padded to a multiple of 64 to align with 64-bit words.
    """
    for batch in batches:
        baskets = batch.column("items")
        items, row_indices = np.unique(
            baskets.flatten().to_numpy(), return_inverse=True
        )
        if len(items) * batch.num_rows > MATRIX_CELLS and batch.num_rows > 1:
            midpoint = batch.num_rows // 2
            yield from _iter_basket_matrices(
                [batch.slice(0, midpoint), batch.slice(midpoint)], dtype
            )
        elif len(items):
            weights = (
                batch.column("weights").flatten().to_numpy()
                if batch.num_columns > 1
                else 1
            )
            matrix = np.zeros((len(items), (batch.num_rows + 63) // 64 * 64), dtype)
            matrix[row_indices, pc.list_parent_indices(baskets).to_numpy()] = weights
            yield items, matrix


def _iter_row_slices(n_rows: int, width: int) -> Iterator[slice]:
    """Split a matrix into row slices of at most ``MATRIX_CELLS`` cells, with a minimum of one row each."""
    rows_per_slice = max(1, MATRIX_CELLS // width)
    return (
        slice(start, start + rows_per_slice)
        for start in range(0, n_rows, rows_per_slice)
    )
