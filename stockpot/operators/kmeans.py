"""K-means clustering on baskets of item indices, with results independent of partitioning.

Spark's built-in k-means samples its initial centroids per partition. This implementation samples them from
the distinct baskets with the lowest hashes, and each iteration sums integers, which is exact in any order.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, xxhash64

from stockpot.sources.scratch import store

INIT_SAMPLE_SIZE = 4096
N_INIT = 5
MAX_ITERATIONS = 20
# Fitting stops once no centroid moves further than this. Adding or removing one item is a distance of 1.
CONVERGENCE_TOLERANCE = 0.02


@dataclass(frozen=True)
class _Baskets:
    """A batch of baskets as a sparse binary matrix in COO format, each weighted by its occurrence count."""

    rows: np.ndarray
    items: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, item_lists: pa.Array, weights: np.ndarray) -> "_Baskets":
        return cls(
            pc.list_parent_indices(item_lists).to_numpy(),
            item_lists.flatten().to_numpy(),
            weights,
        )

    def squared_distances(self, centroids: np.ndarray) -> np.ndarray:
        basket_terms = [
            np.bincount(self.rows, 1 - 2 * centroid[self.items], len(self.weights))
            for centroid in centroids
        ]
        return np.maximum(
            np.array(basket_terms) + (centroids**2).sum(axis=1, keepdims=True), 0
        )

    def sums(self, centroids: np.ndarray) -> np.ndarray:
        """Return each cluster's weighted item counts, with the cluster size in the last column."""
        labels = self.squared_distances(centroids).argmin(axis=0)
        sums = np.zeros((len(centroids), centroids.shape[1] + 1))
        np.add.at(sums, (labels[self.rows], self.items), self.weights[self.rows])
        sums[:, -1] = np.bincount(labels, self.weights, len(centroids))
        return sums


def fit_centroids(
    baskets: DataFrame, n_items: int, n_clusters: int, seed: int
) -> np.ndarray:
    """Fit ``n_clusters`` centroids to the ``items`` arrays, returning fewer only if there are fewer distinct baskets."""
    weighted = store(
        baskets.groupBy("items").agg(expr("double(count(1)) AS weight")),
        "distinct-baskets",
    )
    sample_rows = (
        weighted.orderBy(xxhash64("items", lit(seed)), "items")
        .limit(INIT_SAMPLE_SIZE)
        .toArrow()
    )
    if not len(sample_rows):
        return np.zeros((1, n_items))
    sample = _Baskets.of(
        sample_rows["items"].combine_chunks(), sample_rows["weight"].to_numpy()
    )
    rng = np.random.default_rng(seed)
    candidates = [
        _refine_centroids(
            _init_centroids(sample, n_items, n_clusters, rng), sample.sums
        )
        for _ in range(N_INIT)
    ]
    best = min(
        candidates,
        key=lambda centroids: sample.squared_distances(centroids).min(axis=0)
        @ sample.weights,
    )
    return _refine_centroids(
        best, lambda centroids: _compute_cluster_sums(weighted, centroids)
    )


def nearest_centroid(items_col: str, centroids: np.ndarray) -> Column:
    """Return the index of each basket's nearest centroid, breaking ties by lowest index."""

    def assign_clusters(item_lists: pa.Array) -> pa.Array:
        return pa.array(
            _Baskets.of(item_lists, np.ones(len(item_lists)))
            .squared_distances(centroids)
            .argmin(axis=0),
            pa.int32(),
        )

    return arrow_udf(assign_clusters, "int")(items_col)


def _init_centroids(
    baskets: _Baskets, n_items: int, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample initial centroids with k-means++, weighting baskets by squared distance to the nearest chosen centroid."""
    centroids, sampling_weights = [], baskets.weights
    while len(centroids) < n_clusters and sampling_weights.any():
        basket_index = rng.choice(
            len(sampling_weights), p=sampling_weights / sampling_weights.sum()
        )
        centroids.append(
            np.bincount(baskets.items[baskets.rows == basket_index], minlength=n_items)
        )
        sampling_weights = baskets.weights * baskets.squared_distances(
            np.array(centroids)
        ).min(axis=0)
    return np.array(centroids, float)


def _refine_centroids(
    centroids: np.ndarray, compute_sums: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Lloyd's algorithm, stopping early on convergence or if an update would leave a cluster empty."""
    sums = compute_sums(centroids)
    for _ in range(MAX_ITERATIONS):
        means = sums[:, :-1] / sums[:, -1:]
        if np.linalg.norm(means - centroids, axis=1).max() <= CONVERGENCE_TOLERANCE:
            break
        sums = compute_sums(means)
        if not sums[:, -1].all():
            break
        centroids = means
    return centroids


def _compute_cluster_sums(weighted: DataFrame, centroids: np.ndarray) -> np.ndarray:
    shape = (len(centroids), centroids.shape[1] + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            _Baskets.of(batch["items"], batch["weight"].to_numpy()).sums(centroids)
            for batch in batches
        )
        sums = sum(batch_sums, np.zeros(shape)).ravel()
        yield pa.record_batch({"cell": np.flatnonzero(sums), "n": sums[sums > 0]})

    # Safe to collect: at most one row per centroid and item.
    cells = (
        weighted.mapInArrow(sum_partition, "cell bigint, n double")
        .groupBy("cell")
        .agg(expr("sum(n) AS n"))
        .toArrow()
    )
    return np.bincount(
        cells["cell"].to_numpy(), cells["n"].to_numpy(), shape[0] * shape[1]
    ).reshape(shape)
