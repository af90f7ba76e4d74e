"""An exact metric-space Jaccard self-join of documents, and near-duplicate removal built on it.

Based on Jacox and Samet, "Metric space similarity joins" (TODS 2008). The corpus is partitioned into
Voronoi cells around pivots, and boundary documents are replicated to the cells whose window they fall in
(see ``voronoi``). Each cell is a region that is split recursively until it fits in a task, where its members
are compared exactly. Identical shingle sets are deduplicated into one member.

A region that no longer shrinks is a dense cluster of similar texts. Its *core*, the members within half the
radius of its centre, are all linked by the triangle inequality and are not compared with each
other. If link counts are not needed, the core uses the full radius, since its members are all connected through
the centre. The remaining pairs are compared in tiles of bounded size. Instead of all matching pairs, tasks
emit only link counts and a star graph for each component they find.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from stockpot.llm.shingles import ShingleSets, intersection_sizes
from stockpot.llm.tasks import eager_shuffle_cleanup, sanitize_text
from stockpot.llm.texts import text_slices
from stockpot.llm.voronoi import assign_to_cells
from stockpot.operators.components import connected_components
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import SizedTable, store, store_with_stats

TASK_LOAD = 2**20

# A member's load is its shingle count plus this overhead, which also caps the number of members per task.
_MEMBER_OVERHEAD = 700
_NARROW_ROW_BYTES = 500
_SHRINK_RATIO_THRESHOLD = 0.9
_MAX_DEPTH = 62


@dataclass(frozen=True)
class _JaccardMetric:
    """Jaccard distance between sets of ``width``-word shingles, with distance thresholds for links and cores."""

    width: int
    radius: Fraction
    core_radius: Fraction

    def within(self, left: pa.Array, right: pa.Array, radius: Fraction) -> np.ndarray:
        """Return a boolean matrix marking the (left, right) text pairs within ``radius``, using exact arithmetic."""
        left_sets = ShingleSets.of(left, self.width)
        right_sets = left_sets if right is left else ShingleSets.of(right, self.width)
        intersection = intersection_sizes(left_sets, right_sets)
        union = left_sets.sizes[:, None] + right_sets.sizes - intersection
        return (union - intersection) * radius.denominator <= union * radius.numerator

    def near_centre(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Return whether each text is within ``core_radius`` of the centre in the same row."""
        is_near = np.zeros(len(texts), bool)
        for centre in centres.drop_null().unique():
            row_indices = pc.indices_nonzero(pc.equal(centres, centre)).to_numpy()
            for batch_slice in text_slices(members := texts.take(row_indices)):
                is_near[row_indices[batch_slice]] = self.within(
                    members[batch_slice], pa.array([centre]), self.core_radius
                )[:, 0]
        return pa.array(is_near)

    def join_tile(self, members: pa.Table) -> pa.Table:
        """Join the two blocks of a tile on similarity, or self-join the block if there is only one."""
        members = members.sort_by("digest")
        blocks, visited, copies = (
            members[name].to_numpy() for name in ("block", "visited", "copies")
        )
        left = np.flatnonzero(blocks == blocks.min())
        right = np.flatnonzero(blocks == blocks.max())
        texts = members["text"].combine_chunks()
        if len(left) == len(members):
            is_linked = np.triu(self.within(texts, texts, self.radius), 1)
        else:
            is_linked = self.within(texts.take(left), texts.take(right), self.radius)
        # Skip pairs where both members were boundary replicas at the same level: another region compares them.
        rows, columns = np.nonzero(
            is_linked & (visited[left, None] & visited[right] == 0)
        )
        a, b = left[rows], right[columns]
        n_links = (
            np.bincount(a, copies[b], len(members))
            + np.bincount(b, copies[a], len(members))
        ).astype(np.int64)
        partners = members["digest"].take(_label_tile_components(a, b, len(members)))
        return pa.table(
            {"digest": members["digest"], "partner": partners, "n_links": n_links}
        ).filter(n_links > 0)


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Find connected components of documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and, with ``count_links``,
    ``n_links`` (the number of other rows linked to it) for each row. Words are split on ASCII whitespace, with
    A-Z lowercased, and shingles are compared by 64-bit hash. A text shorter than ``shingle_words`` is one shingle;
    a null or blank text has no shingles or links. Rows with a null id are dropped, and duplicate rows count as
    separate copies. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    radius = 1 - Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        col("doc_id").cast("long"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    labelled = _JaccardSelfJoin(
        texts,
        _JaccardMetric(shingle_words, radius, radius / 2 if count_links else radius),
    ).run()
    return labelled if count_links else labelled.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` in each component from ``jaccard_components``, unchanged.

    Rows with a null id or no words belong to no component and are kept. At most one row is kept per non-null id.
    """
    grouped_by_id = jaccard_components(
        docs, shingle_words, threshold, count_links=False
    ).groupBy("doc_id")
    id_stats = grouped_by_id.agg(
        expr("bool_or(doc_id = component_id) AS is_first"), expr("count(1) AS n_rows")
    )
    duplicate_ids = store_with_stats(
        id_stats.filter("NOT is_first OR n_rows > 1").drop("n_rows"), "near-duplicates"
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("doc"))
    flagged_docs = lookup_join(
        keyed_docs, duplicate_ids, "doc_id", spread_by="doc.text", how="left"
    )
    deduplicated = (
        flagged_docs.filter("is_first")
        .groupBy("doc_id")
        .agg(expr("min_by(doc, coalesce(doc.text, '')) AS doc"))
    )
    return (
        flagged_docs.filter("is_first IS NULL")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )


def _sum_text_bytes() -> Column:
    return coalesce(F.sum(octet_length("text")), lit(0))


def _estimate_member_load() -> Column:
    return col("n_shingles") + _MEMBER_OVERHEAD


class _JaccardSelfJoin:
    """The steps of one self-join. Each materializes its result, so losing an executor reruns only its active tasks."""

    def __init__(self, texts: DataFrame, metric: _JaccardMetric):
        self._texts, self._metric = texts, metric
        self._n_docs, self._n_bytes = texts.agg(count("*"), _sum_text_bytes()).first()
        self._narrow_bytes = self._n_docs * _NARROW_ROW_BYTES

    def run(self) -> DataFrame:
        corpus = self._texts.withColumns(
            {"region": lit(0), "region_size": lit(self._n_docs)}
        )
        assignments = self._place(corpus, self._n_bytes)
        grouped_by_set = assignments.filter("n_shingles > 0").groupBy(
            assignments.drop("doc_id", "text_hash").columns
        )
        shingle_sets = grouped_by_set.agg(
            F.min(struct("doc_id", "text_hash")).alias("first"),
            count("*").alias("copies"),
        )
        shingle_sets = store(
            shingle_sets.select("*", "first.*").drop("first"),
            "sets",
            self._narrow_bytes,
        )
        members = self._split_until_settled(self._first_regions(shingle_sets))
        links = store(self._join_regions(members), "links", self._narrow_bytes)
        return self._label_documents(
            assignments.filter("NOT is_visitor"),
            shingle_sets.filter("NOT is_visitor"),
            links,
        )

    def _place(self, members: DataFrame, n_bytes: int) -> DataFrame:
        cells = assign_to_cells(
            members, n_bytes, self._metric.width, float(self._metric.radius)
        )
        with eager_shuffle_cleanup(members.sparkSession):
            return store(cells, "placements", self._narrow_bytes)

    def _lookup_table(self, df: DataFrame, label: str) -> SizedTable:
        return store_with_stats(df, label, self._narrow_bytes)

    def _first_regions(self, shingle_sets: DataFrame) -> DataFrame:
        """Return the distinct shingle sets that share a top-level cell with another, each with a representative text."""
        root_sets = shingle_sets.withColumns(
            {"visited": lit(0).cast("long"), "load": lit(2**62)}
        )
        members = store_with_stats(self._enter_cells(root_sets, level=0), "members")
        with_text = lookup_join(
            self._texts, members, "doc_id", spread_by="text"
        ).filter("xxhash64(text) = text_hash")
        return store(
            with_text.dropDuplicates(["region", "digest"]), "regions", self._n_bytes
        )

    def _enter_cells(self, assignments: DataFrame, level: int) -> DataFrame:
        """Turn each cell with candidate pairs into a region. Bit ``level`` of ``visited`` flags boundary replicas."""
        members = assignments.withColumns(
            {
                "region": xxhash64("region", "cell"),
                "visited": col("visited") + col("is_visitor").cast("long") * 2**level,
                "parent_load": col("load"),
            }
        ).drop("cell", "is_visitor", "load", "region_size")
        region_stats = members.groupBy("region").agg(
            count("*").alias("region_size"),
            F.sum(_estimate_member_load()).alias("load"),
            bit_and("visited").alias("all_visited"),
        )
        candidate_regions = region_stats.filter(
            "region_size > 1 AND all_visited = 0"
        ).drop("all_visited")
        return lookup_join(
            members,
            self._lookup_table(candidate_regions, "region-sizes"),
            "region",
            spread_by="digest",
        )

    def _split_until_settled(self, members: DataFrame) -> DataFrame:
        """Split oversized regions level by level until they fit in a task or stop shrinking."""
        leaf_regions = []
        should_split = (col("load") > TASK_LOAD) & (
            col("load") < _SHRINK_RATIO_THRESHOLD * col("parent_load")
        )
        for level in range(1, _MAX_DEPTH + 1):
            oversized_regions = members.filter(should_split)
            n_bytes = oversized_regions.agg(_sum_text_bytes()).first()[0]
            if not n_bytes:
                break
            leaf_regions.append(members.filter(~should_split))
            cells = self._place(oversized_regions, n_bytes).select(
                "region", "digest", "n_pooled", "cell", "is_visitor"
            )
            assignments = store(
                oversized_regions.drop("n_pooled").join(cells, ["region", "digest"]),
                "cells",
                n_bytes,
            )
            members = store(self._enter_cells(assignments, level), "regions")
        return reduce(DataFrame.unionByName, leaf_regions, members)

    def _join_regions(self, members: DataFrame) -> DataFrame:
        """Return partial ``n_links`` counts per shingle set ``digest``, each with a ``partner`` in the same component."""
        dense_regions = self._with_cores(members.filter(col("load") > TASK_LOAD))
        metric = self._metric
        core_links = dense_regions.filter("in_core").selectExpr(
            "digest", "centre", "core_copies - copies"
        )
        small_regions = members.filter(col("load") <= TASK_LOAD).withColumns(
            {"in_core": lit(False), "core_load": lit(0)}
        )

        def join_tile(tile: pa.Table) -> pa.Table:
            return metric.join_tile(tile)

        tiles = _replicate_to_tiles(
            small_regions.unionByName(dense_regions.select(small_regions.columns))
        ).groupBy("region", "low", "high")
        return tiles.applyInArrow(
            join_tile, "digest binary, partner binary, n_links long"
        ).union(core_links)

    def _with_cores(self, dense_regions: DataFrame) -> DataFrame:
        """Flag each region's core, centred on the member that overlaps most with the majority, and add core totals."""
        metric = self._metric

        def near_centre(texts: pa.Array, centres: pa.Array) -> pa.Array:
            return metric.near_centre(texts, centres)

        centre_expr = "min_by(struct(digest AS centre, text AS centre_text), struct(n_pooled / n_shingles, digest)) AS best"
        centres = (
            dense_regions.filter("visited = 0")
            .groupBy("region")
            .agg(expr(centre_expr))
            .select("region", "best.*")
        )
        with_centres = lookup_join(
            dense_regions,
            store_with_stats(centres, "centres"),
            "region",
            spread_by="digest",
            how="left",
        )
        in_core = (col("visited") == 0) & arrow_udf(near_centre, "boolean")(
            "text", "centre_text"
        )
        flagged_members = store(
            with_centres.withColumn("in_core", in_core).drop("centre_text"), "crowds"
        )
        core_indicator = col("in_core").cast("long")
        core_totals = F.sum(core_indicator * col("copies")).alias("core_copies"), F.sum(
            core_indicator * _estimate_member_load()
        ).alias("core_load")
        return lookup_join(
            flagged_members,
            store_with_stats(
                flagged_members.groupBy("region").agg(*core_totals), "cores"
            ),
            "region",
            "digest",
        )

    def _label_documents(
        self, docs: DataFrame, shingle_sets: DataFrame, links: DataFrame
    ) -> DataFrame:
        edges = links.filter("digest != partner").selectExpr(
            "digest AS a", "partner AS b"
        )
        components = connected_components(edges).withColumnRenamed("node", "digest")
        link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        labelled_sets = shingle_sets.join(link_counts, "digest", "left").join(
            components, "digest", "left"
        )
        labelled_sets = labelled_sets.selectExpr(
            "digest",
            "doc_id AS first_id",
            "coalesce(component, digest) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        linked_sets = self._lookup_table(
            labelled_sets.filter("n_links > 0"), "linked-sets"
        )
        component_ids = self._lookup_table(
            linked_sets.rows.groupBy("component").agg(F.min("first_id").alias("name")),
            "names",
        )
        docs = lookup_join(docs, linked_sets, "digest", spread_by="doc_id", how="left")
        docs = docs.withColumn("component", coalesce("component", "digest"))
        return lookup_join(
            docs, component_ids, "component", spread_by="doc_id", how="left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(name, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to a ``block`` and replicate it to every tile (``low``, ``high``) that compares that block."""
    n_outer_blocks = ceil((col("load") - col("core_load")) / TASK_LOAD)
    n_core_blocks = ceil(col("core_load") / TASK_LOAD)
    digest_hash = xxhash64("digest")
    in_core = col("in_core")
    block = (
        when(in_core, n_outer_blocks + pmod(digest_hash, n_core_blocks))
        .otherwise(pmod(digest_hash, n_outer_blocks))
        .alias("block")
    )
    other_block = explode(
        sequence(
            lit(0),
            when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1,
        )
    ).alias("other")
    replicated = members.filter(n_outer_blocks > 0).select(
        "region", "digest", "text", "copies", "visited", block, other_block
    )
    return replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )


def _label_tile_components(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node of a tile with the smallest node in its connected component, given edges ``(a[i], b[i])``."""
    roots = np.arange(n_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        for _ in range(n_nodes.bit_length()):
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
