"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into its lowest-priority neighbour. Re-randomising the priorities shrinks
the graph by a constant factor per iteration, so long chains converge quickly and each iteration is
cheaper than the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import SizedTable, store_with_stats


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node."""
    mappings: list[SizedTable] = []
    remaining = store_with_stats(edges.select("a", "b"), "edges")
    while remaining.n_rows:
        mappings.append(
            store_with_stats(
                _choose_components(remaining.rows, step=len(mappings)),
                "merges",
                remaining.n_bytes,
            )
        )
        remaining = store_with_stats(
            _contract_edges(remaining.rows, mappings[-1]), "edges", remaining.n_bytes
        )
    if not mappings:
        return remaining.rows.toDF("node", "component")
    labels = mappings.pop().rows
    for mapping in reversed(mappings):
        label_lookup = store_with_stats(
            labels.selectExpr("node AS component", "component AS merged_into"), "labels"
        )
        relabelled = lookup_join(
            mapping.rows, label_lookup, "component", spread_by="node", how="left"
        )
        labels = relabelled.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _choose_components(edges: DataFrame, step: int) -> DataFrame:
    # The first iteration uses node IDs as priorities, so a star centred on its smallest node contracts in one pass.
    priority = "{}" if step == 0 else f"xxhash64({{}}, {step})"
    min_endpoint = (
        f"IF({priority.format('a')} < {priority.format('b')}, a, b) AS lower_end"
    )
    candidates = edges.selectExpr("explode(array(a, b)) AS node", min_endpoint)
    return candidates.groupBy("node").agg(
        expr(f"min_by(lower_end, {priority.format('lower_end')}) AS component")
    )


def _contract_edges(edges: DataFrame, mapping: SizedTable) -> DataFrame:
    a_mapped = lookup_join(
        edges.selectExpr("a AS node", "b"), mapping, "node", spread_by="b"
    )
    both_mapped = lookup_join(
        a_mapped.selectExpr("node AS origin", "component AS a", "b AS node"),
        mapping,
        "node",
        "origin",
    )
    cross_component_edges = both_mapped.filter("a != component")
    return cross_component_edges.selectExpr(
        "least(a, component) AS a", "greatest(a, component) AS b"
    ).distinct()
