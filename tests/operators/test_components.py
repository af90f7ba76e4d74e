from itertools import pairwise

from stockpot.operators.components import connected_components
from stockpot.sources.tables import create_local_table


def test_long_chain_star_and_cycle_each_form_one_component(spark):
    chain = [f"chain{n:03d}" for n in range(150)]
    leaves = [f"ray{n}" for n in range(50)]
    edges = [*pairwise(chain), *(("sun", leaf) for leaf in leaves), *pairwise("xyzxy")]
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_table(spark, edges, {"a": "string", "b": "string"})
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        chain,
        sorted([*leaves, "sun"]),
        ["x", "y", "z"],
    ]


def test_supports_numeric_nodes_and_empty_input(spark):
    schema = {"a": "bigint", "b": "bigint"}
    components_df = connected_components(
        create_local_table(spark, [(7, 3), (5, 5)], schema)
    )
    assert sorted(components_df.collect()) == [(3, 3), (5, 5), (7, 3)]
    assert connected_components(create_local_table(spark, [], schema)).collect() == []
