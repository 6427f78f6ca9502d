from itertools import pairwise
from random import Random

from tests.support.rows import create_df
from tests.support.spark import collect_rows
from tillstar.operators.components import find_connected_components


def reference_components(nodes, keys):
    component_by_node = {node: {node} for node in nodes}
    first_node_by_key = {}
    for node, key in keys:
        merged = (
            component_by_node[node]
            | component_by_node[first_node_by_key.setdefault(key, node)]
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_components_match_reference_for_chain_hub_random_and_isolated_nodes(spark):
    rng = Random(3)
    nodes = rng.sample(range(-500, 500), 700)
    chain_nodes = nodes[:100]
    hub_nodes = nodes[100:400]
    random_nodes = nodes[400:650]
    keys = [(node, f"link {edge}") for edge in pairwise(chain_nodes) for node in edge]
    keys += [(node, "placeholder") for node in hub_nodes]
    keys += [
        (rng.choice(random_nodes), f"key {rng.randrange(250)}") for _ in range(330)
    ]

    components = find_connected_components(
        create_df(spark, "id bigint", zip(nodes)),
        create_df(spark, "id bigint, key string", keys),
    )
    assert collect_rows(components) == reference_components(nodes, keys)
