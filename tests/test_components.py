import random
from itertools import pairwise

from genetally.operators.components import find_component_roots
from tests.support import collect_sorted_rows, create_df


def test_finds_connected_components_in_chain_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(1000), 80)
    chain = nodes[:40]
    star = nodes[40:70]
    cycle = nodes[70:]
    edges = [
        *pairwise(chain),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle * 2),
        (2000, 2000),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    }
    roots = collect_sorted_rows(
        find_component_roots(create_df(spark, edges, "one other"))
    )
    assert dict(roots) == expected and len(roots) == len(expected)
