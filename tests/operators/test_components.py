import random
from itertools import pairwise

from tests.support import create_df
from tillhouse.operators.components import find_connected_components


def flood_fill_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return {node: root for node, root in roots.items() if node != root}


def test_chain_star_and_random_components_are_labeled_by_min_node():
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(100), 100)))
    star_edges = [(150, leaf) for leaf in range(100, 200)]
    random_edges = [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ]
    edges = chain_edges + star_edges + random_edges + random_edges[:10]
    actual = find_connected_components(
        create_df("a int, b int", *edges, (500, None))
    ).collect()
    assert sorted(actual) == sorted(flood_fill_roots(edges).items())


def test_empty_edge_list_returns_no_rows():
    assert find_connected_components(create_df("a int, b int")).isEmpty()
