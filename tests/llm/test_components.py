import random
from itertools import pairwise

from tests.llm.corpus import components
from tests.support.compare import collect_sorted_rows
from wirekind.llm import components as graph
from wirekind.sources.tables import create_small_df


def test_resolves_path_star_and_clique_components_across_batches(
    spark, monkeypatch, small_batches
):
    monkeypatch.setattr(graph, "_BATCHES_AT_ONCE", 1)
    nodes = random.Random(0).sample(range(-(2**62), 2**62 - 1), 200)
    edges = [
        *pairwise(nodes[:60]),
        *((max(nodes[60:170]), node) for node in nodes[60:170]),
    ]
    edges += [(src, dst) for src in nodes[170:190] for dst in nodes[170:190]]
    edges_df = create_small_df(
        spark,
        [(max(edge), min(edge)) for edge in edges if edge[0] != edge[1]],
        graph.EDGES_SCHEMA,
    )
    nodes_df = create_small_df(
        spark, [(node, -node) for node in nodes], "node long, first_id long"
    )
    expected = sorted(
        (node, min(component), -max(component))
        for node, component in components(nodes, edges).items()
    )
    assert (
        collect_sorted_rows(
            graph.with_connected_components(nodes_df, edges_df),
            "node",
            "root",
            "component_id",
        )
        == expected
    )
