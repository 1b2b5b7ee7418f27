import random

from tabwright.llm.components import EDGE_SCHEMA, connected_components
from tabwright.session import GROUP_ROWS
from tests.llm.support import reference_connected_components


def test_components_match_reference_when_edges_span_many_tasks(table, configure):
    configure({GROUP_ROWS: "25"})
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 140)),
        (70, 71),
        (71, 70),
        (80, 80),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(
        table(EDGE_SCHEMA, [*edges, (None, 70), (71, None)])
    ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_empty_edge_list_returns_no_rows(table):
    assert connected_components(table(EDGE_SCHEMA, [])).collect() == []
