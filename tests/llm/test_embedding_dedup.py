import math

import numpy as np
import pytest

from tabwright.llm.embedding_dedup import GraphSearchParams, embedding_groups
from tabwright.llm.kernels.hnsw import (
    EXHAUSTIVE_BEAM,
    Graph,
    tune_beam_width,
    perturb_vectors,
)
from tests.llm.support import (
    multiset,
    reference_connected_components,
    with_clashing_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def make_unit_vectors(count, dim, rng):
    vectors = rng.standard_normal((count, dim), np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_tuned_beam_width_generalises_to_held_out_queries():
    rng = np.random.default_rng(0)
    graph = Graph.build(make_unit_vectors(3000, 48, rng), degree=6, beam=16)
    assert [len(layer) for layer in graph.layers] == [3000, 500, 83, 13, 2]
    beam_width, recall = tune_beam_width(
        graph, perturb_vectors(graph.vectors[-300:], 0.96, rng), 0.95, 1, 0.97
    )
    match_count = sum(
        len(query)
        for query, _ in graph.within(
            perturb_vectors(graph.vectors, 0.96, rng), beam_width, 0.95
        )
    )
    assert 4 < beam_width < 300 and recall >= 0.97 and match_count >= 0.93 * 3000


def test_disconnected_graph_falls_back_to_exhaustive_search():
    vectors = make_unit_vectors(20, 16, np.random.default_rng(0))
    assert tune_beam_width(
        Graph(vectors, [np.full((20, 4), -1, np.int32)]), vectors, 0.95, 1, 0.99
    ) == (EXHAUSTIVE_BEAM, 1)


def test_groups_match_brute_force_on_pairs_chains_and_large_cluster(table):
    rng = np.random.default_rng(1)
    base = make_unit_vectors(800, 32, rng)
    chain = [base[:1]]
    for _ in range(8):
        chain.append(perturb_vectors(chain[-1], 0.96, rng))
    neighbours = [
        perturb_vectors(base[1:60], 0.951, rng),
        perturb_vectors(base[60:120], 0.949, rng),
        base[120:130],
        base[120:125],
    ]
    cluster = perturb_vectors(np.repeat(base[-1:], 500, axis=0), 0.995, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain[1:], *neighbours, cluster])
    ).astype(float)
    vectors[::2] *= 4

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    components = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    ]
    search_params = GraphSearchParams(shard_rows=500, min_shards=1)
    result = embedding_groups(
        table(VECTORS_SCHEMA, enumerate(vectors.tolist())), search=search_params
    )
    rows = result.collect()
    assert multiset(row[:4] for row in rows) == multiset(expected)
    assert min(row.audit_recall for row in rows) >= 0.99


def test_isolates_invalid_vectors_and_groups_duplicates(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 100),
        (None, [1.0, 1.0]),
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
    ]
    rows += [
        (3, [1.0, 1.0, 0.0]),
        (4, [-1.0, 2.0]),
        (4, [-1.0, 2.0]),
        (5, [2.0]),
        (6, [3.0]),
        (7, [-1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(100, 112), None)] + [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    expected += [
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 2,
        (5, 1, 5, True),
        (6, 1, 5, False),
        (7, 0, 7, True),
    ]
    result = embedding_groups(
        with_clashing_columns(table(VECTORS_SCHEMA, rows)),
        search=GraphSearchParams(min_shards=2),
    )
    assert multiset(result.select(RESULT_COLUMNS)) == multiset(expected)


@pytest.mark.parametrize(("gap", "links"), [(1e-12, 1), (-1e-12, 0)])
def test_similarity_threshold_uses_double_precision(table, gap, links):
    cosine = 0.95 + gap
    rows = [(1, [1.0, 0.0]), (2, [cosine, math.sqrt(1 - cosine**2)])]
    result = embedding_groups(
        table(VECTORS_SCHEMA, rows), search=GraphSearchParams(min_shards=1)
    )
    assert [row.n_links for row in result.collect()] == [links, links]


def test_empty_input_returns_no_groups(table):
    assert embedding_groups(table(VECTORS_SCHEMA, [])).collect() == []
