import random
from collections import Counter
from dataclasses import replace
from itertools import count, product

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from tabwright.llm.mixing import MixtureLevel, Mixture, leaf_budgets, mix_sources
from tests.llm.support import multiset, plan_uses_python, with_clashing_columns

DOCS_SCHEMA = "doc_id long, text string, domain string, lang string, source string"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
]


def allocate_reference_budgets(budget, capacities, depth=0):
    """Allocate a budget by weight, capping each child at its capacity and redistributing the excess to its siblings."""
    if depth == len(LEVELS):
        return dict.fromkeys(capacities, budget)
    groups = {}
    for path, capacity in capacities.items():
        groups.setdefault(path[depth], {})[path] = capacity
    weights, allocations = {
        name: LEVELS[depth].weights.get(name, 1) for name in groups
    }, {}
    while weights:
        rate = (budget - sum(allocations.values())) / sum(weights.values())
        group_capacities = {name: sum(groups[name].values()) for name in weights}
        saturated = {
            name: group_capacity
            for name, group_capacity in group_capacities.items()
            if group_capacity < rate * weights[name]
        }
        allocations |= saturated or {
            name: rate * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in allocations
        }
    return {
        path: leaf_budget
        for name in groups
        for path, leaf_budget in allocate_reference_budgets(
            allocations[name], groups[name], depth + 1
        ).items()
    }


def collect_leaf_budgets(table, sizes, total_tokens):
    docs = table(
        f"{DOCS_SCHEMA}, size long",
        [(0, "", *path, size) for path, size in sizes.items()],
    )
    return {
        tuple(row.path): row.budget
        for row in leaf_budgets(
            docs, Mixture(LEVELS, total_tokens, tokens="size")
        ).collect()
    }


def test_redistributes_unused_budget_to_siblings_before_ancestors(table):
    size_and_budget_by_path = {
        ("web", "en", "small"): (50, 100),
        ("web", "en", "large"): (9000, 780),
        ("web", "de", "small"): (10, 20),
        ("books", "en", "any"): (9000, 300),
        ("spam", "en", "any"): (9000, 0),
    }
    sizes, expected = (
        {path: pair[index] for path, pair in size_and_budget_by_path.items()}
        for index in (0, 1)
    )
    assert collect_leaf_budgets(table, sizes, 1200) == expected


@pytest.mark.parametrize("total", [30_001, 10**9])
def test_budgets_match_reference_and_sum_to_capped_total(table, total):
    rng = random.Random(3)
    sizes = {
        path: int(3000 ** rng.random())
        for path in product(["web", "books", None], ["en", "de", None], "abcdef")
    }
    actual = collect_leaf_budgets(table, sizes, total)
    assert actual == pytest.approx(
        allocate_reference_budgets(
            total, {path: 2 * size for path, size in sizes.items()}
        ),
        abs=2,
    )
    assert sum(actual.values()) == min(total, 2 * sum(sizes.values()))


def test_each_leaf_fills_budget_in_seeded_epoch_order(table, cluster_limits):
    rng = random.Random(5)
    sources = ["hot"] * 1500 + ["small"] * 150 + ["tiny"] * 3
    docs = table(
        DOCS_SCHEMA,
        [
            (index, "w " * rng.randint(1, 30), "web", "en", name)
            for index, name in enumerate(sources)
        ],
    )
    mixture = Mixture(
        [MixtureLevel("source")], total_tokens=12_000, max_epochs=3, seed=7
    )
    sort_keys = [
        xxhash64(lit(7), lit(epoch).cast("long"), xxhash64("doc_id", "text"))
        for epoch in range(3)
    ]
    rows = docs.withColumn("draws", array(*sort_keys)).collect()
    expected = []
    for (source,), _, _, remaining_budget in leaf_budgets(docs, mixture).collect():
        source_rows = [row for row in rows if row.source == source]
        samples = (
            (epoch, row)
            for epoch in count()
            for row in sorted(source_rows, key=lambda row: row.draws[epoch] % 2**64)
        )
        while remaining_budget:
            epoch, row = next(samples)
            expected.append(
                (row.doc_id, epoch, min(remaining_budget, len(row.text) // 2))
            )
            remaining_budget -= expected[-1][2]

    mixed = mix_sources(docs.repartition(5), mixture)
    assert multiset(mixed.select("doc_id", "epoch", "tokens_taken")) == multiset(
        expected
    ) and not plan_uses_python(mixed)
    assert sum(tokens_taken for *_, tokens_taken in expected) == 12_000
    assert set(Counter(doc_id for doc_id, *_ in expected).values()) == {1, 2, 3}


def test_mix_sources_handles_edge_case_rows(table):
    rows = [
        (1, None, "web", "en", "a"),
        (2, " ", "web", "en", "a"),
        (3, "w " * 300_000, "web", "en", "a"),
    ]
    rows += [
        (4, "", "books", "en", "a"),
        (5, "unwanted", "spam", "en", "a"),
        *[(None, "a b c", None, None, None)] * 2,
    ]
    docs = with_clashing_columns(table(DOCS_SCHEMA, rows))
    mixed = mix_sources(docs, Mixture(LEVELS, total_tokens=40))
    assert mixed.columns == docs.columns
    expected = [(3, 0, 300_000, 30), *[(None, 0, 3, 3), (None, 1, 3, 2)] * 2]
    assert multiset(
        mixed.select("doc_id", "epoch", "n_tokens", "tokens_taken")
    ) == multiset(expected)


def test_empty_input_returns_empty_mixture(table):
    assert mix_sources(table(DOCS_SCHEMA, []), Mixture(LEVELS)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="Weights"):
        replace(LEVELS[0], default_weight=-1)
