import random
from collections import Counter, defaultdict

import pytest

from salesmart.llm import recipe
from salesmart.llm.mixing import (
    MixtureLevel,
    filter_to_mixture,
    compute_leaf_budgets,
    mix_sources,
)
from salesmart.llm.queries import training_mixture
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    edge_case_documents,
    generate_text,
)

LEVELS = (MixtureLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixtureLevel("source"))


def reference_budgets(capacities, levels, budget, depth=0):
    """Allocate the budget recursively by weight, redistributing any excess over capacity to siblings."""
    if depth == len(levels):
        return dict.fromkeys(capacities, budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    child_capacity = {name: sum(leaves.values()) for name, leaves in children.items()}
    weights = {name: levels[depth].weights.get(name, 1) for name in children}
    allocations = {}
    while weights:
        rate = (budget - sum(allocations.values())) / sum(weights.values())
        for name in [
            name for name in weights if child_capacity[name] <= rate * weights[name]
        ] or [*weights]:
            allocations[name] = min(child_capacity[name], rate * weights.pop(name))
    subtrees = (
        reference_budgets(children[name], levels, amount, depth + 1)
        for name, amount in allocations.items()
    )
    return {path: amount for subtree in subtrees for path, amount in subtree.items()}


def collect_budgets(spark, supplies, levels, budget, max_epochs=1):
    leaves_df = make_df(spark, "path array<string>, supply bigint", supplies.items())
    rows = compute_leaf_budgets(leaves_df, levels, budget, max_epochs).collect()
    return {tuple(row.path): row.budget for row in rows}


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    supplies = {("en", "a"): 10, ("en", "b"): 500, ("de", "a"): 900, ("xx", "a"): 900}
    assert collect_budgets(spark, supplies, LEVELS, 400) == {
        ("en", "a"): 10,
        ("en", "b"): 290,
        ("de", "a"): 100,
    }
    assert collect_budgets(spark, supplies, LEVELS, 800)["de", "a"] == 290


@pytest.mark.parametrize("share", [0.05, 0.6, 1.5])
def test_budgets_match_brute_force_and_sum_exactly(spark, share):
    rng = random.Random(0)
    names = ["a", "b", "c", "d", None]
    levels = [
        MixtureLevel("unused", {name: rng.randint(1, 9) / 4 for name in "abc"})
        for _ in range(3)
    ]
    supplies = {
        tuple(rng.choices(names, k=3)): int(10 ** rng.uniform(9, 13)) for _ in range(50)
    }
    capacities = {path: 2 * supply for path, supply in supplies.items()}
    budget = int(share * sum(capacities.values()))
    actual = collect_budgets(spark, supplies, levels, budget, max_epochs=2)
    assert actual == pytest.approx(reference_budgets(capacities, levels, budget), abs=3)
    assert sum(actual.values()) == min(budget, sum(capacities.values()))


def test_each_leaf_samples_shortest_prefix_of_epochs_that_meets_budget(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (n, generate_text(n, n % 17 + 1), "en" if n % 5 == 0 else "de", "aab"[n % 3])
        for n in range(600)
    ]
    docs = documents(spark, rows)
    all_rows = mix_sources(docs, LEVELS, budget_share=3, max_epochs=3).collect()
    sampled_rows = mix_sources(
        docs.repartition(5), LEVELS, budget=3_000, max_epochs=3
    ).collect()
    assert len(all_rows) == 3 * len(rows)
    remaining_budget = {row.leaf: row.leaf_budget for row in sampled_rows}
    expected = set()
    assert sum(remaining_budget.values()) == 3_000
    for row in sorted(all_rows, key=lambda row: (row.epoch, row.draw)):
        if remaining_budget[row.leaf] > 0:
            remaining_budget[row.leaf] -= row.n_tokens
            expected.add((row.doc_id, row.epoch))
    assert sorted((row.doc_id, row.epoch) for row in sampled_rows) == sorted(expected)
    assert max(row.epoch for row in sampled_rows) == 2


def test_sample_corpus_mixture_matches_recipe_weights(spark, samples):
    result = training_mixture(spark, str(samples / "sf0.1"))
    token_counts = Counter()
    for row in result.collect():
        token_counts[row.leaf.partition("/")[0]] += row.n_tokens
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(recipe.MIXTURE_LEVELS[0].weights, abs=0.01)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, edge_case_documents())
    non_blank_rows = sort_rows(
        row for row in docs.collect() if (row.text or "").strip()
    )
    assert (
        sort_rows(filter_to_mixture(docs, LEVELS, budget_share=1).collect())
        == non_blank_rows
    )
    assert mix_sources(docs.limit(0), LEVELS).count() == 0
