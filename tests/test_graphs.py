"""Compare basket and graph operators with brute force. Low size thresholds exercise the large-basket code paths."""

import itertools
import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import to_multiset, create_df
from tillstone.operators.baskets import Baskets, find_frequent_pairs
from tillstone.operators.components import connected_components
from tillstone.operators.itemsets import find_frequent_itemsets
from tillstone.operators.pagerank import basket_pagerank


@pytest.fixture(scope="module")
def contents():
    """Generate mostly small baskets, plus a few large ones, a duplicate, and one containing nearly every item."""
    rng = random.Random(5)
    item_lists = [
        sorted(rng.sample(range(24), size))
        for size in [1, 2, 2, 3, 4] * 6 + [5, 7, 9, 12, 12]
    ]
    return item_lists + [item_lists[-1], list(range(2, 30)), [99]]


@pytest.fixture(
    scope="module", params=[4, 100], ids=["with_large_baskets", "all_small"]
)
def baskets(request, spark, contents):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(contents) for item in items
    ]
    edge_case_rows = (
        rows[:20] + rows[-1:] * 9 + [(None, 1), (None, 2), (0, None), (777, None)]
    )
    return Baskets.of(
        create_df(spark, "b long, i long", rows + edge_case_rows),
        "b",
        "i",
        small_size=request.param,
    )


def count_subsets(contents, size):
    return Counter(
        subset for items in contents for subset in itertools.combinations(items, size)
    )


@pytest.mark.parametrize("at_least", [1, 2, 3, 5])
def test_frequent_pairs_match_brute_force(baskets, contents, at_least):
    item_counts = count_subsets(contents, 1)
    pair_counts = count_subsets(contents, 2)
    expected = [
        (a, b, n, item_counts[a,], item_counts[b,])
        for (a, b), n in pair_counts.items()
        if n >= at_least
    ]
    pairs_df = find_frequent_pairs(baskets, at_least).select(
        "item", "other", "baskets", "item_baskets", "other_baskets"
    )
    assert baskets.count == len(contents)
    assert expected and to_multiset(pairs_df) == to_multiset(expected)


def test_frequent_itemsets_match_brute_force(baskets, contents):
    expected = {
        items: n
        for size in (2, 3, 4)
        for items, n in count_subsets(contents, size).items()
        if n >= 4
    }
    assert any(len(items) == 4 for items in expected)
    actual = [
        (tuple(items), n)
        for items, n in find_frequent_itemsets(baskets, 4, 4).collect()
    ]
    assert sorted(actual) == sorted(expected.items())


def test_pagerank_matches_reference_power_iteration(baskets, contents):
    weights = Counter(
        edge for items in contents for edge in itertools.permutations(items, 2)
    )
    out_weights = Counter(item for item, _ in weights.elements())
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(5):
        prev_scores = scores
        scores = dict.fromkeys(out_weights, 0.15 / len(out_weights))
        for (src, dst), weight in weights.items():
            scores[dst] += 0.85 * prev_scores[src] * weight / out_weights[src]

    ranked = basket_pagerank(
        baskets, iterations=5, damping=0.85, links_per_shard=7
    ).collect()
    assert sorted((row.item, row.neighbours) for row in ranked) == sorted(
        Counter(item for item, _ in weights).items()
    )
    assert {row.item: row.score for row in ranked} == pytest.approx(scores, rel=1e-12)


@given(
    st.lists(
        st.tuples(st.integers(-5, 25), st.integers(-5, 25)), min_size=10, max_size=30
    )
)
@example([])
@example(list(itertools.pairwise(random.Random(1).sample(range(300), 300))))
def test_connected_components_match_brute_force(spark, edges):
    components = []
    for edge in edges:
        overlapping = [component for component in components if component & set(edge)]
        components = [
            component for component in components if component not in overlapping
        ] + [set(edge).union(*overlapping)]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a long, b long", edges + [(None, 1)]))
    ) == to_multiset(expected)
