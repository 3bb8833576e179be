import random

import pytest
import xxhash

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text, split_words
from tests.support import to_multiset, create_df
from tillstone.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)


def fingerprint(text):
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value):
    return value - (value >> 63 << 64)


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(values, distance):
    return [
        (src, dst)
        for src in values
        for dst in values
        if ((src ^ dst) % 2**64).bit_count() <= distance
    ]


def test_edge_cases_and_near_duplicates_match_brute_force(spark):
    base_words = generate_text("base", 1500).split(" ")
    rows = edge_case_rows() + [
        (100 + i, " ".join(base_words[3 * i :])) for i in range(25)
    ]
    fingerprints = [signed(fingerprint(row[1])) for row in rows]
    components = find_components(fingerprints, brute_force_edges(fingerprints, 2))
    assert max(map(len, components.values())) > 3

    def get_component_id(value):
        ids = [
            row[0]
            for row, other in zip(rows, fingerprints)
            if other in components[value] and row[0] is not None
        ]
        return min(ids, default=None)

    docs_df = create_docs_df(spark, rows)
    actual_df = find_near_duplicates(docs_df).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (row[0], value, get_component_id(value))
            for row, value in zip(rows, fingerprints)
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [(get_component_id(min(component)),) for component in set(components.values())]
    )


@pytest.mark.parametrize(("distance", "varying_bits"), [(1, 11), (2, 15), (3, 20)])
def test_splitting_oversized_buckets_preserves_components(
    spark, distance, varying_bits
):
    rng = random.Random(distance)
    values = {rng.getrandbits(varying_bits) << (64 - varying_bits) for _ in range(300)}
    for _ in range(150):
        value = rng.getrandbits(64)
        values |= {
            value,
            value
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            ),
        }
    values = list(map(signed, values))
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", [(value,) for value in values]),
        distance,
        max_bucket=32,
    )
    assert find_components(values, edges_df.collect()) == find_components(
        values, brute_force_edges(values, distance)
    )
