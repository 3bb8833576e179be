import hashlib
import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import to_multiset
from tillstone.llm import prefix_free, queries, suffix_dedup
from tillstone.llm.arrays import flatten
from tillstone.llm.suffix_dedup import remove_duplicate_substrings


def brute_force_dedup(rows, min_length):
    texts = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    first_seen = {}
    for sort_key, text in sorted(texts):
        for start in range(len(text) - min_length + 1):
            first_seen.setdefault(text[start : start + min_length], sort_key)
    for (doc_id, *_), (sort_key, text) in zip(rows, texts):
        keep_mask = bytearray([1]) * len(text)
        for start in range(len(text) - min_length + 1):
            if first_seen[text[start : start + min_length]] < sort_key:
                keep_mask[start : start + min_length] = bytes(min_length)
        spans = tuple(match.span() for match in re.finditer(b"\0+", keep_mask))
        yield doc_id, len(text), spans, bytes(itertools.compress(text, keep_mask))


def run_dedup(spark, rows, min_length, **options):
    results = remove_duplicate_substrings(
        create_docs_df(spark, rows), min_length, **options
    ).collect()
    return to_multiset(
        [
            (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
            for row in results
        ]
    )


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=40), min_size=1),
    st.integers(1, 12),
    st.integers(1, 4),
    st.integers(1, 5),
)
def test_prefix_free_parsing_builds_sorted_suffix_array(texts, depth, width, spacing):
    data, offsets = flatten(pa.array([text.encode() for text in texts], pa.binary()))
    suffix_array = prefix_free.build_suffix_array(data, offsets, depth, width, spacing)
    starts = [
        start
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high - depth + 1)
    ]
    prefixes = [data[start : start + depth].tobytes() for start in suffix_array]
    assert (sorted(suffix_array), prefixes) == (starts, sorted(prefixes))
    run_offsets = prefix_free.find_common_prefix_runs(data, suffix_array, depth)
    assert list(np.diff(run_offsets)) == [
        len(list(run)) for _, run in itertools.groupby(prefixes)
    ]


def test_rolling_hash_is_position_independent():
    text = np.frombuffer(generate_text(1, 9000).encode(), np.uint8)
    hashes = prefix_free.rolling_hashes(np.concatenate([text, text]), 32, least_of=19)
    assert (hashes[: len(text) - 49] == hashes[len(text) : -49]).all()


def test_edge_cases_and_length_boundaries_match_brute_force(spark):
    passage = "".join(random.Random(1).choices("0123456789", k=200))
    rows = [(100, passage), (101, f"<{passage[:49]}>"), (102, f"<{passage[10:60]}>")]
    rows += [
        (103, passage[:50] + passage[100:150]),
        (107, "é" * 30),
        (108, "é" * 25 + "è"),
    ]
    # Matches must not cross document boundaries, and repeats within a single document do not count.
    rows += [
        (104, passage[150:175]),
        (105, passage[175:]),
        (106, generate_text(7, 20) * 3),
    ]
    rows += edge_case_rows()
    assert run_dedup(spark, rows, 50, block_bytes=100_000) == to_multiset(
        list(brute_force_dedup(rows, 50))
    )


@pytest.mark.parametrize("length", [1, 14])
def test_skewed_anchors_across_blocks_and_shards_match_brute_force(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "_CROWDED", 12)
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(90))))
        for doc_id in rng.sample(range(999), 200)
    ]
    actual = run_dedup(
        spark, rows, length, phrase_spacing=4, block_bytes=2500, stretches_per_shard=500
    )
    assert actual == to_multiset(list(brute_force_dedup(rows, length)))


def test_repeated_passages_report_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "sf0.001/documents.parquet").to_pylist()
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(rows, 50)
    ]
    assert to_multiset(
        queries.repeated_passages(spark, f"{data_dir}/sf0.001")
    ) == to_multiset(expected)
