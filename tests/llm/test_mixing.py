import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_docs_df, edge_case_rows, split_words
from tests.support import to_multiset, create_df
from tillstone.llm import queries
from tillstone.llm.documents import repeat_rows
from tillstone.llm.mixing import _sample_to_targets, plan_mix


def expected_targets(sizes):
    weights = {
        source: 1 + rank % 3
        for rank, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 3 * sizes[source]
                for source in uncapped_weights
                if targets[source] > 3 * sizes[source]
            }
        ):
            return capped_targets | targets
        capped_targets |= newly_capped


def test_targets_are_redistributed_and_met_by_full_then_partial_epochs(spark):
    rows = edge_case_rows() + [(99, None, "en", "silent")]
    for source, count in {"big": 900, "\uffff": 250, "😀": 300, "small": 130}.items():
        rows += [
            (len(rows) + 100 + i, "word " * (1 + i % 150), "en", source)
            for i in range(count)
        ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    docs_df = create_docs_df(spark, rows)
    plan_df = queries.default_mix(docs_df)
    plan_rows = plan_df.collect()
    assert to_multiset([(row.doc_id, row.size) for row in plan_rows]) == to_multiset(
        [(row[0], len(split_words(row[1]))) for row in rows]
    )

    rows_by_source = defaultdict(list)
    for row in plan_rows:
        rows_by_source[row.source].append(row)
    for source, target in expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        epochs = target // max(sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}

    mixed_df = repeat_rows(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df.select("doc_id")) == to_multiset(
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    )
    assert to_multiset(queries.default_mix(docs_df.repartition(5))) == to_multiset(
        plan_rows
    )


def test_skips_long_document_that_would_overshoot_target(spark):
    sources = [f"site {i}" for i in range(12)]
    docs = [
        ("word " * size, "en", name) for name in sources for size in [4000] + [5] * 800
    ]
    rows = [(doc_id, *doc) for doc_id, doc in enumerate(docs)]
    rows += [
        (-1, "word " * 7000, "en", "one book"),
        (-2, "word " * 1000, "en", "one book"),
    ]
    weights_df = create_df(
        spark,
        "source string, weight int",
        [(name, 1) for name in [*sources, "one book"]],
    )
    grouped_plan = plan_mix(
        create_docs_df(spark, rows), weights_df, share=0.45
    ).groupBy("source")
    source_totals = grouped_plan.agg(
        F.count("*").alias("rows"), F.sum("taken").alias("taken")
    ).collect()
    assert sum(row.rows for row in source_totals) == len(rows)
    assert {row.source: row.taken for row in source_totals} == dict.fromkeys(
        sources, 3600
    ) | {"one book": 1000}


def test_multi_pass_sampling_matches_greedy_scan_in_key_order(spark):
    rng, rows, expected_gaps = random.Random(1), [], []
    for origin in range(40):
        sizes = rng.choices([0, 3, 10, 40, 500, 900], k=rng.randint(1, 25))
        gap = remaining = rng.uniform(0, sum(sizes))
        rows += [
            (origin, 100 * origin + key, 0, size, float(key), gap, 5.0)
            for key, size in enumerate(sizes)
        ]
        unsampled = dict(enumerate(sizes, 100 * origin))
        for doc_id, size in list(unsampled.items()):
            if remaining > 5 and 0 < size <= remaining + 5:
                remaining -= unsampled.pop(doc_id)
        min_size = min(filter(None, unsampled.values()), default=0)
        expected_gaps.append(
            remaining - min_size if remaining > max(5, min_size / 2) else remaining
        )

    schema = "origin int, doc_id long, text_hash long, size long, key double, gap double, slack double"
    result = _sample_to_targets(create_df(spark, schema, rows)).collect()
    assert sorted(row.doc_id for row in result) == [row[1] for row in rows]
    for origin, expected_gap in enumerate(expected_gaps):
        source_rows = [row for row in result if row.origin == origin]
        actual_gap = source_rows[0].gap - sum(
            row.size for row in source_rows if row.drawn
        )
        assert (
            abs(actual_gap) <= 5
            if abs(expected_gap) <= 5
            else actual_gap == pytest.approx(expected_gap)
        )


def test_sampling_is_weighted_by_quality(spark):
    docs_df = create_docs_df(
        spark,
        [(doc_id, "word") for doc_id in range(6000)] + [(-1, "word", "en", "unlisted")],
    )
    quality = F.when(F.col("doc_id") % 3 == 1, 1.0).when(F.col("doc_id") % 3 == 2, 4.0)
    plan_df = plan_mix(
        docs_df,
        create_df(spark, "source string, weight int", [("web", 1)]),
        share=0.1,
        quality=quality,
    )
    sampled_counts = Counter(
        row.doc_id % 3 for row in plan_df.filter("copies > 0").collect()
    )
    assert (sampled_counts[0], sampled_counts[1] + sampled_counts[2]) == (0, 600)
    # Quadrupling the weight raises the exclusion probability to the fourth power.
    assert 1 - sampled_counts[2] / 2000 == pytest.approx(
        (1 - sampled_counts[1] / 2000) ** 4, abs=0.05
    )
    assert plan_df.filter("doc_id = -1").first().target == 0
