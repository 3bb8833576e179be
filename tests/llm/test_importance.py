import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text, split_words
from tests.support import to_multiset, create_df
from tillstone.llm import queries
from tillstone.llm.importance import (
    EXAMPLE_NGRAMS,
    PSEUDO_COUNT,
    hash_ngrams,
    importance_resample,
)

LABELS_SCHEMA = "doc_id long, quality int"
TOXIC_LABELS_SCHEMA = f"{LABELS_SCHEMA}, toxic int"


def test_ngrams_share_a_bucket_iff_equal():
    texts = [
        b"",
        b"a b, a b!! b b a a",
        b"x" * 9 + b" " + b"x" * 8,
        b"x" * 20 + b"y" + b"x" * 20,
        b"x" * 41,
        b" ",
    ]
    texts.append(generate_text(1, 300).encode())
    expected = Counter()
    for text in texts:
        tokens = re.findall(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+", text)
        expected.update(
            tokens
            + [
                bigram if bigram[0] != bigram[1] else "stutter"
                for bigram in zip(tokens, tokens[1:])
            ]
        )
    ngram_buckets, _ = hash_ngrams(pa.array(texts), 1 << 30)
    assert sorted(Counter(ngram_buckets).values()) == sorted(expected.values())


def test_predicts_held_out_quality_labels(spark, data_dir):
    docs_df, labels_df = (
        queries.table(spark, f"{data_dir}/sf0.01", name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", "quality")
    result_df = importance_resample(docs_df, labels_df.filter("doc_id % 2 = 0")).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        result_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.1


def test_samples_clean_and_excludes_toxic_held_out_documents(spark, data_dir):
    docs_df, labels_df = (
        queries.table(spark, f"{data_dir}/sf0.1", name)
        for name in ("documents", "labels")
    )
    result_df = importance_resample(docs_df, labels_df.filter("doc_id % 4 > 0")).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates_df = result_df.groupBy(F.struct("quality", "toxic")).agg(
        F.avg(F.col("kept").cast("int"))
    )
    keep_rates = {tuple(label): rate for label, rate in keep_rates_df.collect()}
    assert keep_rates.pop((1, 0)) > 0.99 and max(keep_rates.values()) < 0.1


def test_toxic_log_odds_use_likelihood_ratios_of_indicator_and_other_tokens(spark):
    # The toxic words are synthetic. Each text has 100 tokens.
    clean_text = "fine " * 100
    toxic_text = "fine " * 97 + "grobble grobble snerk"
    rows = [
        (doc_id, toxic_text if doc_id < 20 else clean_text) for doc_id in range(200)
    ]
    rows += [
        (200, "fine " * 99 + "snerk"),
        (201, "fine " * 5000 + "snerk"),
        (202, None),
        (None, toxic_text),
    ]
    labels = [(doc_id, 1, int(doc_id < 20)) for doc_id in range(200)] + [
        (0, 1, 0),
        (1, None, None),
        (None, 1, 1),
    ]
    result_df = importance_resample(
        create_docs_df(spark, rows), create_df(spark, TOXIC_LABELS_SCHEMA, labels)
    )
    results_by_id = {row.doc_id: row for row in result_df.collect()}

    toxic_counts = np.array([40, 20, 1940]) + 0.5
    clean_counts = np.array([0, 0, 18_000]) + 0.5
    log_ratios = np.log(toxic_counts / toxic_counts.sum()) - np.log(
        clean_counts / clean_counts.sum()
    )
    for doc_id, counts in {
        0: [2, 1, 97],
        20: [0, 0, 100],
        200: [0, 1, 99],
        201: [0, 1, 5000],
    }.items():
        assert results_by_id[doc_id].toxic_log_odds == pytest.approx(
            np.log(20 / 180) + log_ratios @ counts
        )
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == {
        *range(20, 200),
        201,
    }


def test_toxic_passage_excludes_document_of_any_length(spark):
    # The toxic words are synthetic.
    toxic_passage = "grobble fine grobble snerk "
    rows = [
        (doc_id, "fine " * 96 + (toxic_passage if doc_id < 20 else "fine " * 4))
        for doc_id in range(200)
    ]
    rows += [
        (1000 + offset, "fine " * offset + toxic_passage + "fine " * (20_000 - offset))
        for offset in (0, 254, 9_999, 20_000)
    ]
    rows += [
        (300, "fine " * 20_000),
        (301, "snerk " + "fine " * 20_000 + "snerk"),
        (302, "snerk " + "fine " * 20_000),
    ]
    labels_df = create_df(
        spark,
        TOXIC_LABELS_SCHEMA,
        [(doc_id, 1, int(doc_id < 20)) for doc_id in range(200)],
    )
    sampled_df = importance_resample(
        create_docs_df(spark, rows), labels_df, k=len(rows)
    ).filter("kept")
    assert {row.doc_id for row in sampled_df.collect()} == {
        *range(20, 200),
        300,
        301,
        302,
    }


@pytest.mark.parametrize("verdicts", [[0, 0], [1, 1], [0, 1], [None, None]])
def test_toxicity_filter_excludes_nothing_without_indicator_tokens(spark, verdicts):
    labels_df = create_df(
        spark,
        TOXIC_LABELS_SCHEMA,
        [(doc_id, 1, toxic) for doc_id, toxic in enumerate(verdicts, 1)],
    )
    result_df = importance_resample(
        create_docs_df(spark, edge_case_rows()), labels_df
    ).select("doc_id", "toxic_log_odds", "kept")
    assert to_multiset(result_df) == to_multiset(
        [
            (doc_id, None, bool(split_words(text)))
            for doc_id, text, *_ in edge_case_rows()
        ]
    )


def test_uses_likelihood_ratio_weights_and_gumbel_top_k_sampling(spark):
    rows = [
        (doc_id, generate_text(doc_id, 5 + doc_id) + " ###" * (doc_id % 4))
        for doc_id in range(400)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, 1) for doc_id in range(0, 400, 4)]
        + [(1, None), (None, 1), (2, 1), (2, 0)],
    )
    result = sorted(
        importance_resample(
            create_docs_df(spark, rows), labels_df, k=150, buckets=999
        ).collect()
    )

    ngram_buckets, doc_indices = hash_ngrams(
        pa.array([text.encode() for _, text in rows]), 999
    )
    raw_counts = np.bincount(ngram_buckets, minlength=999)
    target_counts = np.bincount(ngram_buckets[doc_indices % 4 == 0], minlength=999)
    log_ratios = np.log(
        (target_counts + PSEUDO_COUNT)
        / (raw_counts * target_counts.sum() / raw_counts.sum() + PSEUDO_COUNT)
    )
    doc_log_ratios = [
        log_ratios[ngram_buckets[doc_indices == doc_id]] for doc_id, _ in rows
    ]
    assert [row.log_weight for row in result] == pytest.approx(
        [x.mean() * min(len(x), EXAMPLE_NGRAMS) for x in doc_log_ratios]
    )

    noise = np.array([row.sample_key - row.log_weight for row in result])
    assert (noise.mean(), noise.std()) == pytest.approx(
        (np.euler_gamma, np.pi / 6**0.5), abs=0.2
    )
    assert [row.kept for row in sorted(result, key=lambda row: -row.sample_key)] == [
        True
    ] * 150 + [False] * 250


def test_samples_all_non_blank_edge_case_rows_without_labels(spark):
    result_df = importance_resample(
        create_docs_df(spark, edge_case_rows()), create_df(spark, LABELS_SCHEMA, [])
    )
    expected = [
        (doc_id, 0.0, True) if split_words(text) else (doc_id, None, False)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert to_multiset(result_df.select("doc_id", "log_weight", "kept")) == to_multiset(
        expected
    )
