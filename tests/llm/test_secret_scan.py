"""Tests for secret scanning. All keys, tokens and passwords are fake; random ones come from a seeded generator."""

import random
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import to_multiset, create_df
from tillstone.llm.forest import fit_forest_scorer
from tillstone.llm.secret_scan import (
    CONTEXT_CHARS,
    extract_candidates,
    build_corpus_dictionary,
    scan_secrets,
)

FINDINGS_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)
NOUNS = "harbour lantern meadow copper violin thunder pebble orchard".split()


def generate_finding(rng):
    """Generate a labelled finding: a secret, or a false positive that differs only in path, name or value."""
    token = (
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(18, 30))
        )
        + "7"
    )
    name = rng.choice(["token", "api_key", "password"])
    value, path, name, is_secret = rng.choice(
        [(token, "deploy/app.env", name, True)] * 3
        + [
            (token, "tests/app.env", name, False),
            (token, "deploy/app.env", "checksum", False),
            (
                "".join(map(str.title, rng.sample(NOUNS, 4))) + "7",
                "deploy/app.env",
                name,
                False,
            ),
            ("x" * len(token), "deploy/app.env", name, False),
        ]
    )
    return (
        value,
        path,
        f'{generate_text(token, 4)} {name} = "',
        f'" {generate_text(name, 3)}',
        is_secret,
    )


def test_classifies_held_out_findings_correctly(spark):
    rng = random.Random(1)
    training_rows = [generate_finding(rng) for _ in range(500)] + [
        (None, None, None, None, False),
        ("abc", "", "", "", None),
    ]
    held_out = [generate_finding(rng) for _ in range(200)]
    rows = [
        (doc_id, before + value + after, "en", path)
        for doc_id, (value, path, before, after, _) in enumerate(held_out)
    ]
    rows += [
        (doc_id, f"the {' '.join(NOUNS)} end", "en", "web")
        for doc_id in range(900, 903)
    ]
    predictions = sorted(
        scan_secrets(
            create_docs_df(spark, rows),
            create_df(spark, FINDINGS_SCHEMA, training_rows),
        ).collect()
    )
    assert [row.value for row in predictions] == [value for value, *_ in held_out]
    assert (
        sum(
            row.is_secret == expected[-1]
            for row, expected in zip(predictions, held_out)
        )
        >= 196
    )


def test_edge_case_scan_without_labels_keeps_all_candidates_with_exact_offsets(spark):
    text = '😀 key="s3cr3t-value!" 0123456789abcdef0 pwd: hunter2hunter2\n'
    text += "https://example.org/ short=1 AbcdefghIjklmnopQ=="
    values = [
        "s3cr3t-value!",
        "0123456789abcdef0",
        "hunter2hunter2",
        "AbcdefghIjklmnopQ==",
    ]
    long_text = generate_text(1, 30_000) + " 0123456789abcdef0"
    rows = (
        edge_case_rows()
        + [(60, text, None, None)] * 2
        + [(None, text, "en", "web"), (61, long_text, "en", "web")]
    )
    expected = [
        (doc_id, text.index(value), value, 1.0)
        for doc_id in (60, 60, None)
        for value in values
    ]
    result_df = scan_secrets(
        create_docs_df(spark, rows), create_df(spark, FINDINGS_SCHEMA, [])
    ).select("doc_id", "start", "value", "score")
    assert to_multiset(result_df) == to_multiset(
        [*expected, (61, len(long_text) - 17, long_text[-17:], 1.0)]
    )


def test_candidate_includes_surrounding_context(spark):
    candidate = extract_candidates(
        create_docs_df(spark, [(1, "set the token = 'abcdefgh1' at once")])
    ).first()
    assert tuple(candidate) == (
        1,
        "web",
        17,
        "abcdefgh1",
        "set the token = '",
        "' at once",
    )


def test_context_spans_adjacent_candidates(spark):
    token = random.Random(3).randbytes(16).hex()
    text = f'😀 githubAccessToken = "{token}" S3_SECRET_ACCESS_KEY={token} OAUTH2_CLIENT_SECRET="{token}"'
    text += " a=abcdefgh" * 12
    candidates = extract_candidates(create_docs_df(spark, [(1, text)])).collect()
    assert [row.value for row in candidates].count(token) == 3
    for _, _, start, value, before, after in candidates:
        assert before == text[:start][-CONTEXT_CHARS:]
        assert value + after == text[start : start + len(value) + CONTEXT_CHARS]


def test_extracts_any_value_assigned_to_secret_like_name(spark):
    assignments = [
        ('password = "{}"', "k9#T"),
        ("DB_PWD='{}'", "a:b,c;d"),
        ('"apiKey": "{}",', r"x \" y"),
    ]
    assignments += [
        ("pwd={};host=db", "q7:z"),
        ("secret => '{}'", "7"),
        ("passwd: {}, next", "ab,c1"),
    ]
    rows = [
        (doc_id, template.format(value))
        for doc_id, (template, value) in enumerate(assignments)
    ]
    candidates_df = extract_candidates(
        create_docs_df(
            spark, [*rows, (9, 'colour = "red" password = "" if key == 1 author: Ren')]
        )
    )
    expected = [
        (doc_id, template.index("{}"), value)
        for doc_id, (template, value) in enumerate(assignments)
    ]
    assert to_multiset(candidates_df.select("doc_id", "start", "value")) == to_multiset(
        expected
    )


def test_corpus_dictionary_contains_words_found_in_multiple_documents(spark):
    rows = [
        (1, "a rare rare rare common word ."),
        (2, "a common word ."),
        (3, "a common ab1cd ."),
    ]
    assert to_multiset(
        build_corpus_dictionary(create_docs_df(spark, rows))
    ) == to_multiset([("common",)])


def test_scoring_expression_matches_random_forest_probabilities(spark):
    rng = random.Random(2)
    points = [[rng.random() for _ in range(4)] for _ in range(300)]
    rows = [(point, point[0] + point[1] * rng.random() > 0.8) for point in points]
    training_df = create_df(
        spark, "features array<double>, label boolean", rows
    ).coalesce(1)
    vectors_df = training_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model = RandomForestClassifier(numTrees=5, maxDepth=4, seed=3).fit(vectors_df)
    scores = [
        row[0]
        for row in training_df.select(
            fit_forest_scorer(training_df, trees=5, depth=4, seed=3)
        ).collect()
    ]
    assert scores == pytest.approx(
        [row.probability[1] for row in model.transform(vectors_df).collect()]
    )
