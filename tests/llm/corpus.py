"""Small synthetic corpora for the tests."""

import random
import re

from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block cell content copies count digest features fingerprint gap good group hit ids key kept label lines match
    origin part path place pos position quality score shard size start target text_hash value weight words
""".split()

SYLLABLES = "ka lo mi ren tu sha bé nor vi ül ex qua dor fi zen pa".split()


def generate_text(seed, n_words):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows():
    """Return rows covering nulls in every column; blank, very long and duplicate texts; and duplicate rows and IDs."""
    shared_text = generate_text("shared", 60)
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "two words",
        "a b c 😀 İß\x00",
        "x" * 70_000,
        "x" * 60,
    ]
    texts += [
        generate_text("long", 40_000),
        shared_text,
        shared_text,
        shared_text.upper(),
        f"{generate_text('head', 9)} {shared_text} {generate_text('tail', 9)}",
    ]
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, -2)]
    rows += [(50, generate_text(50, 70), None, None)] * 2 + [
        (50, generate_text(51, 70), "de", "Web"),
        (2**63 - 2, shared_text, "en", "é"),
    ]
    return rows + [
        (None, generate_text(52, 70), "en", None),
        (None, shared_text, None, "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_docs_df(spark, rows):
    """Create a multi-partition documents DataFrame with extra columns. lang and source default to "en" and "web"."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, padded_rows).coalesce(3)
    )
