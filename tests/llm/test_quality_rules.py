import random
from collections import Counter

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text, split_words
from tests.support import to_multiset
from tillstone.llm.quality_rules import apply_rules

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force_metrics(doc_id, text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (100 + n, "".join(rng.choices("ab#< \n\r😀", k=n))) for n in range(200)
    ]
    rows += [
        (400, "a a a"),
        (401, "a a a a"),
        (402, "ab c d a bc d"),
        (403, generate_text(1, 49)),
        (404, generate_text(1, 50)),
    ]
    # Use enough distinct trigrams to cause 32-bit hash collisions.
    rows.append((405, " ".join(map(str, range(250_000)))))
    result_df = apply_rules(create_docs_df(spark, rows))
    assert to_multiset(result_df.select(*METRIC_COLUMNS)) == to_multiset(
        [brute_force_metrics(*row[:2]) for row in rows]
    )
    assert result_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_long_word_text(seed):
        return " ".join(word * 3 for word in split_words(generate_text(seed, 80)))

    def generate_symbol_heavy_text(seed):
        return generate_text(seed, 80).replace(" ", "# ")

    rows = [(i, generate_text(i, 80), "en", "web") for i in range(900)]
    rows += [(1000 + i, generate_long_word_text(i), None, "web") for i in range(100)]
    rows += [(2000 + i, generate_symbol_heavy_text(i), "en", None) for i in range(600)]
    outliers = [
        (-1, generate_long_word_text(1), "en", "web"),
        (-2, generate_text(2, 80), None, "web"),
        (-3, generate_symbol_heavy_text(3), "en", "web"),
    ]
    outliers += [
        (-4, generate_text(4, 300) + "\nShare" * 60, "en", "web"),
        (-5, generate_long_word_text(5), "en", "alone"),
    ]
    failed_df = (
        apply_rules(create_docs_df(spark, rows + outliers))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    expected = dict.fromkeys([-1, -2, -5], ["word_length"]) | {
        -3: ["symbols"],
        -4: ["duplicate_lines"],
    }
    assert dict(failed_df.collect()) == expected
