"""Quality rules whose limits follow each language and source. Built-in functions only.

One scan measures every text. Each measure is summarised in a KLL quantile sketch per language and source, and those
sketches are merged into one per language. A document fails if a measure lies far outside the quartiles of its group.
Only the measures are shuffled, and a sketch has the same size however large its group is.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


class Rule(NamedTuple):
    """A ratio of two counts. Where most texts have one value, ``least_spread`` stands in for the quartile range."""

    count: str
    per: str
    least_spread: float
    two_sided: bool = False


RULES = {
    "word_length": Rule("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": Rule("n_symbols", "n_words", 0.03),
    "duplicate_lines": Rule("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words", "n_words", 0.12),
}


def apply_rules(
    docs: DataFrame, fence: float = 3.0, prior_docs: int = 50, sketch_size: int = 2000
) -> DataFrame:
    """Judge each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    Returns the columns of ``measure``, ``failed_rules`` and ``kept``. The limits lie ``fence`` quartile ranges beyond
    the quartiles of the documents that pass the base rules. A group's quartiles are blended with its language's, which
    weigh as ``prior_docs`` documents, so that a few texts do not set their own standard.

    A null language or source is a group like any other. A null text has no words and fails the base rules. A value on
    a limit passes, and a repeated row is counted and judged each time.
    """
    measured = materialize(measure(docs))
    limits = materialize(
        _compute_thresholds(
            measured.filter(~F.col("base_failed")), fence, prior_docs, sketch_size
        )
    )
    broken = [
        F.when(~_ratio(rule).between(F.col(f"{name}.low"), F.col(f"{name}.high")), name)
        for name, rule in RULES.items()
    ]
    judged = measured.withColumn("group", F.struct("lang", "source")).join(
        limits, "group", "left"
    )
    judged = judged.select(
        *measured.columns, F.array_compact(F.array(*broken)).alias("failed_rules")
    )
    return judged.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def measure(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``lang``, ``source``, counts, and whether it fails the base rules.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (in three-word windows found more than once).
    """
    words, lines = F.col("words"), F.col("lines")
    parsed = docs.select(
        documents.doc_id(),
        documents.text_hash(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        documents.count_matches(documents.SYMBOL_PATTERN).alias("n_symbols"),
        F.regexp_extract_all(documents.text(), F.lit(documents.WORD_PATTERN), 0).alias(
            "words"
        ),
        F.filter(
            F.split(documents.text(), "\n"),
            lambda line: line.rlike(documents.WORD_PATTERN),
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_words(words)
        ).otherwise(0),
    }
    counted = parsed.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    ).drop("words", "lines")
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows, so that equal ones are neighbours, and count the words that those cover.

    Numbers sort much faster than words. So the windows are first sorted as a 32-bit hash above their position, and
    only those that share a hash are sorted again by their words.
    """

    def window(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    def spelled(code: Column) -> Column:
        at = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(F.concat_ws(" ", *window(at)).alias("words"), at.alias("at"))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    codes = F.transform(
        starts, lambda at: F.shiftleft(F.xxhash64(*window(at)), 32) + at
    )
    suspects = _filter_adjacent_duplicates(
        F.sort_array(codes), lambda code: F.shiftright(code, 32)
    )
    repeated = _filter_adjacent_duplicates(
        F.sort_array(F.transform(suspects, spelled)), lambda found: found["words"]
    )
    covered = F.transform(
        repeated, lambda found: F.sequence(found["at"], found["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def chosen(bound: Column) -> Column:
        return F.filter(
            bound,
            lambda item, at: key(item).isin(
                key(F.get(bound, at - 1)), key(F.get(bound, at + 1))
            ),
        )

    # As the argument of a lambda the array is computed once, and not again for each of its items.
    return F.transform(F.array(items), chosen)[0]


def _ratio(rule: Rule) -> Column:
    return F.try_divide(rule.count, rule.per)


def _compute_thresholds(
    measured: DataFrame, fence: float, prior_docs: int, sketch_size: int
) -> DataFrame:
    """Per ``group``, each rule's ``low`` and ``high``, to a hundredth: finer digits would be the sketches' noise."""
    sketches = [
        F.kll_sketch_agg_double(_ratio(rule), sketch_size).alias(name)
        for name, rule in RULES.items()
    ]
    groups = measured.groupBy(
        F.struct("lang").alias("language"), F.struct("lang", "source").alias("group")
    )
    groups = materialize(groups.agg(F.count("*").alias("docs"), *sketches))

    def quartiles(sketch: Column) -> Column:
        return F.kll_sketch_get_quantile_double(sketch, F.lit([0.25, 0.75]))

    merged = [
        quartiles(F.kll_merge_agg_double(name, sketch_size)).alias(f"usual_{name}")
        for name in RULES
    ]
    own_weight = F.col("docs") / (F.col("docs") + prior_docs)

    def limits(name: str, rule: Rule) -> Column:
        own = quartiles(F.col(name))
        usual = F.col(f"usual_{name}")
        lower, upper = (
            own[at] * own_weight + usual[at] * (1 - own_weight) for at in (0, 1)
        )
        reach = fence * F.greatest(upper - lower, F.lit(rule.least_spread))
        low = F.round(lower - reach, 2) if rule.two_sided else F.lit(0.0)
        return F.struct(
            low.alias("low"), F.round(upper + reach, 2).alias("high")
        ).alias(name)

    both = groups.join(
        allow_skew_join_split(groups.groupBy("language").agg(*merged)), "language"
    )
    return both.select("group", *[limits(name, rule) for name, rule in RULES.items()])
