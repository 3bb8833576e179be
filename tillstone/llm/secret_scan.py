"""Finding credentials in text, with a random forest to remove the false alarms. Built-in functions only.

A generous pattern proposes every long code and every assigned value. Most are checksums, identifiers or placeholders.
A forest trained on reviewed findings tells them from secrets by their length, the transitions between kinds of
characters, how much of them is dictionary words, the path of their document and the words around them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.llm.forest import fit_forest_scorer
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize

CONTEXT_CHARS = 48

_ASSIGNMENT_PREFIX_PATTERN = r"""[=:][ \t]{0,8}["'`]?"""
_ASSIGNMENT_PATTERN = _ASSIGNMENT_PREFIX_PATTERN + r"""(?!//)[^\s"'`,;:<>=]{8,}={0,2}"""
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:[0-9]|[a-z][A-Z]))[\w+/-]++(?:={1,2}(?![\w\"']))?"
_CANDIDATE_PATTERN = f"{_ASSIGNMENT_PATTERN}|{_LONG_TOKEN_PATTERN}"

# After a name like that of a secret, a value may have any length and hold separators.
_SECRET_NAME_PATTERN = (
    "secret|token|passw|pwd|key(?!word)|auth(?!or(?!i[sz]))|bearer|credential"
)
_NAME_AND_OPERATOR_PATTERN = r"""[\w.-]++["'`]?\]?[ \t]*+(?>:=|=>|[=:])[ \t]*+"""
_QUOTED_VALUE_PATTERN = "|".join(
    rf"{quote}(?:[^{quote}\\\n]|\\.)++(?={quote})" for quote in "\"'`"
)
_UNQUOTED_VALUE_PATTERN = (
    r"""(?!//|[=:])[^\s"'`]+?(?=[,;]?(?![^\s"'`])|[,;&][\w.-]++=)"""
)
_NAMED_PREFIX_PATTERN = _NAME_AND_OPERATOR_PATTERN + r"""["'`]?"""
_NAMED_SECRET_PATTERN = rf"(?<![\w.-])(?={_NAME_AND_OPERATOR_PATTERN})(?=[\w.-]*?(?i:{_SECRET_NAME_PATTERN})){_NAME_AND_OPERATOR_PATTERN}(?:{_QUOTED_VALUE_PATTERN}|{_UNQUOTED_VALUE_PATTERN})"

# Words that placeholders and the names of settings are made of. The corpus's own words are added to them.
COMMON_WORDS = """
    access account application change changeme client config configuration connection database default dummy
    environment example factory handler here insert manager name none null password placeholder production provider
    redacted replace request response sample secret server service settings string test todo token user value your
""".split()

# Each pattern becomes a feature: whether it is found in the lower-cased path or text before or after the candidate.
FEATURE_PATTERNS = {
    "path": [
        r"test|spec|fixture|mock|example|sample|docs?\b|readme|\.md$|lock",
        r"env|conf|setting|secret|cred|deploy",
    ],
    "before": [
        rf"(?:{_SECRET_NAME_PATTERN})\w*\W*$",
        r"secret|token|passw|pwd|key\b|auth|bearer|credential",
        r"(?:commit|sha\d*|md5|hash|checksum|digest|etag|uuid|id|version|revision|integrity)\W*$",
        r"example|sample|dummy|fake|placeholder",
        r"[=:][ \t]*\W?$",
        r"""["'`]$""",
        r"://\S*$",
    ],
    "after": [r"""^["'`]""", r"^[.@(]\w", r"example|sample|dummy|fake|placeholder"],
}

# Prefixes that well-known issuers give their keys.
ISSUER_PREFIX_PATTERN = r"^(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|npm_|hf_|eyJ)"

_CHAR_CLASSES = ["[a-z]", "[A-Z]", "[0-9]", "[^a-zA-Z0-9]"]
_FEATURE_INPUT_COLUMNS = ["value", "path", "before", "after"]


def scan_secrets(
    docs: DataFrame,
    findings: DataFrame,
    path: str = "source",
    *,
    threshold: float = 0.5,
    max_findings: int = 50_000,
    trees: int = 40,
    depth: int = 9,
    seed: int = 0,
) -> DataFrame:
    """The ``candidates`` of ``docs``, each with the forest's ``score`` and the verdict ``is_secret``.

    ``findings`` are reviewed candidates: ``value``, ``path``, ``before``, ``after`` and ``is_secret``. At most
    ``max_findings`` are used, chosen by hash. Those without a verdict are ignored, and other nulls are empty. Without
    any, nothing can be ruled out and every candidate scores 1.
    """
    evidence = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in _FEATURE_INPUT_COLUMNS
    ]
    reviewed = findings.select(
        *evidence, F.col("is_secret").cast("boolean").alias("label")
    ).dropna()
    reviewed = reviewed.orderBy(F.xxhash64(*reviewed.columns)).limit(max_findings)
    found = extract_candidates(docs, path)
    both = materialize(found.unionByName(reviewed, allowMissingColumns=True))
    described = materialize(_with_features(both, build_corpus_dictionary(docs)))

    # One sorted partition of at most max_findings rows, so that every run grows the same forest.
    examples = (
        described.select("features", "label")
        .dropna()
        .orderBy("features", "label")
        .limit(max_findings)
    )
    score = (
        F.lit(1.0)
        if examples.isEmpty()
        else fit_forest_scorer(examples, trees, depth, seed)
    )
    scored = described.filter(F.col("label").isNull()).select(
        *found.columns, score.alias("score")
    )
    return scored.withColumn("is_secret", F.col("score") >= threshold)


def extract_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``doc_id``, ``path``, ``start`` (code points before it), ``value``, ``before`` and ``after`` of each candidate.

    ``before`` and ``after`` are the ``CONTEXT_CHARS`` on each side, other candidates included. The value of a name like
    that of a secret is proposed whole, and a code inside it also on its own, so candidates can overlap.

    A null or empty text has none, a null path is empty, and a repeated row is reported each time.
    """
    place = F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path")
    rows = docs.select(documents.doc_id(), place, documents.text())
    placed = (
        _matches(rows, _CANDIDATE_PATTERN, _ASSIGNMENT_PREFIX_PATTERN)
        .unionByName(_matches(rows, _NAMED_SECRET_PATTERN, _NAMED_PREFIX_PATTERN))
        .distinct()
    )
    unfolded = placed.withColumn(
        "count", F.explode(F.sequence(F.lit(1), F.col("count")))
    )
    return unfolded.select("doc_id", "path", "start", "value", "before", "after")


def _matches(rows: DataFrame, pattern: str, lead: str) -> DataFrame:
    """Each match without its ``lead``, with its place, its surroundings and the ``count`` of equal rows."""
    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    gaps = F.split("text", pattern)
    rows = rows.filter(F.col("text").rlike(pattern))
    rows = rows.select(
        "doc_id",
        documents.text_hash(),
        "path",
        matches.alias("match"),
        gaps.alias("gap"),
    )
    rows = rows.withColumn("next_gap", F.slice("gap", 2, F.size("match")))

    reach = F.lit(CONTEXT_CHARS)
    cut = rows.select(
        "doc_id",
        "text_hash",
        "path",
        F.posexplode(F.arrays_zip("gap", "match", "next_gap")),
    )
    cut = cut.select("doc_id", "text_hash", "path", "pos", "col.*").filter(
        F.col("match").isNotNull()
    )
    cut = cut.withColumns(
        {
            "advance": F.length("gap") + F.length("match"),
            "value": F.regexp_replace("match", f"^{lead}", ""),
            "before": F.right(
                F.concat("gap", F.regexp_extract("match", f"^{lead}", 0)), reach
            ),
            "after": F.left("next_gap", reach),
            "tail": F.right(F.concat("gap", "match"), reach),
            "head": F.left(F.concat("match", "next_gap"), reach),
        }
    ).drop("gap", "match", "next_gap")

    # Repeated rows are folded first, so that each window holds the candidates of one text.
    folded = cut.groupBy(*cut.columns).count()
    in_text = Window.partitionBy("doc_id", "text_hash", "path").orderBy("pos")
    # No match is empty, so as many matches as characters always span the context.
    earlier = F.array_join(
        F.collect_list("tail").over(in_text.rowsBetween(-CONTEXT_CHARS, -1)), ""
    )
    later = F.array_join(
        F.collect_list("head").over(in_text.rowsBetween(1, CONTEXT_CHARS)), ""
    )
    placed = {
        "start": F.sum("advance").over(in_text) - F.length("value"),
        "before": F.right(F.concat(earlier, "before"), reach),
        "after": F.left(F.concat("after", later), reach),
    }
    return folded.withColumns(placed).drop("pos", "advance", "tail", "head")


def build_corpus_dictionary(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Each lower-case ``word`` of four or more letters that stands between spaces in at least ``min_docs`` rows."""
    words = F.array_distinct(
        F.regexp_extract_all(documents.text(), F.lit(" ([a-z]{4,24})(?= )"), 1)
    )
    counted = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return counted.filter(F.col("count") >= min_docs).select("word")


def _with_features(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    parts = F.regexp_extract_all(
        "value", F.lit("[A-Z]?[a-z]{3,}|[A-Z]{4,}(?![a-z])"), 0
    )
    words = (
        rows.select("value")
        .distinct()
        .select("value", F.explode(F.transform(parts, F.lower)).alias("word"))
    )
    known = words.join(
        allow_skew_join_split(dictionary.withColumn("in_corpus", F.lit(True))),
        "word",
        "left",
    )
    known = known.filter(F.col("in_corpus") | F.col("word").isin(COMMON_WORDS))
    covered = known.groupBy("value").agg(F.sum(F.length("word")).alias("covered"))

    def per_char(count: Column) -> Column:
        return F.coalesce(F.try_divide(count, F.length("value")), F.lit(0.0))

    features = [
        F.length("value"),
        per_char(F.col("covered")),
        F.size(F.array_distinct(F.split("value", ""))),
        *[
            per_char(F.regexp_count("value", F.lit(f"{one}(?={another})")))
            for one in _CHAR_CLASSES
            for another in _CHAR_CLASSES
        ],
        per_char(F.regexp_count("value", F.lit(r"(.)(?=\1)"))),
        F.col("value").rlike(ISSUER_PREFIX_PATTERN),
        *[
            F.lower(column).rlike(cue)
            for column, cues in FEATURE_PATTERNS.items()
            for cue in cues
        ],
    ]
    described = rows.join(allow_skew_join_split(covered), "value", "left")
    return described.select(
        *rows.columns,
        F.array(*[value.cast("double") for value in features]).alias("features"),
    )
