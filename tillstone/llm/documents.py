"""Shared document helpers: text expressions, document keys, and filters that apply an operator's results.

Documents are keyed by both ``doc_id`` and ``text_hash``, so a null or reused id never causes the result for one
text to be applied to another.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return ``text`` as a string, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish documents that share an id."""
    return F.xxhash64(text()).alias("text_hash")


def count_matches(pattern: str) -> Column:
    """Count the matches of a regular expression in the text."""
    return F.regexp_count(text(), F.lit(pattern)).cast("long")


def uniform(purpose: str, seed: int) -> Column:
    """Hash ``doc_id`` and ``text_hash`` to a uniform value in (0, 1) that is stable across retries and reruns."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{purpose} {seed}"), "doc_id", "text_hash"), 12
    )
    return (bits + 0.5) / float(1 << 52)


def keep_rows(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked ``kept`` in ``verdicts``, preserving all columns."""
    key_col = _temp_column_name()
    kept_keys = verdicts.filter("kept").select(
        _build_join_key("doc_id", "text_hash").alias(key_col)
    )
    return (
        _with_join_key(docs, key_col)
        .join(kept_keys, key_col, "left_semi")
        .drop(key_col)
    )


def keep_rows_once(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter like ``keep_rows``, and also deduplicate rows with the same id and text."""
    kept_keys = verdicts.filter("kept").select("doc_id", "text_hash").distinct()
    return repeat_rows(docs, kept_keys.withColumn("copies", F.lit(1)))


def repeat_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each distinct document in ``docs`` by the sum of its ``copies`` in ``plan``, preserving all columns."""
    key_col = _temp_column_name()
    copies_col = _temp_column_name()
    plan_by_key = plan.filter(F.col("copies") > 0).groupBy(
        _build_join_key("doc_id", "text_hash").alias(key_col)
    )
    joined = (
        _with_join_key(docs, key_col)
        .dropDuplicates([key_col])
        .join(plan_by_key.agg(F.sum("copies").alias(copies_col)), key_col)
    )
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), F.col(copies_col)))
    ).drop(key_col, copies_col)


def _with_join_key(docs: DataFrame, key_col: str) -> DataFrame:
    return docs.withColumn(key_col, _build_join_key(doc_id(), text_hash()))


def _build_join_key(*cols: Column | str) -> Column:
    """Build a string join key. Spark would cast a struct key for the join, causing a second shuffle."""
    return F.concat_ws(" ", *cols)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
