"""Run the corpus operators with production settings on a folder of ``<table>.parquet`` tables.

Each query returns a report with digests instead of full text, so it is small enough to store and compare across runs.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import (
    chat,
    exact_dedup,
    importance,
    mixing,
    packing,
    quality_rules,
    simhash,
    suffix_dedup,
    warc,
)
from tillstone.llm.secret_scan import scan_secrets
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize, new_scratch_location

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer() -> Path:
    """Return the tokenizer path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def default_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix the same size as ``docs``, using ``SOURCE_WEIGHTS`` and at most three epochs per source."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        quality=mixing.plain_text_quality(),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, then report each page's payload and revisit target using only the archives."""
    location = new_scratch_location(spark, "archives")
    warc.write_warc(table(spark, folder, "pages"), location)
    payload_cols = F.octet_length("payload").cast("long").alias("size"), F.sha1(
        "payload"
    ).alias("sha1")
    records = warc.read_warc(spark, location).select(
        "page_id", "record_type", "record_id", "refers_to", *payload_cols
    )
    records = materialize(records)

    responses = records.filter(F.col("record_type") == "response")
    payloads = responses.select(
        "record_id", F.col("page_id").alias("holder"), "size", "sha1"
    ).distinct()
    pages = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("record_id"),
    )
    return pages.join(allow_skew_join_split(payloads), "record_id", "left").select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        warc.hex_to_base32(F.col("sha1")).alias("payload_digest"),
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder")).alias("refers_to"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the canonical document retained from its group of exact duplicates."""
    results = exact_dedup.find_exact_duplicates(table(spark, folder, "documents"))
    return results.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes and spans removed per document by deduplicating 50-byte substrings against earlier documents."""
    return suffix_dedup.remove_duplicate_substrings(
        table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's importance weight and toxicity log-odds (fit on the labels) and whether it is sampled."""
    results = importance.importance_resample(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )
    max_toxicity = F.greatest("toxic_log_odds", "passage_log_odds").alias(
        "toxic_log_odds"
    )
    return results.select("doc_id", "log_weight", max_toxicity, "sample_key", "kept")


def secret_report(spark: SparkSession, folder: str, findings: DataFrame) -> DataFrame:
    """Report the locations of secrets detected by a random forest trained on ``findings``, omitting their values."""
    secrets = scan_secrets(table(spark, folder, "documents"), findings).filter(
        "is_secret"
    )
    length = F.length("value").cast("long").alias("length")
    digest = F.sha2("value", 256).alias("value_sha256")
    return secrets.select("doc_id", "start", length, digest, "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words each document contributes to the data mix."""
    plan = default_mix(table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its connected component (edges: Hamming distance <= 2)."""
    results = simhash.find_near_duplicates(table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return results.select("doc_id", fingerprint, "component_id", "kept")


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that are a prefix of another conversation."""
    return chat.format_chats(table(spark, folder, "conversations"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's metrics and whether it passes the base rules and its language and source thresholds."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_rules(table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        *metrics,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("reasons"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_path: str | Path | None = None
) -> DataFrame:
    """Report the position of each document piece in the packed 2048-token sequences."""
    sequences = packing.pack(
        table(spark, folder, "documents"), tokenizer_path or default_tokenizer()
    )
    return packing.piece_report(sequences).drop("row_id")
