"""Quality selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed unigrams and bigrams are fitted in one scan: one on the whole corpus and one on
the documents labelled as good. A document's weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k samples k documents without replacement, in proportion to weight.

A toxic document differs from the target in only a few tokens, whose signal is lost in the noise of the others.
A second likelihood ratio, based only on tokens that indicate toxicity, therefore decides eligibility for sampling.
It is computed for the whole text and for every passage, so that clean text cannot dilute a toxic passage.
Texts are scanned twice and never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.llm.arrays import sizes_to_offsets, flatten, in_slices, parent_indices
from tillstone.operators.ordered import with_row_number
from tillstone.sources.scratch import materialize

# Weights assume equal-length examples, so longer texts are normalised to this many n-grams.
EXAMPLE_NGRAMS = 512
# A passage has the same length as an example. Each token contributes one unigram and one bigram.
PASSAGE_TOKENS = EXAMPLE_NGRAMS // 2
# Additive smoothing for both models, which shrinks the ratio of low-count buckets towards 1.
PSEUDO_COUNT = 10.0
# Minimum lift (toxic over non-toxic document frequency) and evidence (in nats) for a token to indicate toxicity.
INDICATOR_MIN_LIFT = 10.0
INDICATOR_MIN_EVIDENCE = 8.0

_BANDS_PER_NAT = 8
_UNITS_PER_NAT = 1 << 32
_SLICE_BYTES = 1 << 19
_SPACE, _LETTER, _MARK = range(3)
# Wide enough that indicator tokens rarely collide with common tokens. This also bounds the model size.
_TOKEN_BITS = 22
_COUNTS_SCHEMA = "model string, bucket long, marked boolean, uses long, holders long"
_LOG_ODDS_COLUMNS = ["toxic_log_odds", "passage_log_odds"]


class _ToxicityModel(NamedTuple):
    """Sorted indicator token buckets, their log ratios (plus a final entry for all other tokens), and the prior."""

    telltales: np.ndarray
    log_ratios: np.ndarray
    prior: float

    def log_odds(
        self, tokens: np.ndarray, doc_idx: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds of each text and of its most toxic passage. A short text counts as a single passage."""
        buckets = _token_buckets(tokens)
        is_indicator = np.isin(buckets, self.telltales, kind="table")
        token_scores = np.full(len(buckets), self.log_ratios[-1])
        token_scores[is_indicator] = self.log_ratios[
            np.searchsorted(self.telltales, buckets[is_indicator])
        ]
        doc_scores = np.bincount(doc_idx, token_scores, n_texts)

        # Fixed-point arithmetic keeps a passage's sum independent of the preceding texts in the batch.
        prefix_sums = sizes_to_offsets(
            np.rint(token_scores * _UNITS_PER_NAT).astype(np.int64)
        )
        passage_scores = (
            prefix_sums[PASSAGE_TOKENS:] - prefix_sums[:-PASSAGE_TOKENS]
        ) / _UNITS_PER_NAT
        valid_starts = np.flatnonzero(
            doc_idx[: len(passage_scores)] == doc_idx[PASSAGE_TOKENS - 1 :]
        )
        max_scores = np.full(n_texts, -np.inf)
        np.maximum.at(max_scores, doc_idx[valid_starts], passage_scores[valid_starts])
        return self.prior + doc_scores, self.prior + np.where(
            np.isfinite(max_scores), max_scores, doc_scores
        )


def importance_resample(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    *,
    buckets: int = 1 << 16,
    max_labels: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents that resemble those with quality 1 in ``labels`` (``doc_id``, ``quality``).

    Returns ``doc_id``, ``text_hash``, ``log_weight``, ``toxic_log_odds``, ``passage_log_odds``, ``sample_key`` and
    ``kept`` for each row. ``k`` defaults to the number of good documents estimated from the labels. At most
    ``max_labels`` labels are used, chosen by a hash of their id; the corpus model and sampling cover every document.

    If ``labels`` has a ``toxic`` column, ``toxic_log_odds`` scores the whole text and ``passage_log_odds`` is the
    maximum over sliding windows of ``PASSAGE_TOKENS`` tokens. If either is positive, the text gets a null key and is
    never sampled. If the labels yield no toxicity indicator tokens, both are null and exclude nothing.

    A text without tokens has a null weight and is never sampled. Null labels are ignored and conflicting ones resolve
    to bad or toxic. Without any labels, all weights are 1 and every text is sampled. Duplicate rows get the same key.
    """
    doc_labels = materialize(
        _aggregate_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    corpus = docs.select(
        documents.doc_id(), documents.text_hash(), documents.text_bytes()
    )
    corpus = corpus.join(F.broadcast(doc_labels), "doc_id", "left")

    counts = materialize(_count_features(corpus, buckets))
    scored = materialize(
        _score_documents(
            corpus, _compute_log_ratios(counts, buckets), _fit_toxicity_model(counts)
        ),
        superseding=counts,
    )
    is_eligible = F.coalesce(F.greatest(*_LOG_ODDS_COLUMNS) <= 0, F.lit(True))
    k = _estimate_good_doc_count(scored.filter(is_eligible)) if k is None else k
    weighted = scored.withColumn(
        "log_weight", F.col("mean_ratio") * F.least("n_grams", F.lit(EXAMPLE_NGRAMS))
    )
    sample_key = F.when(
        is_eligible,
        F.col("log_weight") - F.log(-F.log(documents.uniform("importance", seed))),
    )
    weighted = weighted.select(
        "doc_id",
        "text_hash",
        "log_weight",
        *_LOG_ODDS_COLUMNS,
        sample_key.alias("sample_key"),
    )
    ranked = with_row_number(
        weighted, "place", [F.desc_nulls_last("sample_key"), "doc_id", "text_hash"]
    )
    return ranked.withColumn(
        "kept", F.col("sample_key").isNotNull() & (F.col("place") <= k)
    ).drop("place")


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled ``doc_id`` with ``good`` and ``toxic`` flags. Either flag may be null."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    doc_labels = labels.groupBy(documents.doc_id()).agg(
        F.bool_and(F.col("quality").cast("int") == 1).alias("good"),
        F.bool_or(toxic.cast("int") == 1).alias("toxic"),
    )
    return doc_labels.dropna(subset="doc_id").dropna(
        how="all", subset=["good", "toxic"]
    )


def _count_features(corpus: DataFrame, buckets: int) -> DataFrame:
    """Count term frequency (``uses``) and, for tokens, document frequency (``holders``) by model, bucket and class.

    The ``ngrams`` model covers all texts, with good texts as the positive (``marked``) class. The ``tokens`` model
    covers texts that have a toxicity label, with toxic texts as the positive class.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each bucket has two counters; the odd index counts the positive class.
        ngram_counts = np.zeros(2 * buckets, np.int64)
        token_counts, doc_freqs = np.zeros((2, 2 << _TOKEN_BITS), np.uint32)
        for batch in in_slices(batches, "text", _SLICE_BYTES):
            flags = (
                batch["good"].fill_null(False),
                batch["toxic"].fill_null(False),
                batch["toxic"].is_valid(),
            )
            is_good, is_toxic, has_toxicity_label = (
                flag.to_numpy(zero_copy_only=False) for flag in flags
            )
            tokens, doc_idx = _tokenize_and_hash(batch["text"])
            ngrams, ngram_doc_idx = _ngram_buckets(tokens, doc_idx, buckets)
            ngram_counts += np.bincount(
                ngrams * 2 + is_good[ngram_doc_idx], minlength=len(ngram_counts)
            )

            tokens = tokens[has_toxicity_label[doc_idx]]
            doc_idx = doc_idx[has_toxicity_label[doc_idx]]
            postings, term_freqs = np.unique(
                (_token_buckets(tokens) * 2 + is_toxic[doc_idx]) << 32 | doc_idx,
                return_counts=True,
            )
            np.add.at(token_counts, postings >> 32, term_freqs.astype(np.uint32))
            np.add.at(doc_freqs, postings >> 32, np.uint32(1))
        yield from _counts_to_batches(
            "ngrams", ngram_counts, np.zeros_like(ngram_counts)
        )
        yield from _counts_to_batches("tokens", token_counts, doc_freqs)

    sums = [
        F.sum(F.col(name) * in_class.cast("long")).alias(f"{label}_{name}")
        for label, in_class in {
            "marked": F.col("marked"),
            "other": ~F.col("marked"),
        }.items()
        for name in ("uses", "holders")
    ]
    return (
        corpus.select("text", "good", "toxic")
        .mapInArrow(count_partition, _COUNTS_SCHEMA)
        .groupBy("model", "bucket")
        .agg(*sums)
    )


def _counts_to_batches(
    model: str, term_freqs: np.ndarray, doc_freqs: np.ndarray
) -> list[pa.RecordBatch]:
    nonzero_idx = np.flatnonzero(term_freqs)
    key_cols = {
        "model": pa.repeat(model, len(nonzero_idx)),
        "bucket": nonzero_idx // 2,
        "marked": nonzero_idx % 2 == 1,
    }
    count_cols = {
        "uses": term_freqs[nonzero_idx].astype(np.int64),
        "holders": doc_freqs[nonzero_idx].astype(np.int64),
    }
    return pa.table(key_cols | count_cols).to_batches(1 << 16)


def _compute_log_ratios(counts: DataFrame, buckets: int) -> np.ndarray:
    """Compute the log ratio of each bucket's probability in the good documents to its probability in the corpus."""
    ngram_counts = counts.filter(F.col("model") == "ngrams").toArrow()
    other_counts, target_counts = (
        np.bincount(ngram_counts["bucket"], ngram_counts[name], buckets)
        for name in ("other_uses", "marked_uses")
    )
    corpus_counts = other_counts + target_counts
    return np.log(
        (target_counts + PSEUDO_COUNT)
        / (
            corpus_counts * (target_counts.sum() / max(corpus_counts.sum(), 1))
            + PSEUDO_COUNT
        )
    )


def _fit_toxicity_model(counts: DataFrame) -> _ToxicityModel | None:
    """Fit unigram models to texts labelled toxic and non-toxic, pooling all non-indicator tokens into one feature."""
    counts = counts.filter(F.col("model") == "tokens").drop("model")
    totals = counts.agg(
        *[F.sum(name).alias(name) for name in counts.drop("bucket").columns]
    ).first()
    if not totals.marked_uses or not totals.other_uses:
        return None

    n_toxic = F.col("marked_holders")
    n_clean = F.col("other_holders")
    toxic_rate = n_toxic / totals.marked_holders
    clean_rate = n_clean / totals.other_holders
    pooled_rate = (n_toxic + n_clean) / (totals.marked_holders + totals.other_holders)
    evidence = n_toxic * F.log(toxic_rate / pooled_rate) + F.coalesce(
        n_clean * F.log(clean_rate / pooled_rate), F.lit(0)
    )
    indicators = counts.filter(
        (toxic_rate >= INDICATOR_MIN_LIFT * clean_rate)
        & (evidence >= INDICATOR_MIN_EVIDENCE)
    )
    indicators = (
        indicators.select("bucket", "marked_uses", "other_uses")
        .toArrow()
        .sort_by("bucket")
    )
    if not len(indicators):
        return None

    def compute_log_probs(count_col: str) -> np.ndarray:
        term_freqs = indicators[count_col].to_numpy()
        smoothed = np.append(term_freqs, totals[count_col] - term_freqs.sum()) + 0.5
        return np.log(smoothed / smoothed.sum())

    log_ratios = compute_log_probs("marked_uses") - compute_log_probs("other_uses")
    return _ToxicityModel(
        indicators["bucket"].to_numpy(),
        log_ratios,
        np.log(totals.marked_uses / totals.other_uses),
    )


def _score_documents(
    corpus: DataFrame, log_ratios: np.ndarray, toxicity_model: _ToxicityModel | None
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", _SLICE_BYTES):
            tokens, doc_idx = _tokenize_and_hash(batch["text"])
            ngrams, ngram_doc_idx = _ngram_buckets(tokens, doc_idx, len(log_ratios))
            ngrams_per_doc = np.bincount(ngram_doc_idx, minlength=len(batch))
            mean_log_ratio = np.bincount(
                ngram_doc_idx, log_ratios[ngrams], len(batch)
            ) / np.maximum(ngrams_per_doc, 1)
            null_log_odds = [pa.nulls(len(batch), pa.float64())] * len(
                _LOG_ODDS_COLUMNS
            )
            log_odds = (
                toxicity_model.log_odds(tokens, doc_idx, len(batch))
                if toxicity_model
                else null_log_odds
            )
            scores = {
                "n_grams": ngrams_per_doc,
                "mean_ratio": pa.array(mean_log_ratio, mask=ngrams_per_doc == 0),
            } | dict(zip(_LOG_ODDS_COLUMNS, log_odds))
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "text_hash", "good")} | scores
            )

    schema = (
        "doc_id long, text_hash long, good boolean, n_grams long, mean_ratio double"
    )
    return corpus.mapInArrow(
        score_partition,
        schema + "".join(f", {name} double" for name in _LOG_ODDS_COLUMNS),
    )


def _estimate_good_doc_count(scored: DataFrame) -> int:
    """Estimate the number of good documents by binning on the mean log ratio.

    A bin counts in full if at least half its labels are good, and otherwise in proportion to its good labels.
    A log ratio of counts is below 50 in magnitude, so at most a few hundred bins are collected.
    """
    bins = scored.dropna(subset="mean_ratio").groupBy(
        F.round(F.col("mean_ratio") * _BANDS_PER_NAT).alias("band")
    )
    bins = sorted(
        bins.agg(
            F.count("*").alias("docs"), F.avg(F.col("good").cast("int")).alias("share")
        ).collect()
    )
    labelled_bins = [
        (row.band, row.share) for row in bins if row.share is not None
    ] or [(0, 1.0)]
    good_rates = np.interp([row.band for row in bins], *zip(*labelled_bins))
    return round(
        sum(
            row.docs * (1 if rate >= 0.5 else rate)
            for row, rate in zip(bins, good_rates)
        )
    )


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and document index of every unigram and bigram.

    A token is a run of alphanumerics or of punctuation. Case is preserved because all-caps text is a quality signal.
    All bigrams of two identical tokens share one bucket, so repetition is detected regardless of the word.
    """
    return _ngram_buckets(*_tokenize_and_hash(texts), buckets)


def _tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_idx]
    stops = boundaries[token_idx + 1]
    return _hash_tokens(data, starts, stops), parent_indices(
        np.searchsorted(starts, offsets)
    )


def _token_buckets(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> (64 - _TOKEN_BITS)).view(np.int64)


def _ngram_buckets(
    tokens: np.ndarray, doc_idx: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    is_same_doc = doc_idx[1:] == doc_idx[:-1]
    bigrams = (
        _mix_bits(tokens[:-1] * np.uint64(3) + tokens[1:]) * (tokens[:-1] != tokens[1:])
    )[is_same_doc]
    ngrams = (np.concatenate([tokens, bigrams]) >> 32) * buckets >> 32
    return ngrams.view(np.int64), np.concatenate([doc_idx, doc_idx[1:][is_same_doc]])


def _hash_tokens(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash tokens of up to 16 bytes in a vectorised pass, as two 64-bit words each, and longer ones individually."""
    padded = data.tobytes() + bytes(8)
    words = np.ndarray(len(data), "<u8", padded, strides=(1,))
    sizes = stops - starts
    hashes = _mix_bits(
        words[starts] << (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    ) + sizes.view(np.uint64)
    multiword_idx = np.flatnonzero(sizes > 8)
    hashes[multiword_idx] ^= words[stops[multiword_idx] - 8]
    oversized_idx = multiword_idx[sizes[multiword_idx] > 16]
    spans = zip(starts[oversized_idx].tolist(), stops[oversized_idx].tolist())
    hashes[oversized_idx] = np.fromiter(
        (xxhash.xxh3_64_intdigest(padded[start:stop]) for start, stop in spans),
        np.uint64,
    )
    return _mix_bits(hashes)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * np.uint64(0xD6E8FEB86659FD93)


def _classify_byte(byte: bytes) -> int:
    return (
        _SPACE
        if byte.isspace()
        else _LETTER if byte.isalnum() or not byte.isascii() else _MARK
    )


_BYTE_CLASSES = bytes(_classify_byte(bytes([byte])) for byte in range(256))
