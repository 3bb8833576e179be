"""BM25 inverted index for one shard of tokenised documents, scored with corpus-wide statistics."""

import io
import zlib
from collections.abc import Iterable, Iterator
from functools import cached_property, partial
from itertools import chain, pairwise, starmap
from typing import NamedTuple

import numpy as np

from tillstone.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    find_run_offsets,
    expand_ranges,
)

K1 = 1.2
B = 0.75
# Document frequencies are counted per term hash bucket, which bounds memory use regardless of corpus size.
TERM_BUCKETS = 1 << 20

# Terms in more than this fraction of queries are faster to score by matrix multiplication than via posting lists.
_COMMON_TERM_FRACTION = 0.08
_MATRIX_TERMS = 1024
# Query posting lists are stored in chunks of this length, so each chunk can be copied in one operation.
_LINE = 8
_SCORES_PER_PRODUCT = 1 << 22
# Above this fraction of candidates, merging all scores is faster than filtering them first.
_MAX_CANDIDATE_FRACTION = 0.15
_MAX_CANDIDATE_BATCHES = 64
# Small enough for each step to fit in the CPU cache.
_SUMS_PER_STEP = 1 << 16


class Analyzer:
    """Reassembles token IDs into terms (32-bit word hashes), which avoids shuffling the raw text."""

    def __init__(self, vocabulary: list[bytes]):
        normalized = [token.strip().lower() for token in vocabulary]
        is_word_piece = np.array(
            [piece.isalnum() or not piece.isascii() for piece in normalized]
        )
        self._values = (
            np.array([zlib.crc32(piece) for piece in normalized], np.uint32)
            * is_word_piece
        )
        self._continues = is_word_piece & np.array(
            [not token[:1].isspace() for token in vocabulary]
        )

    def terms(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and their document offsets. Each document must have at least one token ID."""
        hashes = self._values.take(ids)
        is_continuation = self._continues.take(ids)
        is_continuation[offsets[:-1]] = False
        hashes[1:] += (hashes[1:] >> 7) * hashes[:-1] * is_continuation[1:]
        starts = np.flatnonzero(~is_continuation)
        prefix_sums = np.cumsum(hashes, dtype=np.uint32)[
            np.append(starts[1:], len(ids)) - 1
        ]
        terms = np.diff(prefix_sums, prepend=np.uint32(0))
        word_idx = np.flatnonzero(terms)
        return terms[word_idx] * np.uint32(0x9E3779B1), np.searchsorted(
            word_idx, np.searchsorted(starts, offsets)
        )


class Statistics(NamedTuple):
    """Corpus statistics: inverse document frequency per term bucket and mean document length in terms."""

    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(cls, holders: np.ndarray, n_docs: int, n_terms: int) -> "Statistics":
        """Compute statistics from ``holders``, the document frequency of each term bucket."""
        holders = np.minimum(holders, n_docs)
        idf = np.log1p((n_docs - holders + 0.5) / (holders + 0.5))
        return cls(idf.astype(np.float32), (n_terms or 1) / (n_docs or 1))


def build_postings(
    terms: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term, document index and term frequency of each distinct term-document pair, sorted by term."""
    pairs = np.sort(terms.astype(np.int64) << 31 | parent_indices(offsets))
    run_offsets = find_run_offsets(pairs)
    pairs = pairs[run_offsets[:-1]]
    return pairs >> 31, pairs & (2**31 - 1), np.diff(run_offsets)


def get_term_buckets(terms: np.ndarray) -> np.ndarray:
    """Return the hash bucket of each term produced by ``build_postings``."""
    return terms * TERM_BUCKETS >> 32


class QueryBlock:
    """A batch of queries (term sets), stored as a dense matrix for common terms and posting lists for the rest."""

    def __init__(self, queries: list[np.ndarray]):
        query_ids = parent_indices(sizes_to_offsets(list(map(len, queries))))
        self.terms, slots, query_counts = np.unique(
            np.concatenate(queries), return_inverse=True, return_counts=True
        )
        top_slots = np.argsort(-query_counts, kind="stable")[:_MATRIX_TERMS]
        self.common = top_slots[
            query_counts[top_slots] > max(_COMMON_TERM_FRACTION * len(queries), 1)
        ]
        self._columns = np.full(len(self.terms), -1, np.int32)
        self._columns[self.common] = np.arange(len(self.common))
        is_rare = self._columns[slots] < 0
        self.matrix = np.zeros((len(queries), len(self.common)), bool)
        self.matrix[query_ids[~is_rare], self._columns[slots[~is_rare]]] = True
        self._askers = _downcast(
            np.sort(slots[is_rare] << 31 | query_ids[is_rare]) & (2**31 - 1)
        )
        self._n_askers = np.where(self._columns < 0, query_counts, 0).astype(np.int32)

    def __len__(self) -> int:
        return len(self.matrix)

    def scores(
        self, offsets: np.ndarray, slots: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Sum the weights of shared terms for each document-query pair. ``slots`` are indices into ``terms``."""
        (matrix, chunks, list_offsets), docs, cols = (
            self._unpacked,
            parent_indices(offsets),
            self._columns.take(slots),
        )
        dense_weights = np.zeros((len(offsets) - 1, len(self.common)), np.float32)
        idx = np.flatnonzero(cols >= 0)
        dense_weights[docs.take(idx), cols.take(idx)] = weights.take(idx)
        scores = dense_weights @ matrix.T

        idx = np.flatnonzero(cols < 0)
        offsets = np.searchsorted(idx, offsets)
        slots = slots.take(idx)
        weights = weights.take(idx)
        starts = list_offsets.take(slots)
        sizes = list_offsets[1:].take(slots) - starts
        update_offsets = sizes_to_offsets(sizes)[offsets] * _LINE
        for lo, hi in _batch_ranges(np.diff(update_offsets), _SUMS_PER_STEP):
            batch = slice(offsets[lo], offsets[hi])
            batch_offsets = update_offsets[lo : hi + 1] - update_offsets[lo]
            query_ids = (
                chunks.take(expand_ranges(starts[batch], sizes[batch]), axis=0)
                .ravel()
                .astype(np.intp)
            )
            increments = np.repeat(weights[batch], sizes[batch] * _LINE)
            for row, (start, stop) in zip(
                scores[lo:hi], pairwise(batch_offsets.tolist())
            ):
                np.add.at(row, query_ids[start:stop], increments[start:stop])
        return scores[:, : len(self)]

    @cached_property
    def _unpacked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The float matrix, posting list chunks and list offsets. Dummy queries pad each list's last chunk."""
        matrix = np.pad(self.matrix, [(0, _LINE), (0, 0)])
        offsets = sizes_to_offsets(-(-self._n_askers // _LINE))
        chunks = np.tile(_downcast(len(self) + np.arange(_LINE)), offsets[-1])
        chunks[expand_ranges(offsets[:-1] * _LINE, self._n_askers)] = self._askers
        return matrix.astype(np.float32), chunks.reshape(-1, _LINE), offsets


class InvertedIndex:
    """Maps each term to its documents and term frequencies. ``numbers`` are the corpus-wide document IDs."""

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        statistics: Statistics,
        numbers: np.ndarray | None = None,
    ):
        self._numbers = (
            np.arange(len(offsets) - 1) if numbers is None else numbers
        ).astype(np.uint32)
        terms, docs, tf = build_postings(terms, offsets)
        list_offsets = find_run_offsets(terms)
        self._terms = terms[list_offsets[:-1]].astype(np.uint32)
        self._idf = statistics.idf[get_term_buckets(terms[list_offsets[:-1]])]
        self._sizes, self._docs, self._frequency = map(
            _downcast, (np.diff(list_offsets), docs, tf)
        )
        self._damping = (
            K1 * (1 - B + B * np.diff(offsets) / statistics.mean_length)
        ).astype(np.float32)

    def to_bytes(self) -> bytes:
        """Serialise the index for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "InvertedIndex":
        """Deserialise an index written by ``to_bytes``."""
        index = cls.__new__(cls)
        vars(index).update(np.load(io.BytesIO(data)))
        return index

    def terms_of(self, numbers: np.ndarray) -> dict[int, np.ndarray]:
        """Map each requested document ID to its distinct terms, skipping documents not in this index."""
        is_requested = np.isin(self._numbers, numbers)
        idx = np.flatnonzero(is_requested.take(self._docs))
        idx = idx[np.argsort(self._docs[idx], kind="stable")]
        terms = np.repeat(self._terms, self._sizes)[idx]
        doc_starts = np.searchsorted(self._docs[idx], np.flatnonzero(is_requested))
        return dict(
            zip(self._numbers[is_requested].tolist(), np.split(terms, doc_starts[1:]))
        )

    def neighbours(
        self, seeds: np.ndarray, doc_mask: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the top ``depth`` documents in ``doc_mask`` for each seed, using all its terms as the query."""
        terms = self.terms_of(seeds)
        hits = init_hits(len(seeds), doc_mask, depth)
        self.search(QueryBlock([terms[seed] for seed in seeds]), doc_mask, hits)
        return rank_hits(hits)

    def search(
        self, queries: QueryBlock, doc_mask: np.ndarray, hits: np.ndarray
    ) -> None:
        """Run the module-level ``search`` on this index only."""
        search([self], queries, doc_mask, hits)

    def scores(
        self, queries: QueryBlock, doc_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of document IDs and their ``QueryBlock.scores`` for the documents in ``doc_mask``."""
        local_mask = doc_mask[self._numbers]
        if not len(doc_ids := self._numbers[local_mask]):
            return
        offsets, slots, weights = self._matches(queries.terms, local_mask)
        for lo, hi in _batch_ranges(
            np.full(len(doc_ids), max(queries.matrix.shape)), _SCORES_PER_PRODUCT
        ):
            batch = slice(offsets[lo], offsets[hi])
            batch_offsets = offsets[lo : hi + 1] - offsets[lo]
            yield doc_ids[lo:hi], queries.scores(
                batch_offsets, slots[batch], weights[batch]
            )

    def keep(self, doc_mask: np.ndarray) -> None:
        """Prune the index to the documents in ``doc_mask``, leaving their scores unchanged."""
        local_mask = doc_mask[self._numbers]
        idx = np.flatnonzero(local_mask.take(self._docs))
        sizes = np.diff(np.searchsorted(idx, sizes_to_offsets(self._sizes)))
        self._terms, self._idf, self._sizes = (
            self._terms[sizes > 0],
            self._idf[sizes > 0],
            _downcast(sizes[sizes > 0]),
        )
        self._docs, self._frequency = _downcast(
            sizes_to_offsets(local_mask).take(self._docs[idx])
        ), _downcast(self._frequency[idx])
        self._numbers, self._damping = (
            self._numbers[local_mask],
            self._damping[local_mask],
        )

    def _matches(
        self, terms: np.ndarray, local_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Match sorted ``terms`` to the selected documents. Return offsets, indices into ``terms`` and weights."""
        slots = np.searchsorted(terms, self._terms)
        list_ids = parent_indices(sizes_to_offsets(self._sizes))
        is_query_term = np.append(terms, -1)[slots] == self._terms
        idx = np.flatnonzero(local_mask.take(self._docs) & is_query_term.take(list_ids))
        idx = idx.take(np.argsort(self._docs.take(idx), kind="stable"))
        docs = self._docs.take(idx)
        list_ids = list_ids.take(idx)
        tf = self._frequency.take(idx).astype(np.float32)
        weights = (
            self._idf.take(list_ids) * tf * (K1 + 1) / (tf + self._damping.take(docs))
        )
        return (
            sizes_to_offsets(np.bincount(docs, minlength=len(local_mask))[local_mask]),
            slots.take(list_ids),
            weights,
        )


def search(
    indexes: Iterable[InvertedIndex],
    queries: QueryBlock,
    doc_mask: np.ndarray,
    hits: np.ndarray,
) -> None:
    """Score every document in ``doc_mask`` against every query and update the top-k ``hits`` in place.

    A hit packs the score into the high 32 bits and the bitwise-inverted document ID into the low 32, so ties favour
    the smaller ID. Only scores at or above a query's lowest hit become candidates, which are merged in batches.
    """
    pending = []
    for batch in starmap(
        partial(_select_candidates, hits),
        chain.from_iterable(index.scores(queries, doc_mask) for index in indexes),
    ):
        pending.append(batch)
        if (
            2 * sum(len(query_ids) for query_ids, _ in pending) >= hits.size
            or len(pending) == _MAX_CANDIDATE_BATCHES
        ):
            _merge_candidates(pending, hits)
            pending.clear()
    if pending:
        _merge_candidates(pending, hits)


def _select_candidates(
    hits: np.ndarray, numbers: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query ID and packed hit for each score at or above its query's lowest hit.

    If too many scores qualify, merge them directly into ``hits`` and return no candidates.
    """
    score_bits = scores.view(np.int32)
    inverted_ids = (~numbers).astype(np.int64)
    is_candidate = score_bits >= (
        hits.min(axis=1, initial=np.iinfo(np.int64).max) >> 32
    ).astype(np.int32)
    if np.count_nonzero(is_candidate) > _MAX_CANDIDATE_FRACTION * is_candidate.size:
        for lo, hi in _batch_ranges(
            np.full(len(hits), len(score_bits) + hits.shape[1]), _SUMS_PER_STEP
        ):
            candidates = (
                score_bits[:, lo:hi].astype(np.int64) << 32 | inverted_ids[:, None]
            )
            hits[lo:hi] = best_hits(hits[lo:hi], candidates.T)
        is_candidate[:] = False
    docs, query_ids = np.divmod(np.flatnonzero(is_candidate), len(hits))
    return (
        _downcast(query_ids),
        score_bits[docs, query_ids].astype(np.int64) << 32 | inverted_ids[docs],
    )


def _merge_candidates(
    batches: list[tuple[np.ndarray, np.ndarray]], hits: np.ndarray
) -> None:
    """Merge batches of (query IDs, candidate hits) into ``hits`` in place."""
    query_ids, candidates = map(np.concatenate, zip(*batches))
    candidates = candidates.take(np.argsort(query_ids, kind="stable"))
    sizes = np.bincount(query_ids, minlength=len(hits))
    offsets = sizes_to_offsets(sizes)
    for lo, hi in _batch_ranges(
        np.full(len(hits), sizes.max() + hits.shape[1]), _SUMS_PER_STEP
    ):
        is_filled = np.arange(sizes[lo:hi].max()) < sizes[lo:hi, None]
        padded = np.full(is_filled.shape, -1, np.int64)
        padded[is_filled] = candidates[offsets[lo] : offsets[hi]]
        hits[lo:hi] = best_hits(hits[lo:hi], padded)


def init_hits(n_queries: int, doc_mask: np.ndarray, depth: int) -> np.ndarray:
    """Allocate an empty top-k buffer for each query. Searching all documents fills every entry."""
    return np.full((n_queries, min(depth, np.count_nonzero(doc_mask))), -1, np.int64)


def best_hits(hits: np.ndarray, offered: np.ndarray) -> np.ndarray:
    """Return each query's top k hits across both arrays, unsorted, where k is the width of ``hits``."""
    combined = np.hstack([hits, offered])
    combined.partition(offered.shape[1])
    return combined[:, offered.shape[1] :]


def rank_hits(hits: np.ndarray) -> np.ndarray:
    """Return the document IDs of each query's hits in descending score order."""
    return ~np.sort(hits)[:, ::-1].astype(np.uint32)


def _batch_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose sizes total about ``target_size``, plus at most one item."""
    return pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    )


def _downcast(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))
