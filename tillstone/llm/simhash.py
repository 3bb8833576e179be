"""Near-duplicate detection by SimHash, with pigeonring filtering (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. With m = 2d + 1 the first
two segments of that chain must match exactly, so they serve as a shuffle key. The longer chains prune candidate pairs
within a bucket, and only the remaining pairs get the full Hamming distance check.

Oversized buckets are never compared pairwise. Their members share the key bits, so they are split recursively by
building a new ring over the remaining bits until the buckets are small. This does not lose any edges.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents
from tillstone.llm.arrays import in_slices, parent_indices
from tillstone.operators.components import connected_components
from tillstone.operators.frames import allow_skew_join_split, union_all
from tillstone.sources.scratch import materialize

HASH_SEED = 42

_SHINGLES_PER_STEP = 1 << 15
_ENTRIES_PER_SHARD = 200_000
_KEY_SEGMENTS = 2

# A bucket is identified by its ring's bitmask, the chain's starting segment, and the value of the key bits.
_BUCKET_KEY = ["ring", "first", "key"]
_ENTRIES_SCHEMA = "fingerprint long, ring long, first long, key long, rest long"


def find_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2, max_bucket: int = 128
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` (the component's
    smallest id) and ``kept``, which flags that representative document. A text without words has fingerprint 0 and is
    linked like any other. Null ids sort last, and rows with the same id and text get the same result. ``max_bucket``
    only affects partitioning, not the result.
    """
    doc_fingerprints = materialize(compute_fingerprints(docs, shingle_size))
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash"
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )

    edges = find_near_duplicate_edges(
        nodes.select("fingerprint"), max_distance, max_bucket
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes = nodes.join(components, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives = nodes.groupBy("component").agg(F.min("leader").alias("leader"))
    assignments = nodes.drop("leader").join(
        allow_skew_join_split(representatives), "component"
    )
    return doc_fingerprints.join(assignments, "fingerprint").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        (F.col("leader") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster of near-duplicates."""
    return documents.keep_rows_once(
        docs, find_near_duplicates(docs, shingle_size, max_distance)
    )


def compute_fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Compute each text's 64-bit SimHash as a signed long, by bitwise majority vote over its shingles' XXH64 hashes.

    Ties give a 0 bit. Only A to Z are lower-cased. A text with fewer than ``shingle_size`` words is a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text", 1 << 20):
            simhashes = b"".join(
                _compute_simhash(text, shingle_size)
                for text in batch["text"].to_pylist()
            )
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(simhashes, np.int64))
            )

    texts = docs.select(
        documents.doc_id(), documents.text_hash(), documents.text_bytes()
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return edges between the distinct ``fingerprint`` values in ``nodes``.

    The edges give the same connected components as linking every pair within Hamming distance ``max_distance``.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    pending = nodes.withColumn("ring", F.lit(-1).cast("long"))
    edge_dfs = []
    # A ring with fewer bits than segments cannot split a bucket further, but such a bucket never exceeds this limit.
    size_limit = max(max_bucket, 4**max_distance)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            entries
            for batch in batches
            for entries in _generate_index_entries(batch, max_distance)
        )

    while True:
        entries = materialize(pending.mapInArrow(index_batches, _ENTRIES_SCHEMA))
        bucket_sizes = materialize(
            entries.groupBy(*_BUCKET_KEY).count().filter(F.col("count") > 1)
        )
        oversized = bucket_sizes.filter(F.col("count") > size_limit)

        n_shards = max(
            entries.count() // _ENTRIES_PER_SHARD,
            16 * nodes.sparkSession.sparkContext.defaultParallelism,
        )
        candidates = entries.join(
            bucket_sizes.filter(F.col("count") <= size_limit), _BUCKET_KEY, "left_semi"
        )
        candidates = candidates.withColumn(
            "shard", F.pmod(F.xxhash64(*_BUCKET_KEY), F.lit(n_shards))
        ).groupBy("shard")
        edge_dfs.append(
            candidates.applyInArrow(
                lambda table: _search(table, max_distance), "one long, another long"
            )
        )
        if oversized.isEmpty():
            return union_all(edge_dfs)
        pending = entries.join(oversized, _BUCKET_KEY, "left_semi").select(
            "fingerprint", F.col("rest").alias("ring")
        )
        pending = pending.distinct()


def _compute_simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_chain_masks(
    ring: np.uint64, start_segment: int, max_distance: int
) -> np.ndarray:
    """Return bitmasks for the chains of 1, 2, ... segments from ``start_segment``, over the set bits of ``ring``."""
    bits = np.array([1 << bit for bit in range(64) if int(ring) >> bit & 1], np.uint64)
    segment_masks = np.array(
        [segment.sum() for segment in np.array_split(bits, 2 * max_distance + 1)],
        np.uint64,
    )
    return np.cumsum(np.roll(segment_masks, -start_segment))


def _to_uint64_arrays(
    table: pa.Table | pa.RecordBatch, *column_names: str
) -> list[np.ndarray]:
    return [table[name].to_numpy().view(np.uint64) for name in column_names]


def _generate_index_entries(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one index entry per fingerprint and starting segment."""
    fingerprints, rings = _to_uint64_arrays(batch, "fingerprint", "ring")
    for ring, start in itertools.product(np.unique(rings), range(2 * max_distance + 1)):
        members = fingerprints[rings == ring]
        mask = _build_chain_masks(ring, start, max_distance)[:_KEY_SEGMENTS][-1]
        columns = np.broadcast_arrays(
            members, ring, np.uint64(start), members & (mask | ~ring), ring & ~mask
        )
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns],
            ["fingerprint", *_BUCKET_KEY, "rest"],
        )


def _search(entries: pa.Table, max_distance: int) -> pa.Table:
    """Find near-duplicates within each bucket, returning a spanning forest instead of every matching pair."""
    entries = entries.sort_by([(name, "ascending") for name in _BUCKET_KEY])
    fingerprints, rings, starts, keys = _to_uint64_arrays(
        entries, "fingerprint", *_BUCKET_KEY
    )
    is_new_chain = np.concatenate(
        [[True], (rings[1:] != rings[:-1]) | (starts[1:] != starts[:-1]), [True]]
    )
    is_new_bucket = is_new_chain | np.concatenate(
        [[True], keys[1:] != keys[:-1], [True]]
    )
    chain_offsets = np.flatnonzero(is_new_chain)
    masks = np.array(
        [
            _build_chain_masks(rings[i], int(starts[i]), max_distance)
            for i in chain_offsets[:-1]
        ]
    )
    chain_indices = parent_indices(chain_offsets)
    n_segments = masks.shape[1]

    roots = np.arange(len(fingerprints))
    active_indices = np.arange(len(fingerprints))
    for gap in itertools.count(1):
        pairs = active_indices = active_indices[~is_new_bucket[active_indices + gap]]
        if not len(active_indices):
            break
        # The last chain covers the whole ring with threshold max_distance, so it is the full Hamming distance check.
        for length in range(_KEY_SEGMENTS + 1, n_segments + 1):
            diff_bits = (fingerprints[pairs] ^ fingerprints[pairs + gap]) & masks[
                chain_indices[pairs], length - 1
            ]
            pairs = pairs[
                np.bitwise_count(diff_bits) <= length * max_distance // n_segments
            ]
        roots = _union_roots(roots, pairs, pairs + gap)
    has_parent = roots != np.arange(len(fingerprints))
    node_ids = fingerprints.view(np.int64)
    return pa.table(
        {"one": node_ids[has_parent], "another": node_ids[roots[has_parent]]}
    )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with vectorized union-find and return each node's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
