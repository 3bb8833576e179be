"""Exact substring deduplication across documents, using suffix arrays built from a prefix-free parse.

A window is a substring of ``min_length`` bytes. Sorting every suffix of a corpus would shuffle many times its size, so
Spark first resolves the windows that need no sorting, without affecting the result:

1. Rolling-hash triggers split the corpus into phrases, with each window in exactly one phrase. Grouping the phrases
   gives the corpus dictionary. A phrase is removed entirely from all but the first document that contains it.
2. Each window in the dictionary gets an anchor, its minimum substring hash (minimizer). A window whose anchor occurs
   in no other document cannot be a duplicate.
3. The remaining text is highly repetitive. Stretches (runs of consecutive windows with the same anchor) are sharded by
   anchor to co-locate identical windows. Each shard combines the suffix arrays of its own dictionary and parse into
   the suffix array of its text, in which identical windows are adjacent.

The texts are shuffled once, into bucketed blocks. Later stages send only annotations (``notes``) to those blocks.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.llm import documents, prefix_free
from tillstone.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten,
    ranges_to_mask,
    mask_to_ranges,
    find_run_offsets,
    expand_ranges,
)
from tillstone.llm.exchange import materialize_bucketed, freeing_shuffles
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize, materialized

_MAX_LONG = 2**63 - 1
_ROW_BYTES = 64
_BLOCKS_PER_BUCKET = 8


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    *,
    phrase_spacing: int = 128,
    block_bytes: int = 2 << 20,
    stretches_per_shard: int = 8192,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``stop`` of each maximal
    removed range, in UTF-8 bytes) and ``kept`` (the remaining bytes; a span boundary can split a character). Matches
    are found in the original input and never cross document boundaries. A null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last. The keyword-only parameters only affect
    partitioning, not the result.
    """
    spark = docs.sparkSession
    texts = docs.select(documents.doc_id(), documents.text_bytes())
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    n_buckets = min(
        n_blocks,
        max(n_blocks // _BLOCKS_PER_BUCKET, 2 * spark.sparkContext.defaultParallelism),
    )

    with freeing_shuffles(spark):
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
        blocks = materialize_bucketed(
            texts.withColumn("block", block_id), "block", n_buckets
        ).groupBy("block")

        def map_blocks(notes: DataFrame, func, schema: str) -> DataFrame:
            cogrouped = blocks.cogroup(notes.groupBy("block"))
            return cogrouped.applyInArrow(
                lambda table, block_notes: func(_Block(table, min_length), block_notes),
                schema,
            )

        parsed = blocks.applyInArrow(
            lambda table: _Block(table, min_length).parse(phrase_spacing),
            _PIECES_SCHEMA,
        )
        with materialized(spark, parsed) as phrases:
            dup_phrases = materialize(_find_duplicate_phrases(phrases))

        anchors = map_blocks(
            dup_phrases,
            lambda block, notes: block.anchors(notes, math.ceil(n_blocks / 4)),
            _ANCHORS_SCHEMA,
        )
        shared = materialize(
            anchors.groupBy("shard").applyInArrow(
                _find_shared_anchors, _SHARED_ANCHORS_SCHEMA
            )
        )
        notes = dup_phrases.unionByName(shared, allowMissingColumns=True)
        stretches = materialize(
            map_blocks(notes, _Block.stretches, f"{_PIECES_SCHEMA}, route long"),
            superseding=shared,
        )
        dup_windows = materialize(
            _find_duplicate_windows(stretches, min_length, stretches_per_shard),
            superseding=stretches,
        )
    return map_blocks(
        dup_phrases.unionByName(dup_windows, allowMissingColumns=True),
        _Block.cut,
        _RESULT_SCHEMA,
    )


# A piece is a phrase or a stretch. It covers the windows that begin at offsets start:stop of a block.
_PIECES_SCHEMA = "block long, start long, stop long, doc long, content binary"
_ANCHORS_SCHEMA = (
    "block long, shard long, anchors binary, stretches binary, holders binary"
)
_SHARED_ANCHORS_SCHEMA = "block long, anchors binary, crowded binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"

# An anchor with more stretches than this is a hot key. Its windows are sharded individually by content hash.
_CROWDED = 1024


class _Block:
    """The documents of one block, sorted and concatenated so that offsets are stable across stages."""

    def __init__(self, table: pa.Table, length: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = table["block"][0].as_py()
        self.length = length
        self.ids = table["doc_id"]
        self.data, self.bounds = flatten(table["text"])

    def parse(self, spacing: int) -> pa.Table:
        """Return the phrases that contain at least one window, each with a 128-bit digest as its ``content``."""
        starts, stops, _ = prefix_free.parse_phrases(
            self.data, self.bounds, max(self.length - 1, 1), spacing
        )
        has_window = stops - starts >= self.length
        starts, stops, data = (
            starts[has_window],
            stops[has_window],
            memoryview(self.data),
        )
        digests = [
            xxhash.xxh3_128_digest(data[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        return self._pieces(
            starts, stops - self.length + 1, content=pa.array(digests, pa.binary())
        )

    def anchors(self, notes: pa.Table, shards: int) -> pa.Table:
        """Return the distinct anchors per shard, with their stretch counts and document counts (capped at 2)."""
        starts, _, anchors = self._open_stretches(notes)
        order = np.argsort(anchors)
        runs = find_run_offsets(anchors[order])
        doc_ids = self._docs_at(starts)[order]
        n_docs = 1 + (
            np.minimum.reduceat(doc_ids, runs[:-1])
            < np.maximum.reduceat(doc_ids, runs[:-1])
        )
        anchors = anchors[order[runs[:-1]]]
        shard_ids = ((anchors >> 32) * shards >> 32).astype(np.int64)
        shard_offsets = find_run_offsets(shard_ids)
        stats = {
            "anchors": anchors,
            "stretches": np.diff(runs).astype(np.uint32),
            "holders": n_docs.astype(np.uint8),
        }
        key_columns = {
            "block": np.full(len(shard_offsets) - 1, self.number),
            "shard": shard_ids[shard_offsets[:-1]],
        }
        return pa.table(
            key_columns
            | {
                name: to_binary_array(values, shard_offsets)
                for name, values in stats.items()
            }
        )

    def stretches(self, notes: pa.Table) -> pa.Table:
        """Return the text of stretches with a shared anchor, and the routing key that co-locates identical windows."""
        shared_anchors, _ = flatten(notes["anchors"].drop_null(), np.uint64)
        is_hot, _ = flatten(notes["crowded"].drop_null(), bool)
        starts, stops, anchors = self._open_stretches(notes)
        keep_whole = _is_in(anchors, shared_anchors[~is_hot])
        needs_split = _is_in(anchors, shared_anchors[is_hot])
        hot_starts = expand_ranges(starts[needs_split], (stops - starts)[needs_split])
        starts = np.append(starts[keep_whole], hot_starts)
        stops = np.append(stops[keep_whole], hot_starts + 1)
        content = prefix_free.extract_substrings(
            self.data, starts, stops + self.length - 1
        )
        keys = pa.concat_arrays(
            [
                pa.array(anchors[keep_whole].view(np.int64)),
                pa.nulls(len(hot_starts), pa.int64()),
            ]
        )
        return self._pieces(starts, stops, content=content, route=keys)

    def cut(self, notes: pa.Table) -> pa.Table:
        """Remove the windows flagged as ``repeated`` in each range of ``notes``. Null flags remove the whole range."""
        flagged = notes.filter(notes["repeated"].is_valid())
        duplicate_mask = self._noted(notes.filter(notes["repeated"].is_null()))
        is_duplicate, offsets = flatten(flagged["repeated"], bool)
        duplicate_mask[
            expand_ranges(flagged["start"].to_numpy(), np.diff(offsets))[is_duplicate]
        ] = True

        starts, stops = mask_to_ranges(duplicate_mask)
        is_removed = ranges_to_mask(len(self.data), starts, stops + self.length - 1)
        offsets = np.union1d(find_run_offsets(is_removed), self.bounds)
        starts = offsets[:-1][is_removed[offsets[:-1]]]
        stops = offsets[1:][is_removed[offsets[:-1]]]
        span_offsets = np.searchsorted(starts, self.bounds)
        doc_starts = np.repeat(self.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        spans = pa.ListArray.from_arrays(span_offsets, spans)
        deduped = to_binary_array(
            self.data[~is_removed],
            self.bounds - sizes_to_offsets(stops - starts)[span_offsets],
        )
        return pa.table(
            {
                "doc_id": self.ids,
                "n_bytes": np.diff(self.bounds),
                "spans": spans,
                "kept": deduped,
            }
        )

    def _open_stretches(self, notes: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the starts, stops and anchors of the stretches outside the duplicate phrases."""
        hash_width = math.ceil(self.length * 0.64)
        anchors = prefix_free.rolling_hashes(
            self.data, hash_width, least_of=self.length - hash_width + 1
        )
        is_candidate = prefix_free.window_mask(self.bounds, self.length) & ~self._noted(
            notes
        )
        is_boundary = np.ones(len(self.data) + 1, bool)
        is_boundary[1:-1] = (anchors[1:] != anchors[:-1]) | (
            is_candidate[1:] != is_candidate[:-1]
        )
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        starts = offsets[:-1][is_candidate[offsets[:-1]]]
        stops = offsets[1:][is_candidate[offsets[:-1]]]
        # Minimum hashes are skewed towards zero. Multiplying by an odd constant spreads them out without collisions.
        return starts, stops, anchors[starts] * np.uint64(0xD6E8FEB86659FD93)

    def _noted(self, notes: pa.Table) -> np.ndarray:
        return ranges_to_mask(
            len(self.data),
            notes["start"].drop_null().to_numpy(),
            notes["stop"].drop_null().to_numpy(),
        )

    def _docs_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_MAX_LONG).to_numpy()[
            np.searchsorted(self.bounds, positions, "right") - 1
        ]

    def _pieces(self, starts: np.ndarray, stops: np.ndarray, **extra_cols) -> pa.Table:
        block_ids = np.full(len(starts), self.number)
        return pa.table(
            {
                "block": block_ids,
                "start": starts,
                "stop": stops,
                "doc": self._docs_at(starts),
                **extra_cols,
            }
        )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _deduplicate_pieces(pieces: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``content`` and ``keys``, recording the smallest and largest document id of each group."""
    return pieces.groupBy("content", *keys).agg(
        F.min("doc").alias("first"), F.max("doc").alias("last")
    )


def _find_duplicate_phrases(phrases: DataFrame) -> DataFrame:
    dictionary = _deduplicate_pieces(phrases).filter(F.col("first") < F.col("last"))
    duplicates = phrases.join(allow_skew_join_split(dictionary), "content").filter(
        F.col("doc") > F.col("first")
    )
    return duplicates.select("block", "start", "stop")


def _find_shared_anchors(lists: pa.Table) -> pa.Table:
    """Return each block's anchors in this shard that occur in multiple documents, flagging the hot keys."""
    anchors, offsets = flatten(lists["anchors"], np.uint64)
    anchor_ids = pa.array(anchors).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(anchor_ids, flatten(lists["holders"])[0])[anchor_ids] > 1
    is_hot = (
        np.bincount(anchor_ids, flatten(lists["stretches"], np.uint32)[0])[
            anchor_ids[is_shared]
        ]
        > _CROWDED
    )
    out_offsets = sizes_to_offsets(is_shared)[offsets]
    columns = {
        "anchors": to_binary_array(anchors[is_shared], out_offsets),
        "crowded": to_binary_array(is_hot, out_offsets),
    }
    return pa.table({"block": lists["block"], **columns}).filter(
        np.diff(out_offsets) > 0
    )


def _find_duplicate_windows(
    stretches: DataFrame, length: int, shard_size: int
) -> DataFrame:
    """Return the ranges and duplicate flags of the stretches that contain duplicate windows.

    Identical stretches are suffix-sorted only once, for their first document.
    """
    shard_id = F.pmod(
        F.xxhash64(F.coalesce("route", F.xxhash64("content"))),
        F.lit(stretches.count() // shard_size + 1),
    )
    shards = _deduplicate_pieces(
        stretches.withColumn("shard", shard_id), "shard"
    ).groupBy("shard")
    flagged = shards.applyInArrow(
        lambda table: _flag_duplicate_windows(table, length),
        "content binary, first long, repeated binary",
    )
    duplicate_flags = F.when(F.col("doc") == F.col("first"), F.col("repeated")).alias(
        "repeated"
    )
    digest = F.unhex(F.substring(F.sha2("content", 256), 1, 32))
    joined = stretches.withColumn("content", digest).join(
        flagged.withColumn("content", digest), "content"
    )
    return joined.select("block", "start", "stop", duplicate_flags)


def _flag_duplicate_windows(stretches: pa.Table, length: int) -> pa.Table:
    """Use the shard's suffix array to flag windows that also occur in an earlier document."""
    data, offsets = flatten(stretches["content"])
    first_ids = stretches["first"].to_numpy()
    suffixes = prefix_free.build_suffix_array(data, offsets, length)
    runs = prefix_free.find_common_prefix_runs(data, suffixes, length)
    doc_ids = np.repeat(first_ids, np.diff(offsets))[suffixes]
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, runs[:-1]), np.diff(runs)
    )

    flags = to_binary_array(
        is_duplicate[prefix_free.window_mask(offsets, length)],
        sizes_to_offsets(np.diff(offsets) - length + 1),
    )
    has_duplicates = np.logical_or.reduceat(is_duplicate, offsets[:-1]) | (
        first_ids < stretches["last"].to_numpy()
    )
    return pa.table(
        {"content": stretches["content"], "first": first_ids, "repeated": flags}
    ).filter(has_duplicates)
