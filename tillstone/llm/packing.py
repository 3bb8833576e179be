"""Pack documents into training sequences, filling each with the BM25 neighbours of its first document.

Documents are tokenised once, and each distinct text is added to one shard of a BM25 inverted index. A seed document
starts a context window, which is filled with its top-ranked unpacked neighbours from the whole corpus. The last
neighbour is split to fit. Its remainder fills as many full windows as possible and then becomes a seed, unless another
seed packs it first. As a result, only the last sequence needs padding.

Seeds are queried against all shards in batches, and the top hits are merged across shards. The driver assigns the hits
one seed at a time. A seed whose hits were packed by other seeds is retried, so the top-k limit never causes it to miss
a neighbour. Every seed is scored against every unpacked text, so the cost is quadratic in the corpus size.
"""

import functools
import math
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.llm import bm25, documents
from tillstone.llm.arrays import to_binary_array, sizes_to_offsets, flatten, in_slices
from tillstone.llm.exchange import freeing_shuffles, sum_partition_counts
from tillstone.llm.tokens import Encoder, Vocabulary
from tillstone.operators.frames import allow_skew_join_split
from tillstone.operators.ordered import with_row_number
from tillstone.session import overriding
from tillstone.sources.scratch import materialize, materialized

# Each batch is copied several times off-heap, and Python workers do not release the memory they allocate.
_TEXT_BYTES_PER_BATCH = 4 << 20
# These limits bound the memory used per search. Seeds that do not fit are deferred to the next search.
_SEEDS_PER_SEARCH = 1 << 12
_SEED_TOKENS_PER_SEARCH = 1 << 23
_HITS_PER_SEARCH = 1 << 21
_LEAST_DEPTH = 1 << 9
_SEEDS_PER_MERGE = 64
# Each task returns twice its even share of a seed's hits, plus this margin.
_EXTRA_HITS = 16
# Compact the index once at most this fraction of its texts remains unpacked.
_UNPACKED_FRACTION = 0.75
_PIECES_PER_WRITE = 1 << 20
# Each shard is a single 1-2 MB row. By default, Spark buffers dozens on both the input and output of a Python worker.
_SHARD_BYTES_PER_BATCH = 1 << 20
# Each file is read as a single batch, so keep the number of shards per file small.
_SHARDS_PER_FILE = 4

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PLACEMENTS_SCHEMA = (
    "number long, start long, length long, sequence_id long, offset long"
)


def pack(
    docs: DataFrame,
    tokenizer_path: str | Path,
    window: int = 2048,
    eos_id: int = 1,
    shard_tokens: int = 1 << 20,
) -> DataFrame:
    """Pack each document's token ids, followed by ``eos_id``, into sequences of at most ``window`` tokens.

    ``tokenizer_path`` points to a byte-level BPE file that only the driver needs to read. ``shard_tokens`` controls how
    much of the index a task holds in memory at a time; every seed is queried against all shards.

    Returns one row per sequence with ``sequence_id``, ``token_ids`` (little-endian uint32) and ``pieces``. Each piece
    has ``doc_id``, ``row_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence.
    Null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and rows with a null id;
    ``row_id`` distinguishes them. Duplicate texts share a window only when no other text remains. Ties are broken by
    the smaller id.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(tokenizer_path)
    token_bytes = vocabulary.spellings()
    token_bytes += [b""] * (eos_id + 1 - len(token_bytes))
    analyzer = bm25.Analyzer(token_bytes)
    dtype = np.min_scalar_type(len(token_bytes) - 1)

    with freeing_shuffles(spark):
        with overriding(spark, {_BATCH_BYTES_CONF: _TEXT_BYTES_PER_BATCH}):
            tokenised = materialize(_tokenise(docs, vocabulary, dtype, eos_id))
            numbered = _assign_doc_numbers(tokenised)
            sizes, text_ids = _collect_sizes_and_text_ids(numbered)
            shards = materialize(
                _shards(
                    tokenised,
                    numbered,
                    analyzer,
                    dtype,
                    math.ceil(sizes.sum() / shard_tokens) or 1,
                )
            )
        index = _ShardedIndex(shards)
        pieces = fill_windows(sizes, text_ids, index, window, _SEEDS_PER_SEARCH)
        placements = _write_placements(spark, pieces, window).join(
            numbered.select("number", "row_id"), "number"
        )
        return _assemble_sequences(
            tokenised, materialize(placements, superseding=index.stored), dtype
        )


def piece_report(sequences: DataFrame) -> DataFrame:
    """Return one row per piece in the output of ``pack``, with an ``ids_crc32`` checksum instead of its token ids."""
    pieces = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    ids = F.substring(
        "token_ids",
        (F.col("offset") * 4 + 1).cast("int"),
        (F.col("length") * 4).cast("int"),
    )
    checksum = F.crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
    )


def fill_windows(
    sizes: list[int] | np.ndarray,
    text_ids: np.ndarray,
    index: "bm25.InvertedIndex | _ShardedIndex",
    window: int,
    block: int = 1,
) -> Iterator[tuple]:
    """Yield (document, start, length) for each piece in window order, querying up to ``block`` seeds at a time.

    ``text_ids`` maps each document to the first one with the same text, which represents its duplicates in ``index``.
    """
    state = _PackingState(np.asarray(sizes), text_ids)
    depth = _LEAST_DEPTH
    while state.n_texts:
        n_windows = math.ceil(state.tokens / window)
        seeds = state.seeds(min(block, n_windows, _HITS_PER_SEARCH // depth or 1))
        n_deferred = 0
        for seed, hits in zip(
            seeds.tolist(), index.neighbours(seeds, state.left > 0, depth)
        ):
            if not state.left[seed]:
                continue
            hits = hits[(state.left[hits] > 0) & (hits != seed)]
            if (
                state.left[hits].sum() >= -state.left[seed] % window
                or len(hits) == state.n_texts - 1
            ):
                yield from _fill_window(seed, hits, state, window)
            else:
                n_deferred += 1
        if 2 * n_deferred > len(seeds):
            depth *= 2
        elif not n_deferred:
            depth = max(depth // 2, _LEAST_DEPTH)


class _PackingState:
    """Tracks unpacked tokens. Duplicates are packed in order; ``left`` counts the current copy's remaining tokens."""

    def __init__(self, sizes: np.ndarray, text_ids: np.ndarray):
        order = np.argsort(text_ids, kind="stable")
        is_duplicate = np.diff(text_ids[order]) == 0
        self._next_copy = np.full(len(sizes), -1, np.int32)
        self._next_copy[order[:-1][is_duplicate]] = order[1:][is_duplicate]
        self._sizes = sizes
        self._present = np.arange(len(sizes), dtype=np.int32)
        self.left = np.where(text_ids == self._present, sizes, 0)
        self.n_texts = np.count_nonzero(self.left)
        self.tokens = int(sizes.sum())

    def seeds(self, limit: int) -> np.ndarray:
        """Return the next seeds: partially packed texts first, then the others in order."""
        unstarted = self.left == self._sizes
        seeds = np.append(
            np.flatnonzero((self.left > 0) & ~unstarted),
            np.flatnonzero(unstarted)[:limit],
        )[:limit]
        return seeds[
            sizes_to_offsets(self._sizes[seeds])[:-1] < _SEED_TOKENS_PER_SEARCH
        ]

    def take(self, text: int, max_tokens: int) -> tuple[int, int, int]:
        """Consume up to ``max_tokens`` tokens from a text's current copy and return (document, start, length)."""
        doc = int(self._present[text])
        size = int(self._sizes[text])
        remaining = int(self.left[text])
        length = min(remaining, max_tokens)
        self.left[text], self.tokens = remaining - length, self.tokens - length
        if length == remaining and self._next_copy[doc] >= 0:
            self._present[text], self.left[text] = self._next_copy[doc], size
        elif length == remaining:
            self.n_texts -= 1
        return doc, size - remaining, length


def _fill_window(
    seed: int, neighbours: np.ndarray, state: _PackingState, window: int
) -> Iterator[tuple]:
    """Pack a seed and then its neighbours up to a window boundary, falling back to their duplicates if needed."""
    capacity = window
    candidates = np.append(seed, neighbours)
    while len(candidates):
        for text_id in candidates:
            remaining = int(state.left[text_id])
            starts_window = capacity == window
            yield state.take(text_id, capacity)
            if remaining < capacity:
                capacity -= remaining
                continue
            n_full_windows, remainder = divmod(remaining - capacity, window)
            yield from (state.take(text_id, window) for _ in range(n_full_windows))
            if not (starts_window and remainder):
                return
            yield state.take(text_id, remainder)
            capacity = window - remainder
        candidates = np.sort(candidates[state.left[candidates] > 0])


class _ShardedIndex:
    """A DataFrame of inverted index shards, queried as a single index."""

    def __init__(self, shards: DataFrame):
        self._spark = shards.sparkSession
        self._n_texts = 0
        self._open(shards)

    def neighbours(
        self, seeds: np.ndarray, active: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return each seed's top ``depth`` texts across all shards, restricted to the ``active`` mask.

        Inactive texts may be permanently removed from the index. Texts are evenly distributed across shards, so each
        task returns only its top few hits. If that may have excluded a global top hit, the seed is queried again with
        the full ``depth`` hits per task.
        """
        n_active = np.count_nonzero(active)
        depth, self._n_texts = min(depth, n_active), self._n_texts or n_active
        with overriding(self._spark, {_BATCH_BYTES_CONF: _SHARD_BYTES_PER_BATCH}):
            if n_active <= _UNPACKED_FRACTION * self._n_texts:
                self._keep(active)
            hits, is_exact = self._search(
                seeds,
                active,
                depth,
                min(depth, 2 * depth // self._n_tasks + _EXTRA_HITS),
            )
            if not is_exact.all():
                hits[~is_exact], _ = self._search(
                    seeds[~is_exact], active, depth, depth
                )
        return hits

    def _open(self, shards: DataFrame) -> None:
        self.stored, self._shards = shards, shards.coalesce(
            self._spark.sparkContext.defaultParallelism
        )
        self._n_tasks = self._shards.rdd.getNumPartitions()

    def _keep(self, active: np.ndarray) -> None:
        """Compact the shards by dropping packed texts, so later searches do not have to read and skip them."""
        bitmap = np.packbits(active)

        def compact_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            mask = np.unpackbits(bitmap).view(bool)
            for index in _indexes(batches):
                index.keep(mask)
                yield pa.record_batch({"index": [index.to_bytes()]})

        with overriding(
            self._spark, {"spark.sql.files.maxRecordsPerFile": _SHARDS_PER_FILE}
        ):
            self._open(
                materialize(
                    self._shards.mapInArrow(compact_shards, "index binary"),
                    superseding=self.stored,
                )
            )
        self._n_texts = np.count_nonzero(active)

    def _search(
        self, seeds: np.ndarray, active: np.ndarray, depth: int, task_depth: int
    ) -> tuple[np.ndarray, ...]:
        """Merge each task's top ``task_depth`` hits per seed, and flag the results that are guaranteed to be exact."""
        broadcast = self._spark.sparkContext.broadcast(
            (self._queries(seeds), np.packbits(active))
        )

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries, bitmap = broadcast.value
            mask = np.unpackbits(bitmap).view(bool)
            hits = bm25.init_hits(len(queries), mask, task_depth)
            bm25.search(_indexes(batches), queries, mask, hits)
            for start in range(0, len(hits), _SEEDS_PER_MERGE):
                yield pa.record_batch(
                    {
                        "first": [start],
                        "hits": [hits[start : start + _SEEDS_PER_MERGE].tobytes()],
                    }
                )

        def merge(group: pa.Table) -> pa.Table:
            task_hits = [
                np.frombuffer(blob.as_buffer(), np.int64).reshape(-1, task_depth)
                for blob in group["hits"]
            ]
            top_hits = functools.reduce(
                bm25.best_hits,
                task_hits,
                np.full((len(task_hits[0]), depth), -1, np.int64),
            )
            is_exact = np.max(
                [hits.min(axis=1) for hits in task_hits], axis=0
            ) <= top_hits.min(axis=1)
            columns = {
                "hits": [bm25.rank_hits(top_hits).tobytes()],
                "sure": [is_exact.tobytes()],
            }
            return pa.table({"first": group["first"][:1]} | columns)

        schema = "first long, hits binary"
        merged = (
            self._shards.mapInArrow(search, schema)
            .groupBy("first")
            .applyInArrow(merge, f"{schema}, sure binary")
        )
        with materialized(self._spark, merged) as stored:
            results = stored.toArrow().sort_by("first")
        broadcast.destroy()
        return (
            flatten(results["hits"], np.uint32)[0].reshape(-1, depth).copy(),
            flatten(results["sure"], bool)[0],
        )

    def _queries(self, seeds: np.ndarray) -> bm25.QueryBlock:
        def lookup_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for index in _indexes(batches):
                if by_seed := index.terms_of(seeds):
                    yield pa.record_batch(
                        {
                            "seed": list(by_seed),
                            "terms": [ids.tobytes() for ids in by_seed.values()],
                        }
                    )

        terms = dict(
            self._shards.mapInArrow(lookup_terms, "seed long, terms binary").collect()
        )
        return bm25.QueryBlock(
            [np.frombuffer(terms[seed], np.uint32) for seed in seeds]
        )


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[bm25.InvertedIndex]:
    return (
        bm25.InvertedIndex.from_bytes(index.as_py())
        for batch in batches
        for index in batch["index"]
    )


def _tokenise(docs: DataFrame, vocabulary: Vocabulary, dtype, eos_id: int) -> DataFrame:
    """Return each row's token ids, their ``digest``, and whether it is the first occurrence in its partition."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, vocabulary.special)
    )

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = None, set()

        def is_new(digest: bytes) -> bool:
            is_duplicate = digest in seen
            seen.add(digest)
            return not is_duplicate

        for batch in in_slices(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoder = encoder or Encoder(Vocabulary(*broadcast.value), dtype)
            ids, offsets = encoder.encode(batch["text"])
            ids, offsets = np.insert(ids, offsets[1:], eos_id), offsets + np.arange(
                len(offsets)
            )
            digests = [
                xxhash.xxh3_128_digest(doc_tokens.tobytes())
                for doc_tokens in np.split(ids, offsets[1:-1])
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids, offsets),
                "tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                columns | {"digest": digests, "is_new": list(map(is_new, digests))}
            )
        # This worker is reused for the NumPy search, which cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(documents.text()).cast("binary").alias("text")
    schema = "doc_id long, ids binary, tokens long, digest binary, is_new boolean"
    tokenised = docs.select(documents.doc_id(), text).mapInArrow(tokenise, schema)
    return tokenised.withColumn("row_id", F.monotonically_increasing_id())


def _assign_doc_numbers(tokenised: DataFrame) -> DataFrame:
    """Assign a zero-based ``number`` in ``doc_id`` order; ``text`` is the lowest number with the same tokens."""
    df = tokenised.select("doc_id", "digest", "row_id", "tokens")
    df = with_row_number(df, "number", ["doc_id", "digest", "row_id"])
    df = materialize(df.withColumn("number", F.col("number") - 1))
    text_ids = df.groupBy("digest").agg(F.min("number").alias("text"))
    return materialize(
        df.join(allow_skew_join_split(text_ids), "digest"), superseding=df
    )


def _collect_sizes_and_text_ids(numbered: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = numbered.select(
        *[F.col(name).cast("int") for name in ("number", "tokens", "text")]
    ).toArrow()
    table = table.sort_by("number")
    return table["tokens"].to_numpy(), table["text"].to_numpy()


def _compute_bm25_statistics(
    tokenised: DataFrame, analyzer: bm25.Analyzer, dtype
) -> bm25.Statistics:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(bm25.TERM_BUCKETS + 2, np.int64)
        for batch in in_slices(batches, "ids", 1 << 19):
            terms, offsets = analyzer.terms(*flatten(batch["ids"], dtype))
            np.add.at(
                counts, bm25.get_term_buckets(bm25.build_postings(terms, offsets)[0]), 1
            )
            counts[-2:] += len(batch), len(terms)
        return counts

    counts = sum_partition_counts(
        tokenised.select("ids"), count_terms, bm25.TERM_BUCKETS + 2
    )
    return bm25.Statistics.of(counts[:-2], *counts[-2:])


def _shards(
    tokenised: DataFrame,
    numbered: DataFrame,
    analyzer: bm25.Analyzer,
    dtype,
    n_shards: int,
) -> DataFrame:
    """Hash-partition the distinct texts by digest and build a serialised ``index`` for each shard."""
    stats = numbered.sparkSession.sparkContext.broadcast(
        tuple(_compute_bm25_statistics(tokenised, analyzer, dtype))
    )

    def build_index(texts: pa.Table, tokens: pa.Table) -> pa.Table:
        texts = texts.sort_by("number")
        ids = tokens["ids"].take(pc.index_in(texts["digest"], tokens["digest"]))
        terms, offsets = analyzer.terms(*flatten(ids, dtype))
        index = bm25.InvertedIndex(
            terms, offsets, bm25.Statistics(*stats.value), texts["number"].to_numpy()
        )
        return pa.table({"index": [index.to_bytes()]})

    def by_shard(df: DataFrame, column: str):
        shard = F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")
        n_files = max(
            n_shards // _SHARDS_PER_FILE,
            min(n_shards, 4 * numbered.sparkSession.sparkContext.defaultParallelism),
        )
        return (
            df.select(shard, "digest", column)
            .repartition(n_files, "shard")
            .groupBy("shard")
        )

    texts = by_shard(numbered.filter("number = text"), "number")
    tokens = by_shard(tokenised.filter("is_new"), "ids")
    return texts.cogroup(tokens).applyInArrow(build_index, "index binary")


def _write_placements(
    spark: SparkSession, pieces: Iterator[tuple], window: int
) -> DataFrame:
    """Materialise the pieces in batches, adding each piece's sequence id and offset."""
    # Without limit(0), Spark starts a second pool of Python workers on each executor to read the empty list.
    dfs = [spark.createDataFrame([], _PLACEMENTS_SCHEMA).limit(0)]
    total_tokens = 0
    while len(batch := np.fromiter(islice(pieces, _PIECES_PER_WRITE), (np.int64, 3))):
        doc_numbers, starts, lengths = batch.T
        sequence_ids, offsets = np.divmod(
            total_tokens + sizes_to_offsets(lengths)[:-1], window
        )
        spans = {"number": doc_numbers, "start": starts, "length": lengths}
        placements = pa.table(spans | {"sequence_id": sequence_ids, "offset": offsets})
        dfs.append(materialize(spark.createDataFrame(placements)))
        total_tokens += lengths.sum()
    return functools.reduce(DataFrame.unionByName, dfs)


def _assemble_sequences(tokenised: DataFrame, places: DataFrame, dtype) -> DataFrame:
    def cast_to_uint32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "token_ids", _TEXT_BYTES_PER_BATCH):
            ids, offsets = flatten(batch["token_ids"], dtype)
            yield batch.set_column(
                1, "token_ids", to_binary_array(ids.astype("<u4"), offsets)
            )

    start, length = (
        F.col(name).cast("int") * dtype.itemsize for name in ("start", "length")
    )
    piece = F.struct(
        "doc_id",
        "row_id",
        "start",
        "length",
        F.col("tokens").alias("doc_tokens"),
        "offset",
    )
    part = F.struct(
        "offset",
        piece.alias("piece"),
        F.substring("ids", start + 1, length).alias("ids"),
    )
    parts = tokenised.join(places, "row_id").select("sequence_id", part.alias("part"))
    parts = parts.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = parts.select(
        "sequence_id", ids.alias("token_ids"), F.col("parts.piece").alias("pieces")
    )
    return sequences.mapInArrow(cast_to_uint32, sequences.schema)
