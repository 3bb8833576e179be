import math
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_docs_df, edge_case_rows, generate_text
from tests.support import to_multiset
from tillstone.llm import bm25, packing
from tillstone.llm.arrays import sizes_to_offsets
from tillstone.llm.packing import fill_windows, pack, piece_report
from tillstone.llm.queries import default_tokenizer
from tillstone.llm.tokens import Encoder, Vocabulary

FRAGMENTS = [*"  \n\t\r\x1c\x85\xa0\u2003\u3000'é!<", "'s", "the", "12"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(default_tokenizer()))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.from_file(default_tokenizer()), np.dtype(np.uint16))


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
        ).map("".join)
    )
)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    token_ids, offsets = encoder.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(default_tokenizer().with_name("word_bpe_49k.json"))


def test_fills_each_window_with_top_unused_neighbours_of_seed():
    rng = random.Random(1)
    docs = [
        [number << 12 for number in rng.choices(range(1, 60), k=rng.randint(3, 40))]
        for _ in range(80)
    ]
    doc_freqs = Counter(term for doc in docs for term in set(doc))
    mean_length = sum(map(len, docs)) / len(docs)

    def score(seed, candidate):
        length_norm = 1.2 * (0.25 + 0.75 * len(docs[candidate]) / mean_length)
        term_freqs = {term: docs[candidate].count(term) for term in docs[seed]}
        return sum(
            math.log(81 / (doc_freqs[term] + 0.5)) * tf * 2.2 / (tf + length_norm)
            for term, tf in term_freqs.items()
        )

    bucket_counts = np.bincount(
        [term >> 12 for term in doc_freqs.elements()], minlength=bm25.TERM_BUCKETS
    )
    sizes = list(map(len, docs))
    index = bm25.InvertedIndex(
        np.concatenate(docs),
        sizes_to_offsets(sizes),
        bm25.Statistics.of(bucket_counts, 80, sum(sizes)),
    )
    unused, packed_tokens = set(range(80)), 0
    for doc, _, length in fill_windows(sizes, np.arange(80), index, 100):
        if packed_tokens % 100 == 0:
            seed = doc
        else:
            assert score(seed, doc) == pytest.approx(
                max(score(seed, candidate) for candidate in unused), rel=1e-5
            )
        unused, packed_tokens = unused - {doc}, packed_tokens + length
    assert (unused, packed_tokens) == (set(), sum(sizes))


def test_packs_every_token_of_edge_case_rows_exactly_once(spark, ids_of):
    rows = edge_case_rows() + [(100 + i, generate_text(i, 40)) for i in range(300)]
    sequences_df = pack(
        create_docs_df(spark, rows),
        default_tokenizer(),
        window=256,
        shard_tokens=30_000,
    ).cache()
    pieces_by_doc = defaultdict(dict)
    expected_report = []
    for sequence_id, packed, pieces in sequences_df.collect():
        assert [4 * piece.offset for piece in pieces] + [len(packed)] == list(
            4 * sizes_to_offsets([p.length for p in pieces])
        )
        assert len(packed) <= 4 * 256
        for doc_id, row_id, start, length, doc_tokens, offset in pieces:
            token_ids = pieces_by_doc[doc_id, row_id, doc_tokens][start] = packed[
                4 * offset : 4 * (offset + length)
            ]
            expected_report.append(
                (
                    doc_id,
                    start,
                    length,
                    zlib.crc32(token_ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    row_id,
                )
            )
    assert all(
        sorted(doc_pieces)
        == list(
            sizes_to_offsets([len(doc_pieces[pos]) // 4 for pos in sorted(doc_pieces)])[
                :-1
            ]
        )
        for doc_pieces in pieces_by_doc.values()
    )

    reassembled_docs = [
        (key[0], key[2], b"".join(doc_pieces[start] for start in sorted(doc_pieces)))
        for key, doc_pieces in pieces_by_doc.items()
    ]
    expected_docs = [(row[0], np.array([*ids_of(row[1]), 1], "<u4")) for row in rows]
    assert to_multiset(reassembled_docs) == to_multiset(
        [
            (doc_id, len(token_ids), token_ids.tobytes())
            for doc_id, token_ids in expected_docs
        ]
    )
    assert to_multiset(piece_report(sequences_df)) == to_multiset(expected_report)
    assert (
        sum(len(token_ids) for _, token_ids in expected_docs)
        > 0.99 * 256 * sequences_df.select("sequence_id").distinct().count()
    )


def test_windows_group_documents_by_topic_and_separate_duplicates(spark):
    rng = random.Random(2)
    topics = [
        ["".join(rng.choices("abcdefghij", k=5)) for _ in range(12)] for _ in range(8)
    ]
    rows = [(i, " ".join(rng.choices(topics[i % 8], k=20))) for i in range(400)] * 2
    sequences = pack(
        create_docs_df(spark, rows),
        default_tokenizer(),
        window=256,
        shard_tokens=20_000,
    ).collect()
    windows = [[piece.doc_id for piece in row.pieces] for row in sequences]
    assert sum(
        len({doc_id % 8 for doc_id in window}) == 1 for window in windows
    ) > 0.85 * len(windows)
    assert sum(len(set(window)) == len(window) for window in windows) > 0.97 * len(
        windows
    )


def test_selects_top_unused_neighbours_across_all_shards(spark, ids_of):
    texts = [generate_text(i, 10 + i % 50) for i in range(150)]
    token_ids = [[*ids_of(text), 1] for text in texts]
    analyzer = bm25.Analyzer(Vocabulary.from_file(default_tokenizer()).spellings())
    terms, offsets = analyzer.terms(
        np.concatenate(token_ids), sizes_to_offsets(list(map(len, token_ids)))
    )
    docs = [Counter(doc_terms.tolist()) for doc_terms in np.split(terms, offsets[1:-1])]
    doc_freqs = Counter(bm25.get_term_buckets(term) for doc in docs for term in doc)

    def score(seed, candidate):
        length_norm = 1.2 * (0.25 + 0.75 * docs[candidate].total() * 150 / len(terms))
        term_stats = [
            (doc_freqs[bm25.get_term_buckets(term)], docs[candidate][term])
            for term in docs[seed]
        ]
        return sum(
            math.log(151 / (doc_freq + 0.5)) * tf * 2.2 / (tf + length_norm)
            for doc_freq, tf in term_stats
        )

    sequences_df = pack(
        create_docs_df(spark, list(enumerate(texts))),
        default_tokenizer(),
        window=256,
        shard_tokens=1500,
    )
    unused = set(range(150))
    for _, _, pieces in sorted(sequences_df.collect()):
        seed = pieces[0].doc_id
        for piece in pieces:
            if piece.offset:
                assert score(seed, piece.doc_id) == pytest.approx(
                    max(score(seed, doc) for doc in unused), rel=1e-5
                )
            if piece.start + piece.length == piece.doc_tokens:
                unused.remove(piece.doc_id)
    assert not unused


def test_repeats_search_when_seed_hits_are_exhausted(monkeypatch):
    monkeypatch.setattr(packing, "_LEAST_DEPTH", 1)
    rng = random.Random(3)
    docs = [
        [number << 12 for number in rng.choices(range(1, 30), k=rng.randint(1, 70))]
        for _ in range(60)
    ]
    text_ids = np.array([*range(60), *[7] * 40, *range(20)])
    sizes = [len(docs[text_id]) for text_id in text_ids]
    statistics = bm25.Statistics.of(np.ones(bm25.TERM_BUCKETS), len(sizes), sum(sizes))
    index = bm25.InvertedIndex(
        np.concatenate(docs), sizes_to_offsets(sizes[:60]), statistics
    )
    remaining_tokens = np.array(sizes)
    packed_tokens = 0
    for doc, start, length in fill_windows(sizes, text_ids, index, 32, block=16):
        assert (
            start == sizes[doc] - remaining_tokens[doc]
            and 0 < length <= 32 - packed_tokens % 32
        )
        if packed_tokens % 32 == 0:
            ranking = index.neighbours(
                text_ids[[doc]], np.bincount(text_ids, remaining_tokens) > 0, 60
            )[0].tolist()
            ranking.remove(text_ids[doc])
        elif ranking:
            assert text_ids[doc] == ranking.pop(0)
        remaining_tokens[doc], packed_tokens = (
            remaining_tokens[doc] - length,
            packed_tokens + length,
        )
    assert not remaining_tokens.any()


def test_search_receives_one_large_shard_per_batch(spark, monkeypatch):
    statistics = bm25.Statistics.of(np.ones(bm25.TERM_BUCKETS), 6, 900_000)
    original_indexes = packing._indexes
    terms = np.arange(150_000)
    offsets = sizes_to_offsets([150_000])
    shards = [
        bm25.InvertedIndex(terms, offsets, statistics, np.array([i])).to_bytes()
        for i in range(6)
    ]

    def load_single_shard_batches(batches):
        for batch in batches:
            if len(batch) > 1:
                raise MemoryError(f"{len(batch)} shards at once")
            yield from original_indexes([batch])

    monkeypatch.setattr(packing, "_indexes", load_single_shard_batches)
    index = packing._ShardedIndex(
        spark.createDataFrame(pa.table({"index": shards})).coalesce(1)
    )
    assert index.neighbours(np.array([0]), np.ones(6, bool), 6).tolist() == [
        [0, 1, 2, 3, 4, 5]
    ]


def test_large_partition_is_tokenized_and_counted_in_small_batches(
    spark, monkeypatch, ids_of
):
    original_in_slices = packing.in_slices
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def slice_with_size_check(batches, column, size):
        for batch in batches:
            if column in ("text", "ids") and batch.nbytes > 5 << 20:
                raise MemoryError(f"{batch.nbytes} bytes of {column} at once")
            yield from original_in_slices([batch], column, size)

    monkeypatch.setattr(packing, "in_slices", slice_with_size_check)
    phrases = [f" a b {letter}" for letter in "cdefghijklmnopqr"]
    original_value = spark.conf.get(config_key)
    docs_df = create_docs_df(
        spark, [(doc_id, phrase * 80_000) for doc_id, phrase in enumerate(phrases)]
    ).coalesce(1)
    token_counts_df = (
        piece_report(pack(docs_df, default_tokenizer())).groupBy("doc_id").sum("length")
    )
    assert to_multiset(token_counts_df) == to_multiset(
        [
            (doc_id, len(ids_of(phrase)) * 80_000 + 1)
            for doc_id, phrase in enumerate(phrases)
        ]
    )
    assert spark.conf.get(config_key) == original_value


@pytest.mark.parametrize(
    "placed", [[], [(3, 0, 8, 0, 0), (3, 8, 2, 1, 0), (1, 0, 5, 1, 2)]]
)
def test_placements_are_read_without_python_workers(spark, placed):
    placements_df = packing._write_placements(spark, (piece[:3] for piece in placed), 8)
    assert b"PythonRDD" not in placements_df.rdd.toDebugString()
    assert to_multiset(placements_df) == to_multiset(placed)


def test_search_skips_query_terms_missing_from_shard():
    queries = bm25.QueryBlock(
        [np.arange(1000, dtype=np.uint32) + i % 50 * 1000 for i in range(2000)]
    )
    statistics = bm25.Statistics.of(np.ones(bm25.TERM_BUCKETS), 2, 2)
    unused = np.ones(2, bool)
    first_shard, second_shard = (
        bm25.InvertedIndex(text_ids * 1000, sizes_to_offsets([1]), statistics, text_ids)
        for text_ids in np.array([[0], [1]])
    )
    hits = bm25.init_hits(2000, unused, 1)
    first_shard.search(queries, unused, hits)
    tracemalloc.start()
    try:
        second_shard.search(queries, unused, hits)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert bm25.rank_hits(hits).tolist() == [[int(i % 50 == 1)] for i in range(2000)]
    assert peak_bytes < 2000 * 1000


@pytest.mark.parametrize("step", [1, 700, 1 << 20])
def test_hits_match_brute_force_for_any_step_size(monkeypatch, step):
    monkeypatch.setattr(bm25, "_SCORES_PER_PRODUCT", 3 * step)
    monkeypatch.setattr(bm25, "_SUMS_PER_STEP", step)
    rng = random.Random(4)
    docs = [
        Counter(int(900 ** rng.random()) << 12 for _ in range(i % 25))
        for i in range(300)
    ]
    terms = np.array([term for doc in docs for term in doc.elements()])
    sizes = [doc.total() for doc in docs]
    statistics = bm25.Statistics.of(np.ones(bm25.TERM_BUCKETS), 300, len(terms))
    index = bm25.InvertedIndex(terms, sizes_to_offsets(sizes), statistics)
    unused = np.arange(300) % 7 < 2

    def score(seed, candidate):
        length_norm = 1.2 * (0.25 + 0.75 * sizes[candidate] / statistics.mean_length)
        return sum(
            docs[candidate][term] / (docs[candidate][term] + length_norm)
            for term in docs[seed]
        )

    for seed, hits in enumerate(index.neighbours(np.arange(300), unused, 20)):
        expected_scores = sorted(
            (score(seed, candidate) for candidate in np.flatnonzero(unused)),
            reverse=True,
        )[:20]
        assert unused[hits].all() and len(set(hits)) == 20
        assert [score(seed, candidate) for candidate in hits] == pytest.approx(
            expected_scores, rel=1e-5
        )


def build_indexes(spark, docs, n_shards):
    """Build an unsharded index and a round-robin sharded index (one shard per task) from synthetic term lists."""
    statistics = bm25.Statistics.of(
        np.ones(bm25.TERM_BUCKETS), len(docs), sum(map(len, docs))
    )

    def build_index(text_ids):
        selected_docs = [docs[text_id] for text_id in text_ids]
        return bm25.InvertedIndex(
            np.concatenate(selected_docs),
            sizes_to_offsets(list(map(len, selected_docs))),
            statistics,
            text_ids,
        )

    shards = [
        (build_index(np.arange(shard_id, len(docs), n_shards)).to_bytes(),)
        for shard_id in range(n_shards)
    ]
    shards_df = spark.createDataFrame(
        spark.sparkContext.parallelize(shards, n_shards), "index binary"
    )
    return build_index(np.arange(len(docs))), packing._ShardedIndex(shards_df)


def test_scores_below_top_k_threshold_are_not_merged(monkeypatch):
    monkeypatch.setattr(bm25, "_SCORES_PER_PRODUCT", 10)
    merge_sizes = []
    original_best_hits = bm25.best_hits
    monkeypatch.setattr(
        bm25,
        "best_hits",
        lambda hits, new_hits: merge_sizes.append(new_hits.size)
        or original_best_hits(hits, new_hits),
    )
    terms = np.array([7] * 5 + [9] * 995)
    statistics = bm25.Statistics.of(np.ones(bm25.TERM_BUCKETS), 1000, 1000)
    index = bm25.InvertedIndex(terms, np.arange(1001), statistics)
    assert index.neighbours(np.array([0]), np.ones(1000, bool), 3).tolist() == [
        [0, 1, 2]
    ]
    assert sum(merge_sizes) == 10


def test_sharded_search_returns_all_top_hits_when_skewed_to_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    unsharded_index, sharded_index = build_indexes(
        spark, [[7 if i % 4 == 0 else 9] for i in range(800)], 4
    )
    queried_seeds = []
    original_queries = sharded_index._queries
    monkeypatch.setattr(
        sharded_index,
        "_queries",
        lambda seeds: queried_seeds.append(seeds.tolist()) or original_queries(seeds),
    )
    search_args = np.array([1, 0]), np.ones(800, bool), 150
    assert (
        sharded_index.neighbours(*search_args).tolist()
        == unsharded_index.neighbours(*search_args).tolist()
    )
    assert queried_seeds == [[1, 0], [0]]


def test_packed_texts_are_pruned_from_stored_index(spark):
    docs = [[1 + i % 7] * (1 + i % 5) + [100 + i] for i in range(90)]
    (unsharded_index, sharded_index), text_ids = build_indexes(
        spark, docs, 3
    ), np.arange(90)
    for unused in (text_ids >= 0, text_ids % 3 > 0, text_ids % 6 == 1):
        search_args = np.array([1, 85]), unused, 20
        assert (
            sharded_index.neighbours(*search_args).tolist()
            == unsharded_index.neighbours(*search_args).tolist()
        )
        shards = [
            bm25.InvertedIndex.from_bytes(shard)
            for (shard,) in sharded_index._shards.collect()
        ]
        assert (
            sorted(text_id for shard in shards for text_id in shard.terms_of(text_ids))
            == text_ids[unused].tolist()
        )
