import hashlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_docs_df, edge_case_rows
from tests.support import to_multiset
from tillstone.llm import exact_dedup, queries
from tillstone.llm.cuckoo import CuckooFilter, FilterOverflowError
from tillstone.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

DIGESTS = [hashlib.sha256(b"%d" % i).digest() for i in range(30_000)]


def brute_force_dedup(rows):
    for doc_id, text, *_ in rows:
        group_ids = [
            other_id
            for other_id, other_text, *_ in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            (text or "").encode()
        ).hexdigest()


def test_cuckoo_filter_contains_inserted_digests_until_deleted():
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.of(DIGESTS[:8000])))
    for digest in DIGESTS[4000:8000]:
        cuckoo_filter.delete(digest)
    assert all(digest in cuckoo_filter for digest in DIGESTS[:4000])
    assert sum(digest in cuckoo_filter for digest in DIGESTS[4000:]) < 8


def test_cuckoo_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter(bytes(2 * 1024))
    with pytest.raises(FilterOverflowError):
        for count, digest in enumerate(DIGESTS):
            cuckoo_filter.insert(digest)
    assert 0.9 * 1024 < count <= 1024


def test_dedup_matches_brute_force_on_edge_cases(spark):
    docs_df = create_docs_df(spark, edge_case_rows())
    expected = list(brute_force_dedup(edge_case_rows()))
    assert to_multiset(
        find_exact_duplicates(docs_df).select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
    ) == to_multiset(expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        [row[:1] for row in set(expected) if row[3]]
    )


def test_duplicates_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(
            (Path(queries.__file__).parent / "sql/exact_copies.sql").read_text()
        ).fetchall()
    assert to_multiset(
        queries.exact_copies(spark, f"{data_dir}/sf0.01")
    ) == to_multiset(expected)


def test_hash_collisions_are_resolved_by_comparing_text(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_digest", lambda: F.unhex(F.sha2(F.substring("text", 1, 1), 256))
    )
    rows = [(1, "apple"), (2, "apricot"), (3, "apple"), (4, "pear")]
    assert dict(
        find_exact_duplicates(create_docs_df(spark, rows))
        .select("doc_id", "keep_id")
        .collect()
    ) == {1: 3, 2: 2, 3: 3, 4: 4}


def test_digest_index_supports_resize_delete_and_reload(spark, tmp_path):
    def create_numbered_docs(numbers, id_offset=0):
        return create_docs_df(
            spark, [(number + id_offset, f"text {number}") for number in numbers]
        )

    def get_filter_size(index):
        return index.filters.agg(F.sum(F.length("slots"))).first()[0]

    initial_index = DigestIndex.empty(spark, shards=2).insert(
        create_numbered_docs(range(20))
    )
    resized_index = initial_index.insert(
        create_numbered_docs(range(10, 600), id_offset=1000)
    )
    assert get_filter_size(resized_index) > 8 * get_filter_size(initial_index)
    resized_index.delete(create_numbered_docs([*range(5), *range(300, 700)])).save(
        str(tmp_path / "index")
    )

    index = DigestIndex.load(spark, str(tmp_path / "index"))
    indexed_ids = {
        number: number if number < 20 else number + 1000 for number in range(5, 300)
    }
    expected = [
        (
            number + 5000,
            indexed_ids.get(number, number + 5000),
            number not in indexed_ids,
        )
        for number in range(650)
    ]
    assert to_multiset(
        index.resolve(create_numbered_docs(range(650), id_offset=5000)).select(
            "doc_id", "keep_id", "kept"
        )
    ) == to_multiset(expected)
    assert sum(
        bool(slot)
        for row in index.filters.collect()
        for slot in memoryview(row.slots).cast("H")
    ) == len(indexed_ids)
