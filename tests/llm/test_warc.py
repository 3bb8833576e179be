"""WARC write/read round-trip tests. All pages and file corruption are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import to_multiset, create_df
from tillstone.llm import queries
from tillstone.llm.warc import read_warc, write_warc
from tillstone.llm.warc_format import serialize_page_record

PAGES_SCHEMA = "page_id long, url string, html string"


def make_record(page_id, payload):
    return serialize_page_record(
        page_id, "https://example.org/", payload, None, "2024-01-01T00:00:00Z"
    )


def test_every_page_round_trips_as_response_or_revisit(spark, tmp_path):
    embedded_records = (make_record(98, b"inner") + make_record(99, b"inner")).decode()
    htmls = [
        "<p>é</p>",
        None,
        "",
        embedded_records,
        "<p>é</p>",
        "\r\n\r\n",
        generate_text(1, 50_000),
        "<p>é</p>",
    ]
    rows = [
        (page_id, "https://example.org/a b\r\nWARC-Type: x", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [rows[0], rows[4], (None, None, "<p>é</p>"), (None, None, "unnamed")]
    with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)).coalesce(
        2
    ).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = {
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        }
        canonical_id = min(matching_ids - {None}, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == to_multiset(
        expected
    )


def test_round_trip_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{data_dir}/sf0.01/pages.parquet'"
        )
        expected = connection.sql(
            (Path(queries.__file__).parent / "sql/warc_round_trip.sql").read_text()
        ).fetchall()
    assert to_multiset(
        queries.warc_round_trip(spark, f"{data_dir}/sf0.01")
    ) == to_multiset(expected)


def test_read_ignores_embedded_records_and_reports_corruption(spark, tmp_path):
    def gzip_without_compression(content):
        return gzip.compress(content, compresslevel=0)

    expected = []
    for suffix, encode in {"warc": bytes, "warc.gz": gzip_without_compression}.items():
        embedded_records = b"".join(
            encode(make_record(900 + i, b"inner")) for i in range(5)
        )
        # Embedded record 990 ends at the same offset as its enclosing record, so a real record follows it.
        payloads = [
            b"a",
            embedded_records,
            make_record(990, b"inner")[:-4],
            b"WARC/1.1\r\n" * 90,
            b"\x1f\x8b\x08" * 9,
            b"",
            b"z",
        ]
        records = [
            encode(make_record(page_id, payload))
            for page_id, payload in enumerate(payloads)
        ]
        files = {
            "whole": (records, 7),
            "cut": ([*records[:2], records[2][:-9]], 2),
            "junk": ([b"junk", *records], 0),
        }
        for name, (content, num_readable) in files.items():
            (tmp_path / f"{name}.{suffix}").write_bytes(b"".join(content))
            offsets = [sum(map(len, content[:i])) for i in range(num_readable + 1)]
            expected += [
                (f"{name}.{suffix}", offsets[i], "response", i, payloads[i])
                for i in range(num_readable)
            ]
            expected += [(f"{name}.{suffix}", offsets[-1], "damaged", None, None)] * (
                name != "whole"
            )
        (tmp_path / f"empty.{suffix}").touch()

    actual = read_warc(spark, str(tmp_path), range_bytes=700).collect()
    actual = [
        (Path(row.path).name, row.offset, row.record_type, row.page_id, row.payload)
        for row in actual
    ]
    assert to_multiset(actual) == to_multiset(expected)


@pytest.mark.parametrize("compress", [True, False])
def test_write_skips_dedup_for_small_payloads_and_rejects_overwrite(
    spark, tmp_path, compress
):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")],
    ).coalesce(1)
    output_dir = tmp_path / "new folder"
    assert (
        write_warc(pages_df, str(output_dir), min_revisit_bytes=3, compress=compress)
        .first()
        .records
        == 4
    )
    (file,) = output_dir.iterdir()
    content = gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))
