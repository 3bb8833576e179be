"""Tests for reading and writing files. The edge-case strings are synthetic test data."""

import itertools
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.support import to_multiset, create_df, settings
from tillstone import Shop
from tillstone.sources.csv_files import read_csv, write_csv
from tillstone.sources.folders import Folder
from tillstone.sources.scratch import materialize, materialized, get_shared_location


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    values = [
        "".join(t)
        for length in range(4)
        for t in itertools.product('a",\\\n\r \t#😀', repeat=length)
    ]
    values += [None, "null", "\ufeffmark", "e\u0308", "x" * 2_000_000]
    rows = [(row_id, value, value) for row_id, value in enumerate(values)] + [
        (None, None, None)
    ] * 2
    df = create_df(spark, "id long, inner string, last string", rows)
    write_csv(df, str(tmp_path / "export"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_multiset(rows)


def test_csv_round_trip_preserves_boundary_values(spark, tmp_path):
    rows = [
        (-(2**63), Decimal("-9999999999999999.99"), 5e-324, date.min),
        (0, Decimal("0.01"), float("inf"), date.max),
    ]
    df = create_df(spark, "id long, price decimal(18,2), rating double, day date", rows)
    write_csv(df, str(tmp_path / "export"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_multiset(rows)


@pytest.mark.parametrize("single_line", [[], ["categories"]])
def test_reads_spreadsheet_exports(spark, tmp_path, single_line):
    (tmp_path / "categories.csv").write_bytes(
        '\ufeffcategory_id,category_name\r\n1,Tea\r\n2,"Nuts, raw"\r\n'.encode()
    )
    categories = Shop.from_csv(spark, tmp_path, single_line=single_line)["categories"]
    assert to_multiset(categories) == to_multiset([(1, "Tea"), (2, "Nuts, raw")])


@pytest.mark.parametrize(
    "content",
    ["category_name,category_id\n1,2\n", "category_id,category_name\none,Tea\n"],
    ids=["header", "value"],
)
def test_csv_schema_mismatch_fails_instead_of_loading_nulls(spark, tmp_path, content):
    (tmp_path / "categories.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Shop.from_csv(spark, tmp_path)["categories"].collect()


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "sample.csv").write_text(
        "id,rating,joined,city\n1,4.5,2024-01-31,Oakford\n2,,,\n"
    )
    df = read_csv(spark, str(tmp_path / "sample.csv"))
    assert df.dtypes == [
        ("id", "int"),
        ("rating", "double"),
        ("joined", "date"),
        ("city", "string"),
    ]


def test_reads_catalog_tables_with_declared_schema(spark):
    create_df(
        spark, "note string, category_name string, category_id int", [("x", "Tea", 1)]
    ).write.saveAsTable("legacy_categories")
    categories = Shop.from_catalog(spark, "default.legacy_")["categories"]
    assert categories.dtypes == [("category_id", "bigint"), ("category_name", "string")]
    assert to_multiset(categories) == to_multiset([(1, "Tea")])


def test_landing_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    large_file_lines = [f"line {number}" if number % 7 else "" for number in range(300)]
    files = {
        ("orders", "big.csv"): large_file_lines,
        ("sellers", "day=1/a+b 5%.csv"): ["x"],
    }
    for (entity, name), lines in files.items():
        (tmp_path / entity / name).parent.mkdir(parents=True)
        (tmp_path / entity / name).write_text("\n".join(lines) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        rows = Shop.from_landing(spark, tmp_path)["csv_lines"].collect()
    expected = [
        (*file, number, text)
        for file, lines in files.items()
        for number, text in enumerate(lines, start=1)
    ]
    assert sorted(row[1:] for row in rows) == expected
    assert len({row.line_id for row in rows}) == len(expected)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(checkpoint_dir in file for file in df.inputFiles())


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        folder = Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        assert folder.glob("*.parquet")
    assert not folder.glob("*")


def test_materialize_deletes_superseded_result_but_not_source_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    source_df = spark.read.parquet(str(tmp_path / "input"))
    intermediate_df = materialize(source_df, superseding=source_df)
    folder = Folder(spark, intermediate_df.inputFiles()[0].rpartition("/")[0])
    assert (
        materialize(intermediate_df, superseding=intermediate_df).count()
        == source_df.count()
        == 3
    )
    assert not folder.glob("*")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_location(session)
