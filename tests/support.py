"""Helpers for building small inputs and for comparing Spark results with DuckDB."""

import contextlib
import math
from collections import Counter
from functools import partial
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstone import Shop
from tillstone.session import run_concurrently
from tillstone.sources.folders import Folder
from tillstone.sources.schemas import SCHEMAS

# Tests run thousands of tiny jobs, where the JVM's optimising JIT compiler costs more time than it saves.
FAST_JVM_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
}

SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_arrow_table(schema, rows):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples. ``schema`` is a marketplace table name or a DDL string."""
    struct_type = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(struct_type, rows), struct_type)


def create_shop(spark, **tables):
    return Shop.from_frames(
        **{name: create_df(spark, name, rows) for name, rows in tables.items()}
    )


def to_multiset(rows):
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))


@contextlib.contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextlib.contextmanager
def stopping_before(table):
    """Simulate a crash after the next write to ``table`` but before its commit, and assert that the block fails."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder, path, text):
        if path.startswith(f"{table}/"):
            raise Stopped(f"stopped before {table}")
        original_publish(folder, path, text)

    with mock.patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(
            (Stopped, StreamingQueryException), match=f"stopped before {table}"
        ):
            yield


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW shop_{name} AS FROM '{data_dir}/shop_{name}.parquet'"
        )
    return connection


def assert_query_matches_sql(spark, query, sql, data_dirs, sort_columns=()):
    """Run ``query`` on several datasets concurrently and assert that each result matches that of ``sql``."""

    def check_dataset(data_dir):
        _assert_matches_sql(query(spark, data_dir), sql, data_dir, sort_columns)

    run_concurrently(
        spark, [partial(check_dataset, data_dir) for data_dir in data_dirs]
    )


def _assert_matches_sql(result_df, sql, data_dir, sort_columns):
    """Assert that the schema, rows and ordering on ``sort_columns`` match the DuckDB result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        assert result_df.dtypes == [
            (name, SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types)
        ]
        actual = list(map(tuple, result_df.collect()))
        expected = relation.fetchall()

    assert len(actual) == len(
        expected
    ), f"{data_dir}: {len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{data_dir}: {got} != {wanted}"
    for index in map(result_df.columns.index, sort_columns):
        assert [row[index] for row in actual] == [
            row[index] for row in expected
        ], f"{data_dir}: wrong order"


def _sort_key(row):
    return [
        (2, 0) if value is None else (1, 0) if value != value else (0, value)
        for value in row
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
