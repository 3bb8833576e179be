"""Small helpers for combining DataFrames."""

import contextlib
import functools
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PARTITION_COUNT_UPPER_BOUND = 10_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def column_named(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column that emits one row per record. Values may be columns or literals.

    Use it to unpivot the one-row result of a single-pass aggregation into a row per column, step or check.
    """
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def create_single_row_df(spark: SparkSession, record: Mapping[str, Any]) -> DataFrame:
    """Create one row for a log table without starting a Python worker. Values may be columns or literals."""
    return spark.range(1, numPartitions=1).select(
        *[F.lit(value).alias(name) for name, value in record.items()]
    )


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def allow_skew_join_split(rows: DataFrame) -> DataFrame:
    """Let adaptive query execution (AQE) split skewed partitions in a join adjacent to ``rows``.

    Spark splits a skewed join partition only if both sides were shuffled for that join and nothing downstream
    depends on its partitioning. An aggregation on the join key, before or after the join, shares the join's shuffle,
    so a hot key ends up in one task. Wrapping the aggregation (before) or the join (after) hides that partitioning
    from the planner. No partitions are actually coalesced. This is free for a broadcast join; otherwise it
    costs one extra shuffle of already aggregated rows.
    """
    return rows.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffled hash join with ``rows`` as the build side.

    The larger side is streamed without sorting, so task memory does not grow with a hot key such as a best seller.
    """
    return allow_skew_join_split(rows).hint("shuffle_hash")
