"""Shuffle, bucketing and aggregation helpers shared by the corpus operators."""

import contextlib
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstone.llm.arrays import to_binary_array, flatten
from tillstone.operators import sieve
from tillstone.sources.scratch import new_scratch_location

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTS_PER_SLICE = 4096
_BITMAP_WORDS = 1 << 20


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_bucketed(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to a bucketed scratch table so that later aggregations by ``key`` avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"tillstone_scratch_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(buckets, key).write.format("parquet").bucketBy(buckets, key)
    writer.options(
        path=new_scratch_location(spark, "buckets"), compression="zstd"
    ).saveAsTable(table_name)
    try:
        return spark.table(table_name)
    finally:
        # The catalog entry is only needed to declare the bucketing. Dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")


def with_possible_match(
    df: DataFrame, keys: DataFrame, key: str, name: str
) -> DataFrame:
    """Add the flag ``name``, false only if ``key`` is definitely not in ``keys``, using a corpus-scale bitmap."""
    return sieve.with_possible_match(df, keys, key, name, _BITMAP_WORDS)


def sum_partition_counts(
    df: DataFrame, count_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` arrays that ``count_fn`` returns per partition, reducing each slice on the executors."""
    slice_offsets = np.append(np.arange(0, size, _COUNTS_PER_SLICE), size)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_fn(batches).astype(np.int64)
        if counts.any():
            yield pa.record_batch(
                {
                    "start": slice_offsets[:-1],
                    "counts": to_binary_array(counts, slice_offsets),
                }
            )

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            counts, offsets = flatten(batch["counts"], np.int64)
            for start, slice_counts in zip(
                batch["start"].to_pylist(), np.split(counts, offsets[1:-1])
            ):
                sums[start] = sums.get(start, 0) + slice_counts
        for start, slice_counts in sums.items():
            yield pa.record_batch(
                {"start": [start], "counts": [slice_counts.tobytes()]}
            )

    schema = "start long, counts binary"
    total = np.zeros(size, np.int64)
    for start, counts in (
        df.mapInArrow(count_partition, schema)
        .repartition("start")
        .mapInArrow(sum_slices, schema)
        .collect()
    ):
        total[start : start + _COUNTS_PER_SLICE] = np.frombuffer(counts, np.int64)
    return total
