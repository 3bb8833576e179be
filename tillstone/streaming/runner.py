"""Shared streaming utilities: the file source, checkpointing and exactly-once appends."""

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession,
    path: str | os.PathLike,
    table: str,
    max_bytes_per_batch: int = 64 * 2**30,
) -> DataFrame:
    """Stream Parquet files recursively from ``path``, using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_batch
    ).parquet(os.fspath(path))


def start_streaming_job(
    job: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent for retries.

    With a ``trigger_interval`` such as ``"1 minute"``, it keeps running; otherwise it processes available data and stops.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.location}/_streams/{job}")


def is_batch_committed(
    warehouse: Warehouse, table: str, job: str, batch_id: int
) -> bool:
    """Return whether a micro-batch is committed to the table, using the batch ID the job records with each write."""
    return warehouse.notes(table).get(job, -1) >= batch_id


def append_once(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    job: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Append a micro-batch unless it is already committed to the table."""
    if not is_batch_committed(warehouse, table, job, batch_id):
        warehouse.append(table, rows, partition_by=partition_by, notes={job: batch_id})
