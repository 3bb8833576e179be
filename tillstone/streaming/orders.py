"""Streaming jobs over the order change feed: order upserts, hourly status counts and fulfilment tracking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.dates import hour_start, hours_between, week_start
from tillstone.marketplace.changes import CHANGE_SORT_COLUMNS, get_latest_changes
from tillstone.operators.merge import list_partitions
from tillstone.plans.merges import merge_changes
from tillstone.plans.silver import SILVER_ORDERS
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.scratch import materialized
from tillstone.sources.warehouse import Partition, Warehouse
from tillstone.streaming.runner import (
    append_once,
    is_batch_committed,
    start_streaming_job,
)

APPLIED_CHANGES = "applied_order_changes"
SEEN_CHANGES = "seen_order_changes"
HOURLY_STATUS_COUNTS = "hourly_status_counts"
ORDER_PROGRESS = "order_progress"

OVERDUE_AFTER_HOURS = 72

# Per-order state is partitioned into ID ranges of this size. IDs increase over time, so a micro-batch touches few.
IDS_PER_RANGE = 2**20


def upsert_orders(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest change into the silver orders table, regardless of arrival order.

    A state table stores the last change applied per order, so late or duplicate changes never overwrite newer ones.
    It is written after the merge: if the job fails in between, the retry repeats the same idempotent merge.
    If silver orders were reloaded from an export, all the stored changes are reapplied.
    """
    job, spark = "upsert_orders", warehouse.spark

    def reapply_changes_if_reloaded() -> None:
        if warehouse.exists(APPLIED_CHANGES) and job not in warehouse.notes(
            SILVER_ORDERS
        ):
            merge_changes(warehouse, warehouse.read(APPLIED_CHANGES), notes={job: True})

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reapply_changes_if_reloaded()
        with materialized(
            spark, get_latest_changes(batch_df).withColumn("id_range", _id_range())
        ) as changes:
            partitions, applied = _read_affected_ranges(
                warehouse, APPLIED_CHANGES, changes
            )
            with materialized(
                spark, _drop_stale_changes(changes, applied)
            ) as new_changes:
                merge_changes(warehouse, new_changes, notes={job: True})
                latest = new_changes.unionByName(
                    applied.join(new_changes, "order_id", "left_anti")
                )
                warehouse.replace_partitions(
                    APPLIED_CHANGES, latest, partitions, partition_by=["id_range"]
                )

    reapply_changes_if_reloaded()
    return start_streaming_job(job, updates, warehouse, process_batch, every)


def count_hourly_statuses(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain deduplicated change counts by event-time hour and order status.

    Duplicates can arrive arbitrarily late, so update IDs cannot expire. To avoid unbounded streaming state, they are
    stored in a table partitioned by event week. A duplicate falls in the same week as its original, so each
    micro-batch is deduplicated against only the weeks it touches before being added to the counts.
    """
    job = "count_hourly_statuses"
    hour = hour_start("changed_at").alias("hour_start")
    week = week_start("changed_at").alias("week")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(warehouse.spark, batch_df.distinct()) as changes:
            # Write the IDs last so that a retried batch is not deduplicated against itself.
            if not is_batch_committed(warehouse, HOURLY_STATUS_COUNTS, job, batch_id):
                counts = _accumulate_hourly_counts(
                    _drop_seen_changes(changes, warehouse), warehouse
                )
                warehouse.overwrite(HOURLY_STATUS_COUNTS, counts, notes={job: batch_id})
            update_ids = changes.select("update_id", "week")
            append_once(
                warehouse,
                SEEN_CHANGES,
                update_ids,
                job,
                batch_id,
                partition_by=["week"],
            )

    return start_streaming_job(
        job,
        updates.select("update_id", hour, "order_status", week),
        warehouse,
        process_batch,
        every,
    )


def track_fulfilment(
    updates: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of each order's earliest event time and its first delivery or cancellation.

    Both are minimums, so each micro-batch is merged into the stored progress by reapplying ``min``. This makes
    the update idempotent and independent of arrival order.
    """
    is_closed = F.col("order_status").isin(OrderStatus.DELIVERED, OrderStatus.CANCELLED)
    batch_aggs = [
        F.min("changed_at").alias("opened_at"),
        F.min(F.when(is_closed, F.struct(*CHANGE_SORT_COLUMNS, "order_status"))).alias(
            "closing"
        ),
        F.max("changed_at").alias("latest_change"),
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with materialized(
            warehouse.spark, batch_df.groupBy("order_id").agg(*batch_aggs)
        ) as summary:
            max_event_time = F.greatest(
                F.max("latest_change"), _get_max_event_time(warehouse)
            )
            notes = {
                "latest_change": summary.agg(max_event_time.cast("string")).first()[0]
            }
            incoming = (
                summary.dropna(subset=["order_id"])
                .drop("latest_change")
                .withColumn("id_range", _id_range())
            )
            partitions, existing = _read_affected_ranges(
                warehouse, ORDER_PROGRESS, incoming
            )
            min_aggs = [
                F.min(column).alias(column) for column in ("opened_at", "closing")
            ]
            progress = (
                incoming.unionByName(existing)
                .groupBy("order_id", "id_range")
                .agg(*min_aggs)
            )
            warehouse.replace_partitions(
                ORDER_PROGRESS,
                progress,
                partitions,
                partition_by=["id_range"],
                notes=notes,
            )

    return start_streaming_job(
        "track_fulfilment", updates, warehouse, process_batch, every
    )


def get_order_fulfilment(
    warehouse: Warehouse, overdue_after_hours: int = OVERDUE_AFTER_HOURS
) -> DataFrame:
    """Return each tracked order's ``outcome``: delivered, cancelled, open, or overdue as of the latest event time."""
    closed_at = F.col("closing.changed_at")
    outcome = (
        F.when(closed_at.isNotNull(), F.lower("closing.order_status"))
        .when(
            hours_between(F.col("opened_at"), _get_max_event_time(warehouse))
            > overdue_after_hours,
            "overdue",
        )
        .otherwise("open")
    )
    return warehouse.read(ORDER_PROGRESS).select(
        "order_id",
        "opened_at",
        closed_at.alias("closed_at"),
        hours_between(F.col("opened_at"), closed_at).alias("hours_open"),
        outcome.alias("outcome"),
    )


def _id_range() -> Column:
    return F.expr(f"order_id div {IDS_PER_RANGE}")


def _read_affected_ranges(
    warehouse: Warehouse, table: str, batch_df: DataFrame
) -> tuple[list[Partition], DataFrame]:
    """Return the ID range partitions affected by a micro-batch and the rows stored in them."""
    partitions = list_partitions(batch_df, ["id_range"])
    return partitions, (
        warehouse.read(table, partitions)
        if warehouse.exists(table)
        else batch_df.limit(0)
    )


def _drop_stale_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    sort_key = F.struct(*CHANGE_SORT_COLUMNS)
    is_stale = (F.col("order_id") == F.col("applied_to")) & (sort_key <= F.col("stamp"))
    return changes.join(
        applied.select("order_id", sort_key).toDF("applied_to", "stamp"),
        is_stale,
        "left_anti",
    )


def _drop_seen_changes(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    if not warehouse.exists(SEEN_CHANGES):
        return changes
    seen_ids = warehouse.read(SEEN_CHANGES, list_partitions(changes, ["week"]))
    return changes.join(
        seen_ids.join(changes, "update_id", "left_semi"), "update_id", "left_anti"
    )


def _accumulate_hourly_counts(changes: DataFrame, warehouse: Warehouse) -> DataFrame:
    counts = changes.select(
        "hour_start", "order_status", F.lit(1).alias("change_count")
    )
    if warehouse.exists(HOURLY_STATUS_COUNTS):
        counts = counts.unionByName(warehouse.read(HOURLY_STATUS_COUNTS))
    return counts.groupBy("hour_start", "order_status").agg(
        F.sum("change_count").alias("change_count")
    )


def _get_max_event_time(warehouse: Warehouse) -> Column:
    """Return the latest event time seen so far, including changes with a null order ID."""
    return F.lit(warehouse.notes(ORDER_PROGRESS).get("latest_change")).cast(
        "timestamp_ntz"
    )
