"""Incremental batch loading of the change feed, with a durable merge log for resuming interrupted loads."""

import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.marketplace.changes import get_latest_changes
from tillstone.operators.frames import create_single_row_df
from tillstone.plans.merges import merge_changes
from tillstone.plans.silver import SILVER_ORDERS, stored_orders
from tillstone.session import run_concurrently
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import Warehouse, WarehouseTarget, open_warehouse

log = logging.getLogger(__name__)

MERGE_LOG = "orders_merge_log"
STAGED_CHANGES = "staged_order_changes"
REJECTED_UPDATES = "rejected_order_updates"


@dataclass(frozen=True)
class BatchStats:
    """Counts for one batch: total rows, rows rejected for a null order id, and distinct orders."""

    batch_no: int = 0
    received_rows: int = 0
    refused_rows: int = 0
    orders: int = 0


def merge_pending_batches(
    warehouse: Warehouse, updates: DataFrame, stop_after: int | None = None
) -> DataFrame:
    """Merge the batches not yet in the merge log, oldest first, and return the log.

    Each merge is committed together with the stats for its log entry. If a run stops before writing the entry, the
    next run recovers it from those stats, so no batch is skipped, reapplied or miscounted. Updates with a null
    order id go to a reject table. ``stop_after`` limits the number of batches merged in this run.

    The log is tied to one load of the silver orders. A reload resets it, and all batches are merged again.
    """
    export_metadata = {"export_id": warehouse.notes(SILVER_ORDERS).get("export_id")}
    if (
        not warehouse.exists(MERGE_LOG)
        or warehouse.notes(MERGE_LOG).get("export_id") != export_metadata["export_id"]
    ):
        log.info("starting a new %s for this load of %s", MERGE_LOG, SILVER_ORDERS)
        warehouse.overwrite(
            MERGE_LOG,
            _build_log_entry(warehouse.spark, BatchStats(), 0, 0).limit(0),
            notes=export_metadata,
        )
    target_row_count = _log_last_merge(warehouse)

    batches = _get_pending_batches(updates, warehouse.read(MERGE_LOG))[:stop_after]
    if batches:
        _stage_batches(warehouse, updates, [batch.batch_no for batch in batches])
    for batch in batches:
        changes = warehouse.read(STAGED_CHANGES, [{"batch_no": batch.batch_no}])
        merge_changes(
            warehouse,
            changes,
            notes={"batch": asdict(batch), "rows_before_batch": target_row_count},
        )
        target_row_count = _log_last_merge(warehouse)
        log.info(
            "merged batch %s; %s has %s rows",
            batch.batch_no,
            SILVER_ORDERS,
            target_row_count,
        )
    return warehouse.read(MERGE_LOG)


def orders_merge_log(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Merge pending change feed batches into the silver orders and return the merge log."""
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    stored_orders(warehouse, shop)
    return merge_pending_batches(warehouse, shop["order_updates"], stop_after).orderBy(
        "batch_no"
    )


def upsert_orders(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Upsert each change feed batch into the silver orders and return the table. Later batches take precedence."""
    warehouse = open_warehouse(spark, warehouse)
    orders_merge_log(spark, source, warehouse)
    return warehouse.read(SILVER_ORDERS)


def _get_pending_batches(updates: DataFrame, merge_log: DataFrame) -> list[BatchStats]:
    merged_batch_nos = [row.batch_no for row in merge_log.select("batch_no").collect()]
    batch_counts = (
        updates.filter(~F.col("batch_no").isin(merged_batch_nos))
        .groupBy("batch_no")
        .agg(
            F.count("*"),
            F.count_if(F.col("order_id").isNull()),
            F.count_distinct("order_id"),
        )
    )
    return [BatchStats(*row) for row in sorted(batch_counts.collect())]


def _stage_batches(
    warehouse: Warehouse, updates: DataFrame, batch_nos: list[int]
) -> None:
    """Write valid changes and rejects for all given batches up front, to avoid rescanning the feed per batch."""
    pending = updates.filter(F.col("batch_no").isin(batch_nos))
    changes = get_latest_changes(pending, per=["batch_no"])
    rejects = pending.filter(F.col("order_id").isNull())
    partitions = [{"batch_no": batch_no} for batch_no in batch_nos]
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.overwrite, STAGED_CHANGES, changes, partition_by=["batch_no"]
            ),
            partial(
                warehouse.replace_partitions,
                REJECTED_UPDATES,
                rejects,
                partitions,
                partition_by=["batch_no"],
            ),
        ],
    )


def _log_last_merge(warehouse: Warehouse) -> int:
    """Log the most recently merged batch if it is not logged yet, and return the silver orders row count."""
    row_count = warehouse.read(SILVER_ORDERS).count()
    commit_metadata = warehouse.notes(SILVER_ORDERS)
    if "batch" in commit_metadata and commit_metadata["batch"] != warehouse.notes(
        MERGE_LOG
    ).get("batch"):
        entry = _build_log_entry(
            warehouse.spark,
            BatchStats(**commit_metadata["batch"]),
            commit_metadata["rows_before_batch"],
            row_count,
        )
        warehouse.append(MERGE_LOG, entry, notes={"batch": commit_metadata["batch"]})
    return row_count


def _build_log_entry(
    spark: SparkSession, batch: BatchStats, rows_before: int, rows_after: int
) -> DataFrame:
    inserted_count = rows_after - rows_before
    counts = {
        "received_rows": batch.received_rows,
        "refused_rows": batch.refused_rows,
        "inserted_orders": inserted_count,
        "updated_orders": batch.orders - inserted_count,
        "target_rows": rows_after,
    }
    bigint_counts = {
        name: F.lit(count).cast("bigint") for name, count in counts.items()
    }
    return create_single_row_df(spark, {"batch_no": batch.batch_no, **bigint_counts})
