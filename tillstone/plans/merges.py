"""Upsert each order's latest change into the silver orders and verify the result."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.changes import ORDER_COLUMNS, get_latest_changes
from tillstone.marketplace.marks import LOAD_DELAY_DAYS, compute_high_water_marks
from tillstone.marketplace.refine import refine_orders
from tillstone.operators.frames import union_all
from tillstone.operators.merge import merge_into
from tillstone.plans.silver import ORDER_PARTITION_COLUMNS, SILVER_ORDERS, stored_orders
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)


def merge_changes(
    warehouse: Warehouse, changes: DataFrame, notes: CommitMetadata | None = None
) -> None:
    """Upsert a materialized result of ``get_latest_changes`` into the silver orders."""
    source = refine_orders(changes.select(*ORDER_COLUMNS))
    merge_into(
        warehouse, SILVER_ORDERS, source, "order_id", check_source=False, notes=notes
    )


def rewrite_order_month_partitions(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Merge the full change feed; return each month's row counts before and after, and whether it was rewritten."""
    snapshots = _union_before_and_after(
        *_merge_whole_feed(spark, source, warehouse), file=F.input_file_name()
    )
    counts_by_file = snapshots.groupBy(*ORDER_PARTITION_COLUMNS, "file").agg(
        *_count_rows_before_and_after()
    )
    return counts_by_file.groupBy(*ORDER_PARTITION_COLUMNS).agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.bool_or(F.col("before") != F.col("after")).alias("rewritten"),
    )


def merge_and_verify_orders(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    delay_days: int = LOAD_DELAY_DAYS,
) -> DataFrame:
    """Merge the full change feed and return reconciliation metrics.

    Counts rows and duplicate ids before and after the merge, and rows beyond the previous high-water marks.
    """
    before, after = _merge_whole_feed(spark, source, warehouse)
    marks = compute_high_water_marks(before)
    on_load_date = F.col("is_after") & (
        F.col("order_date") == marks.load_date(delay_days)
    )
    counts_by_id = (
        _union_before_and_after(before, after)
        .groupBy("order_id")
        .agg(
            *_count_rows_before_and_after(),
            F.count_if(on_load_date).alias("on_load_date")
        )
    )
    has_id = F.col("order_id").isNotNull()
    return counts_by_id.agg(
        null_to_zero(F.sum("before")).alias("rows_before"),
        null_to_zero(F.sum("after")).alias("rows_after"),
        F.count_if(has_id & (F.col("before") > 1)).alias("repeated_ids_before"),
        F.count_if(has_id & (F.col("after") > 1)).alias("repeated_ids_after"),
        null_to_zero(
            F.sum(F.when(F.col("order_id") > marks.max_order_id, F.col("after")))
        ).alias("rows_above_old_id"),
        null_to_zero(F.sum("on_load_date")).alias("rows_on_load_date"),
    )


def _merge_whole_feed(
    spark: SparkSession, source: ShopSource, target: WarehouseTarget
) -> tuple[DataFrame, DataFrame]:
    """Upsert each order's latest change and return the silver orders before and after the merge."""
    warehouse = open_warehouse(spark, target)
    shop = open_shop(spark, source)
    before, changes = run_concurrently(
        spark,
        [
            partial(stored_orders, warehouse, shop),
            partial(materialize, get_latest_changes(shop["order_updates"])),
        ],
    )
    merge_changes(warehouse, changes)
    return before, warehouse.read(SILVER_ORDERS)


def _union_before_and_after(
    before: DataFrame, after: DataFrame, **extra_columns: Column
) -> DataFrame:
    """Union two table snapshots, tagged with ``is_after``, so that a single aggregation can compare them."""
    snapshots = {False: before, True: after}
    return union_all(
        df.withColumns({"is_after": F.lit(is_after), **extra_columns})
        for is_after, df in snapshots.items()
    )


def _count_rows_before_and_after() -> list[Column]:
    return [
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    ]
