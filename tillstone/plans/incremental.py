"""Incremental loads that add orders beyond the high-water marks."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.changes import (
    CHANGE_SORT_COLUMNS,
    ORDER_COLUMNS,
    get_latest_changes,
)
from tillstone.marketplace.marks import (
    LOAD_DELAY_DAYS,
    HighWaterMarks,
    latest_order_date,
    compute_high_water_marks,
)
from tillstone.marketplace.refine import refine_orders
from tillstone.operators.checks import (
    get_distinct_keys,
    require_row_count,
    with_parent_flag,
)
from tillstone.operators.merge import merge_into, replace_keys
from tillstone.operators.ordered import with_row_number
from tillstone.plans.silver import SILVER_ORDERS, stored_orders
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)

HELD_ORDERS = "held_orders"


def prepare_new_orders(
    marks: HighWaterMarks,
    incoming: DataFrame,
    *,
    delay_days: int = LOAD_DELAY_DAYS,
    as_completed: bool = False,
) -> DataFrame:
    """Convert orders from an external system into a silver batch above the high-water marks.

    Orders are sorted by source id, assigned consecutive ids above the maximum stored id, and dated ``delay_days``
    after the latest stored order. ``as_completed`` flags them as completed regardless of status.
    The batch is materialized, so merging it is idempotent.
    """
    sort_columns = [
        F.asc_nulls_last(column)
        for column in ("order_id", "customer_id", "order_status")
    ]
    rekeyed = with_row_number(incoming, "place", sort_columns).withColumns(
        {
            "order_id": null_to_zero(marks.max_order_id) + F.col("place"),
            "order_date": marks.load_date(delay_days),
        }
    )
    batch = refine_orders(rekeyed.select(*ORDER_COLUMNS))
    return materialize(
        batch.withColumn("is_completed", F.lit(1)) if as_completed else batch
    )


def load_new_orders(
    warehouse: Warehouse,
    incoming: DataFrame,
    *,
    delay_days: int = LOAD_DELAY_DAYS,
    as_completed: bool = False,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Assign ids and dates to ``incoming``, merge it into the silver orders and return the updated table.

    Fails unless the table grew by exactly the batch size and every new row has a unique id. Only ids above the
    previous high-water mark are shuffled for this check.
    """
    marks = compute_high_water_marks(warehouse.read(SILVER_ORDERS))
    batch = prepare_new_orders(
        marks, incoming, delay_days=delay_days, as_completed=as_completed
    )
    merged = merge_into(
        warehouse, SILVER_ORDERS, batch, "order_id", check_source=False, notes=notes
    )
    new_ids = get_distinct_keys(
        merged.filter(F.col("order_id") > null_to_zero(marks.max_order_id)), "order_id"
    )
    batch_count, total_count, new_id_count = run_concurrently(
        warehouse.spark, [batch.count, merged.count, new_ids.count]
    )
    require_row_count(SILVER_ORDERS, marks.row_count + batch_count, total_count)
    require_row_count(f"new ids of {SILVER_ORDERS}", batch_count, new_id_count)
    return merged


def append_orders_after_high_water_mark(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Append the change feed's new orders dated after the high-water mark and return every order's ``outcome``.

    A date-based load cannot pick up late-arriving or undated orders, so they are saved to a holding table instead.
    """
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    existing = stored_orders(warehouse, shop)
    outcome = (
        F.when(F.col("is_known"), "known")
        .when(F.col("order_date").isNull(), "undated")
        .when(F.col("order_date") <= latest_order_date(existing), "late")
        .otherwise("appended")
    )
    incoming = with_parent_flag(
        get_latest_changes(shop["order_updates"]), existing, "order_id", "is_known"
    )
    classified = materialize(incoming.select(*ORDER_COLUMNS, outcome.alias("outcome")))
    new_orders = refine_orders(
        classified.filter(F.col("outcome") == "appended").drop("outcome")
    )
    run_concurrently(
        spark,
        [
            partial(warehouse.append, SILVER_ORDERS, new_orders),
            partial(_record_held_orders, warehouse, classified),
        ],
    )
    return classified


def assign_order_ids(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Assign consecutive ids above the current maximum to change feed orders without one, in chronological order."""
    shop = open_shop(spark, source)
    updates = shop["order_updates"]
    existing_ids = (
        shop["orders"].select("order_id").unionByName(updates.select("order_id"))
    )
    max_id = existing_ids.agg(null_to_zero(F.max("order_id"))).scalar()
    orders_without_id = (
        updates.filter(F.col("order_id").isNull())
        .drop("order_id", "batch_no")
        .distinct()
    )
    numbered = with_row_number(orders_without_id, "place", CHANGE_SORT_COLUMNS)
    return numbered.withColumn("order_id", max_id + F.col("place")).select(
        "update_id", *ORDER_COLUMNS
    )


def _record_held_orders(warehouse: Warehouse, judged: DataFrame) -> None:
    """Record late and undated orders. Orders held by earlier loads remain until they reappear in the change feed."""
    held_orders = judged.filter(F.col("outcome").isin("late", "undated"))
    if warehouse.exists(HELD_ORDERS):
        replace_keys(warehouse, HELD_ORDERS, judged, held_orders, "order_id")
    else:
        warehouse.overwrite(HELD_ORDERS, held_orders)
