"""Build the gold layer tables that back the dashboards."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.dates import order_month_columns
from tillstone.marketplace.changes import get_latest_changes
from tillstone.marketplace.lines import PURCHASE_COLUMNS, get_order_lines
from tillstone.marketplace.sales import sales_by_category, aggregate_sales_by_key
from tillstone.operators.frames import hint_shuffle_hash
from tillstone.operators.merge import replace_keys
from tillstone.operators.sieve import split_by_possible_match
from tillstone.operators.tasks import limit_task_size
from tillstone.plans.merges import merge_changes
from tillstone.plans.silver import ORDER_PARTITION_COLUMNS, SILVER_ORDERS, stored_orders
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)

CATEGORY_REVENUE = "gold_category_revenue"
ORDER_DETAILS = "gold_customer_orders_details"


def store_category_revenue(
    warehouse: Warehouse, shop: Shop, notes: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite the category revenue table and return its stored rows."""
    category_sales = sales_by_category(
        aggregate_sales_by_key(shop["order_items"], "product_id"), shop
    )
    return warehouse.overwrite(
        CATEGORY_REVENUE, category_sales.select("category_name", "revenue"), notes=notes
    )


def store_order_details(
    warehouse: Warehouse, shop: Shop, notes: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite the order details table, partitioned by order month like the silver orders.

    This table has the widest rows, so the join tasks write them without another shuffle, clustered by order.
    The task count scales with the number of order lines so that each task can sort its partition in memory.
    """
    details = _build_order_details(shop["orders"], shop).sortWithinPartitions(
        *ORDER_PARTITION_COLUMNS, "order_id"
    )
    with limit_task_size(details.sparkSession, shop["order_items"].count()):
        return warehouse.overwrite(
            ORDER_DETAILS,
            details,
            partition_by=ORDER_PARTITION_COLUMNS,
            notes=notes,
            gather=False,
        )


def refresh_order_details(
    warehouse: Warehouse, shop: Shop, changed_orders: DataFrame
) -> DataFrame:
    """Rebuild the order details for ``changed_orders`` from the silver orders and return the full table.

    Only the changed orders are rejoined, and only the month partitions that contained them are rewritten.
    """
    orders = warehouse.read(SILVER_ORDERS).join(changed_orders, "order_id", "left_semi")
    candidate_items, _ = split_by_possible_match(
        shop["order_items"], changed_orders, "order_id"
    )
    details = _build_order_details(
        orders,
        shop.replacing(
            order_items=candidate_items.join(changed_orders, "order_id", "left_semi")
        ),
    )
    return replace_keys(warehouse, ORDER_DETAILS, changed_orders, details, "order_id")


def gold_category_revenue(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish revenue per category name. The orders table is not joined, so cancelled orders are included."""
    return store_category_revenue(
        open_warehouse(spark, warehouse), open_shop(spark, source)
    )


def gold_customer_orders_details(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish every order line with its customer, order, product and category; report the stored row count."""
    warehouse = open_warehouse(spark, warehouse)
    details = store_order_details(warehouse, open_shop(spark, source))
    warehouse.overwrite(
        "report_order_details_rows", details.agg(F.count("*").alias("row_count"))
    )
    return details.drop(*ORDER_PARTITION_COLUMNS)


def refresh_gold_after_merge(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Merge the order changes into silver and incrementally refresh the gold order details."""
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    setup_steps = [
        partial(materialize, get_latest_changes(shop["order_updates"])),
        partial(_seed_tables, warehouse, shop),
    ]
    changes = run_concurrently(spark, setup_steps)[0]
    merge_changes(warehouse, changes)
    return refresh_order_details(warehouse, shop, changes).drop(
        *ORDER_PARTITION_COLUMNS
    )


def _seed_tables(warehouse: Warehouse, shop: Shop) -> None:
    """Create the silver orders and gold order details tables if they do not exist."""
    orders = stored_orders(warehouse, shop)
    if not warehouse.exists(ORDER_DETAILS):
        store_order_details(warehouse, shop.replacing(orders=orders))


def _build_order_details(orders: DataFrame, shop: Shop) -> DataFrame:
    order_lines = get_order_lines(
        orders.join(hint_shuffle_hash(shop["customers"]), "customer_id"), shop
    )
    details = order_lines.select(
        "customer_id",
        "name",
        "order_id",
        "order_date",
        "order_status",
        *PURCHASE_COLUMNS
    )
    return details.withColumns(order_month_columns())
