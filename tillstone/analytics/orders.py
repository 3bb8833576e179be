"""Order counts by status and customer, and order value metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import percent, ratio
from tillstone.marketplace.sales import aggregate_sales_by_key
from tillstone.operators.checks import value_counts
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.shop import Shop, ShopSource, open_shop

# Maps each output column of the status pivot to the status it counts.
PIVOT_COLUMNS = {
    "delivered_orders": OrderStatus.DELIVERED,
    "cancelled_orders": OrderStatus.CANCELLED,
    "pending_orders": OrderStatus.PENDING,
    "out_for_delivery_orders": OrderStatus.OUT_FOR_DELIVERY,
    "preparing_orders": OrderStatus.PREPARING,
}


def order_status_counts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count orders by raw status value, without normalising spelling variants."""
    return (
        open_shop(spark, source)["orders"]
        .groupBy("order_status")
        .agg(F.count("*").alias("order_count"))
    )


def order_status_pivot(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return a single row with the order count for each of the five main statuses."""
    count_aggs = [
        F.count_if(F.col("order_status") == status).alias(name)
        for name, status in PIVOT_COLUMNS.items()
    ]
    return open_shop(spark, source)["orders"].agg(*count_aggs)


def orders_per_customer(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the order count per customer id, highest first."""
    counts = (
        open_shop(spark, source)["orders"]
        .groupBy("customer_id")
        .agg(F.count("*").alias("order_count"))
    )
    return counts.orderBy(F.desc("order_count"), F.asc_nulls_last("customer_id"))


def cancellation_rate(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute the percentage of orders that were cancelled; null if there are no orders."""
    total = F.count("*")
    cancelled = F.count_if(F.col("order_status") == OrderStatus.CANCELLED)
    return open_shop(spark, source)["orders"].agg(
        total.alias("total_orders"),
        cancelled.alias("cancelled_orders"),
        percent(cancelled, total).alias("cancellation_rate"),
    )


def average_order_value(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute the mean revenue per order id, excluding orders with no lines or null revenue."""
    shop = open_shop(spark, source)
    return _compute_order_values(shop["orders"], shop).agg(
        ratio(F.sum("value"), F.count("value")).alias("avg_revenue")
    )


def completed_revenue(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the total revenue of delivered orders."""
    shop = open_shop(spark, source)
    delivered = shop["orders"].filter(F.col("order_status") == OrderStatus.DELIVERED)
    return _compute_order_values(delivered, shop).agg(F.sum("value").alias("revenue"))


def _compute_order_values(orders: DataFrame, shop: Shop) -> DataFrame:
    """Compute the total ``value`` of each order.

    Both sides are aggregated to one row per order id, so the join reuses their shuffles and cannot be skewed.
    """
    joined = value_counts(orders, ["order_id"]).join(
        aggregate_sales_by_key(shop["order_items"], "order_id"), "order_id"
    )
    return joined.select((F.col("revenue") * F.col("row_count")).alias("value"))
