"""Seller performance reports. Each order line is attributed to the seller who lists its product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import line_total, null_to_zero, percent
from tillstone.marketplace.sales import label_totals_with_names, with_sales
from tillstone.operators.checks import get_distinct_keys
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop


def revenue_by_seller(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return revenue per seller, highest first."""
    shop = open_shop(spark, source)
    product_sales = with_sales(shop["products"], shop, "product_id")
    totals = product_sales.groupBy("seller_id").agg(
        F.sum("revenue").alias("total_revenue")
    )
    return label_totals_with_names(totals, shop["sellers"], "seller_name").orderBy(
        F.desc_nulls_last("total_revenue"), "seller_id"
    )


def seller_scorecard(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each seller's product, in-stock and order counts, cancellation rate and delivered revenue.

    Duplicate seller, product and order rows do not inflate the results. An order counts as cancelled or delivered
    if any of its rows has that status.
    """
    shop = open_shop(spark, source)
    listings = (
        shop["products"]
        .dropna(subset=["seller_id", "product_id"])
        .groupBy("seller_id", "product_id")
        .agg(F.bool_or(F.col("stock_quantity") > 0).alias("in_stock"))
    )
    product_counts = listings.groupBy("seller_id").agg(
        F.count("*").alias("products"), F.count_if("in_stock").alias("in_stock")
    )
    sellers = get_distinct_keys(shop["sellers"], "seller_id")
    return (
        sellers.join(product_counts, "seller_id", "left")
        .join(_aggregate_seller_sales(shop, listings), "seller_id", "left")
        .select(
            "seller_id",
            null_to_zero("products").alias("product_count"),
            null_to_zero("in_stock").alias("in_stock_count"),
            null_to_zero("orders").alias("order_count"),
            percent(F.col("cancelled"), F.col("orders")).alias("cancellation_rate"),
            null_to_zero("revenue").alias("delivered_revenue"),
        )
    )


def _aggregate_seller_sales(shop: Shop, listings: DataFrame) -> DataFrame:
    """Return each seller's distinct order counts (``orders``, ``cancelled``) and delivered ``revenue``.

    To limit join fan-out, revenue and the top product's order counts come from per-product totals, so a popular
    product yields one row per seller who lists it. Only orders without the seller's top product are counted row by row.
    """
    status_flags = (
        shop["orders"]
        .groupBy("order_id")
        .agg(
            F.bool_or(F.col("order_status") == OrderStatus.CANCELLED).alias(
                "is_cancelled"
            ),
            F.bool_or(F.col("order_status") == OrderStatus.DELIVERED).alias(
                "is_delivered"
            ),
        )
    )
    lines = allow_skew_join_split(
        shop["order_items"].join(allow_skew_join_split(status_flags), "order_id")
    )
    delivered_revenue = F.sum(F.when(F.col("is_delivered"), line_total())).alias(
        "revenue"
    )
    order_products = materialize(
        lines.groupBy("order_id", "product_id", "is_cancelled").agg(delivered_revenue)
    )

    count_aggs = [
        F.count("*").alias("orders"),
        F.count_if("is_cancelled").alias("cancelled"),
    ]
    product_totals = order_products.groupBy("product_id").agg(
        *count_aggs, F.sum("revenue").alias("revenue")
    )
    top_product = F.max(
        F.struct("orders", "cancelled", F.col("product_id").alias("best_seller"))
    ).alias("best")
    per_seller = listings.join(
        allow_skew_join_split(product_totals), "product_id"
    ).groupBy("seller_id")
    per_seller = materialize(
        per_seller.agg(top_product, F.sum("revenue").alias("revenue")).select(
            "seller_id", "best.*", "revenue"
        )
    )

    seller_listings = listings.join(
        per_seller.select("seller_id", "best_seller"), "seller_id"
    )
    remaining_orders = (
        order_products.join(
            seller_listings.filter(F.col("product_id") != F.col("best_seller")),
            "product_id",
        )
        .select(
            "seller_id",
            "order_id",
            "is_cancelled",
            F.col("best_seller").alias("product_id"),
        )
        .distinct()
        .join(order_products, ["order_id", "product_id"], "left_anti")
    )
    subtotals = per_seller.unionByName(
        remaining_orders.groupBy("seller_id").agg(*count_aggs), allowMissingColumns=True
    )
    return subtotals.groupBy("seller_id").agg(
        *[F.sum(name).alias(name) for name in ("orders", "cancelled", "revenue")]
    )
