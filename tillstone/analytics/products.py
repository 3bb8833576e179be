"""Product sales, inventory and discount reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.money import percent, ratio
from tillstone.marketplace.lines import get_products_with_category
from tillstone.marketplace.marks import latest_order_date
from tillstone.marketplace.sales import (
    monthly_product_revenue,
    label_totals_with_names,
    aggregate_sales_by_key,
    with_sales,
)
from tillstone.operators.checks import get_distinct_keys, find_orphans, value_counts
from tillstone.operators.frames import allow_skew_join_split
from tillstone.operators.ordered import with_rank, with_running_total
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.shop import Shop, ShopSource, open_shop


def revenue_by_product(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Revenue per product, highest first."""
    return _rank_products(open_shop(spark, source), "revenue", "total_revenue")


def quantity_by_product(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return units sold per product, net of negative quantities, highest first."""
    return _rank_products(open_shop(spark, source), "units", "total_quantity")


def product_rank_in_category(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Rank product names by revenue within each category. Ties share a rank."""
    shop = open_shop(spark, source)
    product_sales = with_sales(get_products_with_category(shop), shop, "product_id")
    totals = product_sales.groupBy("category_name", "product_name").agg(
        F.sum("revenue").alias("revenue")
    )
    return with_rank(
        totals,
        "rank",
        "revenue",
        partition_by=["category_name"],
        spread_by=["product_name"],
    )


def top_products_by_month(
    spark: SparkSession, source: ShopSource, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each month, breaking ties by lowest product id."""
    totals = monthly_product_revenue(open_shop(spark, source)).filter(
        F.col("revenue").isNotNull()
    )
    # Spark applies the top-N limit per partition before the shuffle, so no task receives all of a month's products.
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("revenue"), "product_id")
    )
    return totals.select(
        "month_start", rank.alias("place"), "product_id", "revenue"
    ).filter(F.col("place") <= top_n)


def product_abc_classes(
    spark: SparkSession, source: ShopSource, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue as A, B or C by cumulative revenue share.

    A product qualifies for a class if the cumulative share of higher-ranked products is below that class's threshold.
    """
    sales = aggregate_sales_by_key(
        open_shop(spark, source)["order_items"], "product_id"
    )
    positive_sales = sales.filter(F.col("revenue") > 0).select("product_id", "revenue")
    cumulative = with_running_total(
        positive_sales, "so_far", F.col("revenue"), [F.desc("revenue"), "product_id"]
    )
    total = F.col("total")
    prior_sum = F.col("so_far") - F.col("revenue")
    abc_class = (
        F.when(prior_sum * 100 < total * a_percent, "A")
        .when(prior_sum * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return cumulative.withColumn(
        "total", cumulative.agg(F.sum("revenue")).scalar()
    ).select(
        "product_id",
        "revenue",
        ratio(F.col("so_far"), total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def products_never_sold(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return products with no order lines, with their stock valued at list price."""
    shop = open_shop(spark, source)
    stock_value = (F.col("stock_quantity") * F.col("price")).alias("stock_value")
    unsold = find_orphans(shop["products"], shop["order_items"], "product_id")
    return unsold.select(
        "product_id", "product_name", "seller_id", "stock_quantity", stock_value
    )


def stock_cover(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute days of stock cover per product from the last 30 days of sales, excluding cancelled orders."""
    shop, lookback_days = open_shop(spark, source), 30
    orders = shop["orders"]
    recent_orders = orders.filter(
        (F.col("order_date") > F.date_sub(latest_order_date(orders), lookback_days))
        & ~F.col("order_status").eqNullSafe(OrderStatus.CANCELLED)
    )
    lines = shop["order_items"].join(
        allow_skew_join_split(get_distinct_keys(recent_orders, "order_id")),
        "order_id",
        "left_semi",
    )
    recent_sales = aggregate_sales_by_key(lines, "product_id").filter(
        F.col("units") > 0
    )
    inventory = (
        shop["products"]
        .groupBy("product_id")
        .agg(F.max("stock_quantity").alias("stock_quantity"))
    )
    stock = F.col("stock_quantity")
    days_of_cover = F.when(stock <= 0, 0.0).otherwise(
        ratio(stock.cast("bigint") * lookback_days, F.col("units"))
    )
    return inventory.join(recent_sales, "product_id").select(
        "product_id",
        stock,
        F.col("units").alias("units_30d"),
        days_of_cover.alias("days_of_cover"),
    )


def category_discounts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each category's total and discounted line counts, and average and maximum percentage off list price."""
    shop = open_shop(spark, source)
    list_price = F.col("price")
    paid_price = F.col("price_at_purchase")
    sales = value_counts(
        shop["order_items"].filter(paid_price > 0), ["product_id", "price_at_purchase"]
    )
    listings = value_counts(
        get_products_with_category(shop).filter(list_price > 0),
        ["product_id", "category_name", "price"],
    )
    line_count = F.col("row_count") * F.col("listings")
    discount = percent(list_price - paid_price, list_price)
    return (
        sales.join(listings.withColumnRenamed("row_count", "listings"), "product_id")
        .groupBy("category_name")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(paid_price < list_price, line_count).otherwise(0)).alias(
                "discounted_lines"
            ),
            (F.sum(discount * line_count) / F.sum(line_count)).alias("avg_discount"),
            F.max(discount).alias("max_discount"),
        )
    )


def _rank_products(shop: Shop, measure: str, alias: str) -> DataFrame:
    totals = aggregate_sales_by_key(shop["order_items"], "product_id").select(
        "product_id", F.col(measure).alias(alias)
    )
    return label_totals_with_names(totals, shop["products"], "product_name").orderBy(
        F.desc_nulls_last(alias), "product_id"
    )
