"""Order line views joined to product, category and customer data, with one row per join match."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.marketplace.lines import (
    PURCHASE_COLUMNS,
    get_order_lines,
    get_lines_with_product,
)
from tillstone.marketplace.refine import refine_order_items
from tillstone.operators.frames import hint_shuffle_hash
from tillstone.sources.shop import ShopSource, open_shop

_PRODUCT_LINE_COLUMNS = [
    "order_id",
    "product_id",
    "product_name",
    "quantity",
    "price_at_purchase",
    "line_total",
]


def order_product_lines(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return order lines that match a product, with the product name and line total."""
    shop = open_shop(spark, source)
    return refine_order_items(get_lines_with_product(shop)).select(
        *_PRODUCT_LINE_COLUMNS
    )


def order_category_lines(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return order lines that match a product and a category, with both names and the line total."""
    shop = open_shop(spark, source)
    lines = get_lines_with_product(shop).join(shop["categories"], "category_id")
    return refine_order_items(lines).select(*_PRODUCT_LINE_COLUMNS, "category_name")


def order_customer_lines(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return categorised order lines with the customer id, including ids missing from the customers table."""
    shop = open_shop(spark, source)
    return get_order_lines(shop["orders"], shop).select(
        "order_id", "customer_id", *PURCHASE_COLUMNS
    )


def order_detail_full(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return categorised order lines with the customer's name and location."""
    shop = open_shop(spark, source)
    orders = shop["orders"].join(hint_shuffle_hash(shop["customers"]), "customer_id")
    return get_order_lines(orders, shop).select(
        "order_id", "customer_id", "name", "city", "state", *PURCHASE_COLUMNS
    )
