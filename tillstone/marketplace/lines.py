"""Order lines enriched with product, category and order columns.

All joins are inner joins on non-null ids. Duplicate join keys multiply rows; nothing is silently deduplicated.
No broadcast is forced, since every table except categories grows with the business. Order lines are the streamed side
of shuffle hash joins, and Spark splits skewed partitions (such as a best seller's or a guest account's) at run time.
"""

from pyspark.sql import DataFrame

from tillstone.marketplace.refine import refine_order_items
from tillstone.operators.frames import hint_shuffle_hash
from tillstone.sources.shop import Shop

# The purchase details shown in every view that has customer columns.
PURCHASE_COLUMNS = [
    "product_id",
    "product_name",
    "category_name",
    "quantity",
    "line_total",
]


def get_products_with_category(shop: Shop) -> DataFrame:
    """Return products with their ``category_name``."""
    return shop["products"].join(shop["categories"], "category_id")


def get_lines_with_product(shop: Shop) -> DataFrame:
    """Return order lines with their product columns."""
    return shop["order_items"].join(hint_shuffle_hash(shop["products"]), "product_id")


def get_order_lines(orders: DataFrame, shop: Shop) -> DataFrame:
    """Return the lines of ``orders`` with product, category and line total.

    Orders are joined after products so that their columns are shuffled once per order instead of once per line. The
    wide total column is added after the joins.
    """
    lines = shop["order_items"].join(
        hint_shuffle_hash(get_products_with_category(shop)), "product_id"
    )
    return refine_order_items(lines.join(hint_shuffle_hash(orders), "order_id"))
