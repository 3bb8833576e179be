"""Sales aggregates at the grains used by the reports.

Order lines are by far the largest table, so they are pre-aggregated by the join key before joining. A hot key,
such as a best seller or a wholesale order, is then shuffled as a few partial sums rather than as individual lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.functions.dates import month_start
from tillstone.functions.money import line_total
from tillstone.marketplace.lines import get_products_with_category
from tillstone.operators.checks import value_counts
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.shop import Shop


def aggregate_sales_by_key(order_items: DataFrame, key: str) -> DataFrame:
    """Aggregate ``revenue``, ``units`` and ``line_count`` per non-null ``key``. Spark prunes unused aggregates."""
    return (
        order_items.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.sum(line_total()).alias("revenue"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("line_count"),
        )
    )


def with_sales(df: DataFrame, shop: Shop, join_key: str) -> DataFrame:
    """Join orders or products to their sales totals on ``join_key``, dropping those without order lines."""
    return df.join(
        allow_skew_join_split(aggregate_sales_by_key(shop["order_items"], join_key)),
        join_key,
    )


def sales_by_category(product_sales: DataFrame, shop: Shop) -> DataFrame:
    """Roll up per-product ``line_count`` and ``revenue`` to ``category_name``."""
    return (
        get_products_with_category(shop)
        .join(allow_skew_join_split(product_sales), "product_id")
        .groupBy("category_name")
        .agg(F.sum("line_count").alias("line_count"), F.sum("revenue").alias("revenue"))
    )


def label_totals_with_names(
    totals: DataFrame, dimension_df: DataFrame, name_col: str
) -> DataFrame:
    """Join ``(id, total)`` rows to each of the id's names in ``dimension_df``, scaling totals by its row count."""
    join_key, total_col = totals.columns
    labelled_df = value_counts(dimension_df, [join_key, name_col]).join(
        allow_skew_join_split(totals), join_key
    )
    return labelled_df.select(
        join_key, name_col, (F.col(total_col) * F.col("row_count")).alias(total_col)
    )


def get_order_months(shop: Shop) -> DataFrame:
    """Return the ``row_count`` per ``order_id`` and ``month_start``, excluding orders with a null id or date."""
    dated_orders = shop["orders"].dropna(subset=["order_id", "order_date"])
    return value_counts(
        dated_orders.withColumn("month_start", month_start("order_date")),
        ["order_id", "month_start"],
    )


def get_distinct_order_categories(shop: Shop) -> DataFrame:
    """Return distinct pairs of ``order_id`` and non-null ``category_id``, reducing any order to a few rows."""
    product_categories = (
        shop["products"].select("product_id", "category_id").dropna().distinct()
    )
    return (
        shop["order_items"]
        .join(product_categories, "product_id")
        .select("order_id", "category_id")
        .distinct()
    )


def monthly_product_revenue(shop: Shop) -> DataFrame:
    """Aggregate ``revenue`` per ``month_start`` and non-null ``product_id``."""
    lines = (
        shop["order_items"]
        .filter(F.col("product_id").isNotNull())
        .join(get_order_months(shop), "order_id")
    )
    return lines.groupBy("month_start", "product_id").agg(
        F.sum(line_total() * F.col("row_count")).alias("revenue")
    )
