"""Market basket analysis. A basket is the set of distinct products in an order, with no size limit."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import ratio
from tillstone.operators.baskets import Baskets, find_frequent_pairs
from tillstone.operators.checks import value_counts
from tillstone.operators.itemsets import find_frequent_itemsets
from tillstone.operators.pagerank import basket_pagerank
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop


def basket_pairs(
    spark: SparkSession, source: ShopSource, min_orders: int = 3
) -> DataFrame:
    """Return the product pairs that occur in at least ``min_orders`` baskets, with their lift."""
    baskets = _load_baskets(spark, source)
    confidence = ratio(F.col("baskets"), F.col("item_baskets"))
    return find_frequent_pairs(baskets, min_orders).select(
        F.col("item").alias("product_a"),
        F.col("other").alias("product_b"),
        F.col("baskets").alias("pair_orders"),
        F.col("item_baskets").alias("orders_a"),
        F.col("other_baskets").alias("orders_b"),
        ratio(confidence * baskets.count, F.col("other_baskets")).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    source: ShopSource,
    min_orders: int = 5,
    min_support: float = 0.0001,
    max_size: int = 4,
) -> DataFrame:
    """Return frequent itemsets (bundle candidates) that meet both ``min_orders`` and the ``min_support`` fraction."""
    items = (
        open_shop(spark, source)["order_items"]
        .select("order_id", "product_id")
        .dropna()
    )
    total_orders = items.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * total_orders))
    # Prune infrequent products first: an itemset cannot be more frequent than its least frequent product.
    frequent_products = materialize(
        value_counts(items, ["product_id"]).filter(F.col("row_count") >= min_count)
    )
    baskets = Baskets.of(
        items.join(frequent_products, "product_id", "left_semi"),
        basket="order_id",
        item="product_id",
    )
    return find_frequent_itemsets(baskets, min_count, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        ratio(F.col("baskets"), F.lit(total_orders)).alias("support"),
    )


def copurchase_centrality(
    spark: SparkSession, source: ShopSource, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by the number of shared orders."""
    return basket_pagerank(
        _load_baskets(spark, source), iterations, damping
    ).withColumnRenamed("item", "product_id")


def _load_baskets(spark: SparkSession, source: ShopSource) -> Baskets:
    return Baskets.of(
        open_shop(spark, source)["order_items"], basket="order_id", item="product_id"
    )
