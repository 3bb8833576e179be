"""Approximate dashboard metrics computed with mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import month_start
from tillstone.marketplace.sales import (
    get_order_months,
    get_distinct_order_categories,
    with_sales,
)
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop

# 2^14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_monthly_buyers(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate distinct buyers per category and month, merging the monthly sketches for year-to-date counts."""
    shop = open_shop(spark, source)
    orders = shop["orders"].select(
        "order_id", "customer_id", month_start("order_date").alias("month_start")
    )
    sketches = (
        get_distinct_order_categories(shop)
        .join(orders.dropna().distinct(), "order_id")
        .groupBy("category_id", "month_start")
        .agg(F.hll_sketch_agg("customer_id", DISTINCT_PRECISION).alias("sketch"))
    )
    ytd_window = Window.partitionBy("category_id", F.year("month_start")).orderBy(
        "month_start"
    )
    return sketches.select(
        "category_id",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(ytd_window)).alias(
            "buyers_ytd"
        ),
    )


def approx_order_value_quantiles(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Estimate each month's median, 90th and 99th percentile order value. Each result is an observed order value."""
    shop = open_shop(spark, source)
    orders = with_sales(get_order_months(shop), shop, "order_id")
    values = materialize(
        orders.select(
            "month_start", (F.col("revenue") * F.col("row_count")).alias("value")
        ).dropna()
    )

    # The sketch uses floating point, so a second pass maps its estimates back to exact decimal amounts.
    double_value = F.col("value").cast("double")
    estimates = F.percentile_approx(
        double_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    thresholds = values.groupBy("month_start").agg(estimates.alias("cuts"))
    quantile_aggs = [
        F.min(F.when(double_value >= F.col("cuts")[i], F.col("value"))).alias(name)
        for i, name in enumerate(QUANTILES)
    ]
    with_thresholds = allow_skew_join_split(
        values.join(allow_skew_join_split(thresholds), "month_start")
    )
    return with_thresholds.groupBy("month_start").agg(
        F.count("*").alias("order_count"), *quantile_aggs
    )


def approx_frequent_products(
    spark: SparkSession, source: ShopSource, min_share: float = 0.005
) -> DataFrame:
    """Return products that appear on at least ``min_share`` of all order lines, without counting every product.

    A heavy-hitter sketch finds a few hundred candidates with no false negatives; only those are counted exactly.
    """
    lines = open_shop(spark, source)["order_items"].select("product_id").dropna()
    candidates = lines.freqItems(["product_id"], support=min_share / 2).first()[0]
    candidate_lines = lines.filter(F.col("product_id").isin(candidates))
    counts = candidate_lines.groupBy("product_id").agg(F.count("*").alias("line_count"))
    return counts.filter(
        F.col("line_count") >= lines.agg(F.count("*") * min_share).scalar()
    )
