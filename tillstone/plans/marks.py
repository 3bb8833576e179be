"""Inspect the high-water marks and latest orders before and after an incremental load."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.marks import latest_order_date
from tillstone.marketplace.refine import refined
from tillstone.sources.shop import ShopSource, open_shop


def high_water_mark(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return one row with the latest order date, maximum order id, total row count and row count on that date."""
    orders = open_shop(spark, source)["orders"]
    daily_stats = orders.groupBy("order_date").agg(
        F.max("order_id").alias("max_order_id"), F.count("*").alias("rows")
    )
    return daily_stats.agg(
        F.max("order_date").alias("latest_order_date"),
        F.max("max_order_id").alias("max_order_id"),
        null_to_zero(F.sum("rows")).alias("order_rows"),
        null_to_zero(F.max_by("rows", "order_date")).alias("rows_on_latest_date"),
    )


def orders_on_date(
    spark: SparkSession, source: ShopSource, date: datetime.date | str | None = None
) -> DataFrame:
    """Return the silver orders on ``date`` (default: the latest order date), for verifying a load."""
    orders = refined(open_shop(spark, source), "orders")
    target_date = (
        latest_order_date(orders) if date is None else F.lit(date).cast("date")
    )
    # Stored orders are partitioned by month, so filtering on the month enables partition pruning.
    partition_filter = (F.col("order_year") == F.year(target_date)) & (
        F.col("order_month") == F.month(target_date)
    )
    return orders.filter(partition_filter & (F.col("order_date") == target_date))


def orders_from_id(
    spark: SparkSession, source: ShopSource, first_id: int | None = None
) -> DataFrame:
    """Return the silver orders with an id of at least ``first_id`` (default: the minimum id on the latest date).

    Ids increase over time, so rows in this range with earlier dates were backdated and a date-based load misses them.
    """
    orders = refined(open_shop(spark, source), "orders")
    if first_id is None:
        lower_bound = orders_on_date(spark, source).agg(F.min("order_id")).scalar()
    else:
        lower_bound = F.lit(first_id)
    return orders.filter(F.col("order_id") >= lower_bound)
