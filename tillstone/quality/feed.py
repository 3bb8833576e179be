"""Pre-merge checks for the order change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.changes import (
    CHANGE_SORT_COLUMNS,
    ORDER_COLUMNS,
    get_latest_changes,
)
from tillstone.operators.checks import get_distinct_keys, value_counts
from tillstone.sources.shop import ShopSource, open_shop


def find_merge_source_conflicts(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find order ids with multiple rows in one batch, which a strict merge would reject.

    ``versions`` is 1 if the rows have identical order values. ``matches_target`` is true if the id already exists in
    the target when the batch is merged.
    """
    shop = open_shop(spark, source)
    per_batch = (
        shop["order_updates"]
        .filter(F.col("order_id").isNotNull())
        .groupBy("batch_no", *ORDER_COLUMNS)
        .count()
        .groupBy("batch_no", "order_id")
        .agg(F.sum("count").alias("source_rows"), F.count("*").alias("versions"))
    )
    # After aggregation, each order has at most one row per batch, so window partitions stay small.
    seen_before = F.col("batch_no") > F.min("batch_no").over(
        Window.partitionBy("order_id")
    )
    conflicts = per_batch.withColumn("seen_before", seen_before).filter(
        F.col("source_rows") > 1
    )
    target_keys = get_distinct_keys(shop["orders"], "order_id").withColumn(
        "stored", F.lit(True)
    )
    matches_target = F.col("seen_before") | F.col("stored").isNotNull()
    return conflicts.join(target_keys, "order_id", "left").select(
        *per_batch.columns, matches_target.alias("matches_target")
    )


def feed_delivery_report(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count, per batch, the redelivered rows and the orders that have a newer change in an earlier batch.

    Merging in batch order reverts those ``stale_orders`` to an outdated state; merging by event time does not.
    """
    changes = value_counts(
        open_shop(spark, source)["order_updates"],
        ["batch_no", "order_id", *CHANGE_SORT_COLUMNS],
    )
    per_order = changes.groupBy("batch_no", "order_id").agg(
        F.sum("row_count").alias("rows"),
        F.count("*").alias("changes"),
        F.max(F.struct(*CHANGE_SORT_COLUMNS)).alias("newest"),
    )
    earlier_batches = (
        Window.partitionBy("order_id")
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stale = F.col("order_id").isNotNull() & (
        F.col("newest") < F.max("newest").over(earlier_batches)
    )
    return (
        per_order.withColumn("is_stale", is_stale)
        .groupBy("batch_no")
        .agg(
            F.sum("rows").alias("received_rows"),
            F.sum(F.col("rows") - F.col("changes")).alias("redelivered_rows"),
            F.count("order_id").alias("orders"),
            F.count_if("is_stale").alias("stale_orders"),
        )
    )


def orders_merge_preview(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Dry-run a merge of the whole feed and report its effect on each order.

    ``action`` is ``insert``, ``update`` or ``none``. ``changed_columns`` lists the columns whose value would change
    in any of the order's ``stored_rows``.
    """
    shop, (key, *columns) = open_shop(spark, source), ORDER_COLUMNS
    # A column equals the incoming value in all target rows if and only if both its min and max do.
    target_stats = (
        shop["orders"]
        .groupBy(key)
        .agg(
            F.count("*").alias("stored_rows"),
            *[
                F.array(F.min(F.struct(name)), F.max(F.struct(name))).alias(
                    f"stored_{name}"
                )
                for name in columns
            ],
        )
    )
    changed_columns = [
        F.when(F.col(f"stored_{name}") != F.array_repeat(F.struct(name), 2), name)
        for name in columns
    ]
    joined = get_latest_changes(shop["order_updates"]).join(target_stats, key, "left")
    action = (
        F.when(F.col("stored_rows").isNull(), "insert")
        .when(F.col("changed") == "", "none")
        .otherwise("update")
    )
    return joined.withColumn("changed", F.concat_ws(",", *changed_columns)).select(
        key,
        action.alias("action"),
        null_to_zero("stored_rows").alias("stored_rows"),
        F.col("changed").alias("changed_columns"),
    )
