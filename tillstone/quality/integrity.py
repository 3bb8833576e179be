"""Referential integrity checks: orphaned foreign keys, and joins that drop or duplicate rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.refine import refine_order_items
from tillstone.operators.checks import get_distinct_keys, find_orphans, value_counts
from tillstone.operators.frames import explode_records, allow_skew_join_split, union_all
from tillstone.sources.schemas import FOREIGN_KEYS, ForeignKey
from tillstone.sources.shop import Shop, ShopSource, open_shop


def orphan_order_items(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the order items with a null or unknown product id, which an inner join to products would drop."""
    shop = open_shop(spark, source)
    return refine_order_items(
        find_orphans(shop["order_items"], shop["products"], "product_id")
    )


def orphan_report(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the rows with a null or unmatched id for each of the six foreign keys."""
    shop = open_shop(spark, source)
    return union_all(
        _check_foreign_key(shop, foreign_key) for foreign_key in FOREIGN_KEYS
    )


def join_row_preservation(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the order item rows dropped and added by each of the four joins that build the gold order details.

    The counts are derived from the number of matches per product and per order, without running the actual joins.
    This keeps the check cheap even in the case it is meant to detect: keys that would cause a join explosion.
    """
    shop = open_shop(spark, source)
    product_matches = _count_join_matches(
        shop["products"], "product_id", shop["categories"], "category_id"
    )
    order_matches = _count_join_matches(
        shop["orders"], "order_id", shop["customers"], "customer_id"
    )
    is_unmatched = F.col("matches").isNull()

    per_order = (
        shop["order_items"]
        .join(allow_skew_join_split(product_matches), "product_id", "left")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("out_0"),
            F.count_if(is_unmatched).alias("lost_1"),
            F.sum("matches").alias("out_1"),
            F.sum("dead_ends").alias("lost_2"),
            F.sum("onward_matches").alias("out_2"),
        )
    )
    input_count = F.col("out_2")
    count_exprs = {name: F.col(name) for name in per_order.columns[1:]} | {
        "lost_3": F.when(is_unmatched, input_count),
        "out_3": input_count * F.col("matches"),
        "lost_4": input_count * F.col("dead_ends"),
        "out_4": input_count * F.col("onward_matches"),
    }
    totals = per_order.join(order_matches, "order_id", "left").agg(
        *[null_to_zero(F.sum(expr)).alias(name) for name, expr in count_exprs.items()]
    )
    return totals.select(
        explode_records(
            {
                "step_no": step,
                "joined_entity": entity,
                "rows_in": F.col(f"out_{step - 1}"),
                "rows_lost": F.col(f"lost_{step}"),
                "rows_added": F.col(f"out_{step}")
                - F.col(f"out_{step - 1}")
                + F.col(f"lost_{step}"),
                "rows_out": F.col(f"out_{step}"),
            }
            for step, entity in enumerate(
                ["products", "categories", "orders", "customers"], start=1
            )
        )
    )


def _check_foreign_key(shop: Shop, foreign_key: ForeignKey) -> DataFrame:
    """Count null and orphaned references, aggregating both sides to one row per id before the join to avoid skew."""
    parent_keys = get_distinct_keys(
        shop[foreign_key.parent], foreign_key.column
    ).withColumn("known", F.lit(True))
    per_id = value_counts(shop[foreign_key.child], [foreign_key.column]).join(
        parent_keys, foreign_key.column, "left"
    )
    is_null = F.col(foreign_key.column).isNull()
    is_orphan = ~is_null & F.col("known").isNull()
    return per_id.select(
        F.lit(foreign_key.child).alias("entity"),
        F.lit(foreign_key.column).alias("column_name"),
        null_to_zero(F.sum("row_count")).alias("row_count"),
        null_to_zero(F.sum(F.when(is_null, F.col("row_count")))).alias("null_rows"),
        null_to_zero(F.sum(F.when(is_orphan, F.col("row_count")))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_ids"),
    )


def _count_join_matches(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Count rows (``matches``), orphans (``dead_ends``) and rows after the parent join (``onward_matches``) per key."""
    with_parent_counts = df.join(
        allow_skew_join_split(value_counts(parent_df, [parent_key])), parent_key, "left"
    )
    return with_parent_counts.groupBy(key).agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("row_count").isNull()).alias("dead_ends"),
        F.sum("row_count").alias("onward_matches"),
    )
