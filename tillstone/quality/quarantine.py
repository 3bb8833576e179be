"""Validate order items and quarantine the invalid ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.marketplace.rules import is_out_of_range
from tillstone.operators.checks import any_of, require_row_count, with_parent_flag
from tillstone.session import run_concurrently
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

CLEAN_ORDER_ITEMS = "clean_order_items"
QUARANTINED_ORDER_ITEMS = "quarantine_order_items"


def validate_order_items(shop: Shop) -> DataFrame:
    """Return every order item with the first applicable ``reject_reason``, or null if it is valid.

    The row-level reasons are ``missing_value``, ``not_positive``, ``unknown_product`` and ``unknown_order``. Items that
    pass these checks and share an order and a product are all marked ``conflict`` if they differ. If they are exact
    duplicates, one is valid and the others are marked ``repeat``.
    """
    items = shop["order_items"]
    key_columns = list(ENTITIES["order_items"].key)
    flagged = with_parent_flag(items, shop["products"], "product_id", "has_product")
    flagged = with_parent_flag(flagged, shop["orders"], "order_id", "has_order")
    row_level_reason = (
        F.when(
            any_of(F.col(column).isNull() for column in items.columns), "missing_value"
        )
        .when(is_out_of_range("order_items"), "not_positive")
        .when(~F.col("has_product"), "unknown_product")
        .when(~F.col("has_order"), "unknown_order")
    )
    # Materialize line ids to deduplicate with an aggregate; a window would send all duplicates of a key to one task.
    line_id = F.monotonically_increasing_id().alias("line_id")
    checked = materialize(
        flagged.select(*items.columns, row_level_reason.alias("fault"), line_id)
    )

    has_conflict = any_of(
        F.min(column) < F.max(column) for column in ("quantity", "price_at_purchase")
    )
    per_key = (
        checked.filter(F.col("fault").isNull())
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("lines"),
            F.min("line_id").alias("kept_id"),
            has_conflict.alias("differs"),
        )
    )
    duplicate_keys = materialize(per_key.filter(F.col("lines") > 1))
    duplicate_reason = F.when(F.col("differs"), "conflict").when(
        F.col("line_id") != F.col("kept_id"), "repeat"
    )
    return checked.join(duplicate_keys, key_columns, "left").select(
        *items.columns, F.coalesce("fault", duplicate_reason).alias("reject_reason")
    )


def order_items_quarantine(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Split order items into clean and quarantine tables, verify the total row count, and return their union."""
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    validated = validate_order_items(shop)
    is_clean = F.col("reject_reason").isNull()
    outputs = {
        CLEAN_ORDER_ITEMS: validated.filter(is_clean).drop("reject_reason"),
        QUARANTINED_ORDER_ITEMS: validated.filter(~is_clean),
    }
    clean, quarantined = warehouse.overwrite_all(outputs)
    combined = clean.unionByName(quarantined, allowMissingColumns=True)
    counts = run_concurrently(spark, [shop["order_items"].count, combined.count])
    require_row_count("clean and quarantined order lines", *counts)
    return combined
