"""Build the order status history as a slowly changing dimension (SCD Type 2)."""

from pyspark.sql import DataFrame, SparkSession

from tillstone.marketplace.changes import build_status_versions
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

STATUS_HISTORY = "order_status_history"


def order_status_history(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish each order's statuses with their validity intervals, handling late-arriving and duplicate changes."""
    versions = build_status_versions(open_shop(spark, source)["order_updates"])
    return open_warehouse(spark, warehouse).overwrite(STATUS_HISTORY, versions)
