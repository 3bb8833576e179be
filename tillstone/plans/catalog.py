"""Publish warehouse tables to the Spark catalog so that any session sharing it can query them by name."""

import re
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.frames import union_all
from tillstone.operators.tasks import limit_scan_size
from tillstone.plans.gold import (
    CATEGORY_REVENUE,
    ORDER_DETAILS,
    refresh_gold_after_merge,
)
from tillstone.plans.medallion import TABLES, build_layers
from tillstone.plans.silver import SILVER_ORDERS
from tillstone.session import run_concurrently
from tillstone.sources.scratch import new_scratch_location
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import (
    PARQUET_OPTIONS,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)

REVENUE_COLUMNS = {CATEGORY_REVENUE: "revenue", ORDER_DETAILS: "line_total"}


def publish_tables(
    warehouse: Warehouse, namespace: str, tables: Iterable[str] = TABLES
) -> None:
    """Create or replace ``<namespace>.<table>`` from each table's current rows. Other namespaces are unaffected."""
    warehouse.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {_validate_namespace(namespace)}"
    )

    def publish_table(table: str) -> None:
        writer = (
            warehouse.read(table).write.mode("overwrite").options(**PARQUET_OPTIONS)
        )
        writer.saveAsTable(
            f"{namespace}.{table}",
            partitionBy=warehouse.partition_columns(table) or None,
        )

    # Each task sorts its input by the partition columns, so limit the scan size to avoid spilling to disk.
    with limit_scan_size(warehouse.spark):
        run_concurrently(
            warehouse.spark, [partial(publish_table, table) for table in tables]
        )


def list_published_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """List the medallion tables in a catalog namespace with their ``row_count`` and, for gold tables, ``revenue``."""
    catalog_tables = (
        spark.sql(f"SHOW TABLES IN {_validate_namespace(namespace)}")
        .filter("NOT isTemporary")
        .collect()
    )
    return union_all(
        spark.table(f"{namespace}.{table}").select(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(REVENUE_COLUMNS.get(table, F.lit(None)))
            .cast("decimal(38,2)")
            .alias("revenue"),
        )
        for table in {row.tableName for row in catalog_tables} & set(TABLES)
    )


def publish_layers_to_catalog(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    namespace: str = "",
) -> DataFrame:
    """Load and publish all layers, then merge the order changes and republish. Return table metrics for both runs.

    The metrics are read from a new session that shares only the catalog with this one. If ``namespace`` is omitted,
    the tables are published to a temporary namespace in scratch space.
    """
    warehouse, shop = open_warehouse(spark, warehouse), open_shop(spark, source)
    namespace = namespace or _create_temp_namespace(spark)

    def write_publish_report(run_no: int) -> DataFrame:
        table_metrics = list_published_tables(spark.newSession(), namespace).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        return warehouse.replace_partitions(
            "report_published",
            table_metrics,
            [{"run_no": run_no}],
            partition_by=["run_no"],
        )

    build_layers(warehouse, shop)
    publish_tables(warehouse, namespace)
    write_publish_report(1)

    silver = Shop.from_warehouse(warehouse).replacing(
        order_updates=shop["order_updates"]
    )
    refresh_gold_after_merge(spark, silver, warehouse)
    publish_tables(warehouse, namespace, [SILVER_ORDERS, *REVENUE_COLUMNS])
    return write_publish_report(2)


def _create_temp_namespace(spark: SparkSession) -> str:
    location = new_scratch_location(spark, "trial")
    namespace = location.rpartition("/")[2].replace("-", "_")
    spark.sql(f"CREATE NAMESPACE {namespace} LOCATION {{location}}", location=location)
    return namespace


def _validate_namespace(namespace: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", namespace, re.ASCII):
        raise ValueError(f"not a plain namespace: {namespace!r}")
    return namespace
