"""The silver layer: typed tables with derived columns, each published together with its quality reports.

Quality checks never drop rows. Their results are stored alongside the table as ``report_<entity>_<check>``.
"""

import contextlib
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.marketplace.refine import is_unparseable_payment, transform_to_silver
from tillstone.marketplace.rules import is_out_of_range
from tillstone.operators.checks import (
    count_nulls,
    repeated_keys,
    require_row_count,
    value_counts,
)
from tillstone.operators.frames import union_all
from tillstone.operators.tasks import limit_task_size
from tillstone.session import run_concurrently
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
    require_schema,
)

SILVER_ORDERS = "silver_orders"

# Partition orders by month so that a merge rewrites only the affected partitions.
ORDER_PARTITION_COLUMNS = ("order_year", "order_month")


def store_silver(
    warehouse: Warehouse, shop: Shop, entity: str, notes: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite one silver table, enforcing its declared schema, and return the stored rows.

    Each overwrite records a new ``export_id`` in the commit metadata, so incremental loads can detect the full refresh.
    """
    table = f"silver_{entity}"
    silver_df = transform_to_silver(entity, shop[entity])
    require_schema(table, ENTITIES[entity].silver_schema, silver_df.schema)
    partition_by = ORDER_PARTITION_COLUMNS if table == SILVER_ORDERS else ()
    notes = {**(notes or {}), "export_id": uuid.uuid4().hex}
    # Each task sorts its orders by month. A default-sized task reads millions of these narrow rows and spills to disk.
    with (
        limit_task_size(silver_df.sparkSession)
        if partition_by
        else contextlib.nullcontext()
    ):
        return warehouse.overwrite(
            table,
            silver_df,
            partition_by=partition_by,
            replace_schema=True,
            notes=notes,
        )


def stored_orders(warehouse: Warehouse, shop: Shop) -> DataFrame:
    """Return the silver orders table for incremental loads, initializing it from the export on the first load."""
    return (
        warehouse.read(SILVER_ORDERS)
        if warehouse.exists(SILVER_ORDERS)
        else store_silver(warehouse, shop, "orders")
    )


def silver_customers(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish customers with email domain and registration year; report nulls and duplicate ids."""
    return _publish(spark, source, warehouse, "customers", ["nulls", "repeated_keys"])


def silver_categories(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish categories unchanged; report nulls and duplicate ids."""
    return _publish(spark, source, warehouse, "categories", ["nulls", "repeated_keys"])


def silver_products(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish products with their stock status; report nulls and out-of-range prices or stock levels."""
    return _publish(spark, source, warehouse, "products", ["nulls", "out_of_range"])


def silver_sellers(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish sellers unchanged; report nulls and ratings outside 1 to 5."""
    return _publish(spark, source, warehouse, "sellers", ["nulls", "out_of_range"])


def silver_orders(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish orders with completion flag, year and month; report rows per status and fail on a row count mismatch."""
    silver_df = _publish(spark, source, warehouse, "orders", ["statuses"])
    require_row_count(
        SILVER_ORDERS,
        *run_concurrently(
            spark, [open_shop(spark, source)["orders"].count, silver_df.count]
        ),
    )
    return silver_df


def silver_order_items(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish order items with line totals; report nulls and non-positive quantities or prices."""
    return _publish(spark, source, warehouse, "order_items", ["nulls", "out_of_range"])


def silver_payments(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish payments with typed amounts and dates; report unparseable values, nulls and negative amounts."""
    return _publish(
        spark, source, warehouse, "payments", ["unreadable", "nulls", "out_of_range"]
    )


def catalog_schema_report(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """List the silver tables' columns and types from the catalog; fail if they differ from the declared schemas.

    Missing silver tables are created first.
    """
    warehouse, shop = open_warehouse(spark, warehouse), open_shop(spark, source)
    entity_by_table = {f"silver_{name}": entity for name, entity in ENTITIES.items()}
    prefix = warehouse.view_prefix
    warehouse.register()
    missing = [
        entity.name
        for table, entity in entity_by_table.items()
        if not warehouse.exists(table)
    ]
    run_concurrently(
        spark, [partial(store_silver, warehouse, shop, entity) for entity in missing]
    )

    def validate_and_describe(table: str) -> DataFrame:
        require_schema(
            table,
            entity_by_table[table].silver_schema,
            spark.table(prefix + table).schema,
        )
        columns = spark.sql(f"DESCRIBE TABLE {prefix}{table}")
        return columns.select(
            F.lit(table).alias("table_name"),
            F.col("col_name").alias("column_name"),
            "data_type",
        )

    catalog_tables = [
        row.tableName
        for row in spark.sql(f"SHOW TABLES LIKE '{prefix}silver_*'").collect()
    ]
    return union_all(
        validate_and_describe(table)
        for table in entity_by_table
        if prefix + table in catalog_tables
    )


def _publish(
    spark: SparkSession,
    source: ShopSource,
    target: WarehouseTarget,
    entity: str,
    checks: list[str],
) -> DataFrame:
    """Write a silver table, then report on the stored rows, which are typed and far cheaper to scan than the export."""
    warehouse = open_warehouse(spark, target)
    shop = open_shop(spark, source)
    silver_df = store_silver(warehouse, shop, entity)
    report_builders = {
        "nulls": lambda: count_nulls(silver_df.select(*ENTITIES[entity].columns)),
        "repeated_keys": lambda: repeated_keys(silver_df, ENTITIES[entity].key),
        "out_of_range": lambda: silver_df.filter(is_out_of_range(entity)),
        "statuses": lambda: value_counts(silver_df, ["order_status"]),
        "unreadable": lambda: shop[entity].filter(is_unparseable_payment()),
    }
    warehouse.overwrite_all(
        {f"report_{entity}_{check}": report_builders[check]() for check in checks}
    )
    return silver_df
