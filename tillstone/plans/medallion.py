"""End-to-end medallion pipeline from exports through bronze and silver to gold, resumable at any point.

A *load* builds all sixteen tables once and spans several *runs* if it is interrupted. Each table's commit metadata
records the load and run that wrote it, which serves as the checkpoint for resuming.
"""

import logging
import os
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.checks import repeated_keys, count_table_rows
from tillstone.operators.frames import create_single_row_df, union_all
from tillstone.plans.bronze import store_bronze
from tillstone.plans.gold import (
    CATEGORY_REVENUE,
    ORDER_DETAILS,
    store_category_revenue,
    store_order_details,
)
from tillstone.plans.incremental import load_new_orders
from tillstone.plans.silver import SILVER_ORDERS, store_silver
from tillstone.quality.profile import profile_nulls
from tillstone.session import run_concurrently
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)

log = logging.getLogger(__name__)

RUN_LOG = "medallion_runs"

TABLES = [f"{layer}_{entity}" for layer in ("bronze", "silver") for entity in ENTITIES]
TABLES += [CATEGORY_REVENUE, ORDER_DETAILS]


def load_layers(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    resume: bool = False,
) -> DataFrame:
    """Build bronze, silver and gold, and return each table's row count and the run that wrote it.

    With ``resume``, continue the most recent load and skip its completed tables.
    """
    warehouse = open_warehouse(spark, warehouse)
    build_layers(warehouse, open_shop(spark, source), resume)
    return union_all(
        warehouse.read(table).select(
            F.lit(table).alias("table_name"),
            F.lit(warehouse.notes(table)["run_no"]).alias("finished_in_run"),
            F.count("*").alias("row_count"),
        )
        for table in TABLES
    )


def run_pipeline(
    spark: SparkSession,
    csv_folder: str | os.PathLike,
    warehouse: WarehouseTarget = None,
    new_orders: DataFrame | None = None,
    *,
    resume: bool = False,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Build all layers from the seven CSV exports, merge ``new_orders``, and return every table's row count.

    Gold reflects the orders as exported, before the merge. Null counts per silver column and duplicate keys in
    orders and order items are written to report tables. With ``resume``, continue the most recent load.
    ``single_line`` lists the exports without multiline values, so that their files can be split across tasks.
    """
    warehouse = open_warehouse(spark, warehouse)
    run_metadata = build_layers(
        warehouse, Shop.from_csv(spark, csv_folder, single_line=single_line), resume
    )
    if (
        new_orders is not None
        and warehouse.notes(SILVER_ORDERS).get("booked_in_load")
        != run_metadata["load_no"]
    ):
        load_new_orders(
            warehouse, new_orders, notes={"booked_in_load": run_metadata["load_no"]}
        )

    silver_tables = {
        f"silver_{entity}": warehouse.read(f"silver_{entity}") for entity in ENTITIES
    }
    reports = {"report_silver_nulls": profile_nulls(silver_tables)}
    for entity in ("orders", "order_items"):
        reports[f"report_{entity}_repeated_keys"] = repeated_keys(
            silver_tables[f"silver_{entity}"], ENTITIES[entity].key
        )
    warehouse.overwrite_all(reports)
    return count_layer_rows(warehouse)


def count_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``layer``, ``table_name`` and ``row_count`` of each of the sixteen tables."""
    counts = count_table_rows({table: warehouse.read(table) for table in TABLES})
    return counts.select(
        F.substring_index("table_name", "_", 1).alias("layer"),
        "table_name",
        "row_count",
    )


def build_layers(
    warehouse: Warehouse, shop: Shop, resume: bool = False
) -> CommitMetadata:
    """Build the tables still pending in this load and return the load and run numbers."""
    run_metadata = _start_run(warehouse, resume)
    bronze = Shop.from_warehouse(warehouse, "bronze")
    silver = Shop.from_warehouse(warehouse, "silver")

    def build_if_pending(
        table: str, write_fn: Callable[[CommitMetadata], DataFrame]
    ) -> None:
        if warehouse.notes(table).get("load_no") == run_metadata["load_no"]:
            log.info("%s is already finished", table)
        else:
            write_fn(run_metadata)
            log.info("stored %s", table)

    def build_entity_tables(entity: str) -> None:
        build_if_pending(
            f"bronze_{entity}", partial(store_bronze, warehouse, shop, entity)
        )
        build_if_pending(
            f"silver_{entity}", partial(store_silver, warehouse, bronze, entity)
        )

    run_concurrently(
        warehouse.spark, [partial(build_entity_tables, entity) for entity in ENTITIES]
    )
    gold_writers = {
        CATEGORY_REVENUE: store_category_revenue,
        ORDER_DETAILS: store_order_details,
    }
    run_concurrently(
        warehouse.spark,
        [
            partial(build_if_pending, table, partial(write_fn, warehouse, silver))
            for table, write_fn in gold_writers.items()
        ],
    )
    return run_metadata


def _start_run(warehouse: Warehouse, resume: bool) -> CommitMetadata:
    """Record a run before it writes any data, so that it can be resumed even if it fails immediately."""
    last_run = warehouse.notes(RUN_LOG)
    if resume and last_run:
        run_metadata = {
            "load_no": last_run["load_no"],
            "run_no": last_run["run_no"] + 1,
        }
    else:
        run_metadata = {"load_no": last_run.get("load_no", 0) + 1, "run_no": 1}
    warehouse.append(
        RUN_LOG,
        create_single_row_df(
            warehouse.spark, {**run_metadata, "started_at": F.current_timestamp()}
        ),
        notes=run_metadata,
    )
    return run_metadata
