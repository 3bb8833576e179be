"""Erase the PII of long-inactive customers from all three layers while preserving row counts and revenue."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.marketplace.marks import latest_order_date
from tillstone.operators.checks import RowCountError, any_of, with_parent_flag
from tillstone.operators.frames import create_single_row_df, allow_skew_join_split
from tillstone.operators.sieve import split_by_possible_match
from tillstone.plans.bronze import store_bronze
from tillstone.plans.gold import ORDER_DETAILS, store_order_details
from tillstone.plans.silver import store_silver
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import (
    Warehouse,
    WarehouseTarget,
    rebalance_for_write,
    open_warehouse,
)

log = logging.getLogger(__name__)

ERASURE_LOG = "erased_customers"
ERASURE_LEFTOVERS_REPORT = "report_erasure_leftovers"
PII_COLUMNS = ("name", "email", "email_domain", "city")


def customer_data_erasure(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    retention_days: int = 730,
) -> DataFrame:
    """Null out name, email and city of customers inactive for over ``retention_days``; return the stored customers.

    Missing tables are created first. Erased ids are logged, and the erasure is idempotent.
    Superseded files are deleted only if this run wrote them. Those from earlier runs are listed in
    ``report_erasure_leftovers``, and the erasure is not complete until your retention job has deleted them.
    """
    warehouse, shop = open_warehouse(spark, warehouse), open_shop(spark, source)
    table_writers = {
        "bronze_customers": partial(store_bronze, warehouse, shop, "customers"),
        "silver_customers": partial(store_silver, warehouse, shop, "customers"),
        ORDER_DETAILS: partial(store_order_details, warehouse, shop),
    }
    run_concurrently(
        spark,
        [
            write_fn
            for table, write_fn in table_writers.items()
            if not warehouse.exists(table)
        ],
    )

    inactive = materialize(find_inactive_customers(shop, retention_days))
    _log_erasure(warehouse, inactive)
    stale_folders = sum(
        run_concurrently(
            spark,
            [
                partial(_erase_personal_data, warehouse, table, inactive)
                for table in table_writers
            ],
        ),
        [],
    )
    warehouse.overwrite(
        ERASURE_LEFTOVERS_REPORT,
        create_single_row_df(
            spark, {"folder": F.explode(F.lit(stale_folders).cast("array<string>"))}
        ),
    )
    if stale_folders:
        log.warning(
            "%s folders of earlier runs may still hold erased values; see %s",
            len(stale_folders),
            ERASURE_LEFTOVERS_REPORT,
        )

    customers = warehouse.read("silver_customers").select(
        "customer_id", "name", "email", "city", "state"
    )
    count_exprs = F.count("*").alias("gold_rows"), F.count("name").alias(
        "named_gold_rows"
    )
    gold_counts = warehouse.read(ORDER_DETAILS).groupBy("customer_id").agg(*count_exprs)
    flagged = allow_skew_join_split(
        with_parent_flag(customers, inactive, "customer_id", "erased")
    )
    return flagged.join(
        allow_skew_join_split(gold_counts), "customer_id", "left"
    ).fillna(0, ["gold_rows", "named_gold_rows"])


def find_inactive_customers(shop: Shop, retention_days: int) -> DataFrame:
    """Return ids of customers who last registered or ordered over ``retention_days`` before the latest order overall."""
    registrations = shop["customers"].select(
        "customer_id", F.col("registration_date").alias("order_date")
    )
    activity = (
        shop["orders"]
        .select("customer_id", "order_date")
        .unionByName(registrations)
        .dropna()
    )
    last_activity = activity.groupBy("customer_id").agg(
        F.max("order_date").alias("last_active")
    )
    inactive_days = F.datediff(latest_order_date(shop["orders"]), "last_active")
    return last_activity.filter(inactive_days > retention_days).select("customer_id")


def _log_erasure(warehouse: Warehouse, inactive: DataFrame) -> None:
    if warehouse.exists(ERASURE_LOG):
        inactive = inactive.join(
            warehouse.read(ERASURE_LOG), "customer_id", "left_anti"
        )
    warehouse.append(
        ERASURE_LOG, inactive.withColumn("erased_at", F.current_timestamp())
    )


def _erase_personal_data(
    warehouse: Warehouse, table: str, inactive: DataFrame
) -> list[str]:
    """Rewrite a table if it contains PII to erase. Return the superseded folders that could not be deleted."""
    before = warehouse.read(table)
    version = warehouse.version(table)
    pii_columns = [column for column in PII_COLUMNS if column in before.columns]
    candidates, unmatched = split_by_possible_match(before, inactive, "customer_id")
    flagged = with_parent_flag(candidates, inactive, "customer_id", "_erased")
    if not flagged.filter(
        F.col("_erased") & any_of(map(F.isnotnull, pii_columns))
    ).isEmpty():
        redacted = flagged.withColumns(
            {column: F.when(~F.col("_erased"), F.col(column)) for column in pii_columns}
        )
        output_df = unmatched.unionByName(
            rebalance_for_write(redacted.drop("_erased"), version.partition_by)
        )
        after = warehouse.overwrite(
            table,
            output_df,
            partition_by=version.partition_by,
            notes=version.notes,
            gather=False,
        )
        control_totals = [
            F.count("*"),
            *([F.sum("line_total")] if table == ORDER_DETAILS else []),
        ]
        if before.agg(*control_totals).first() != after.agg(*control_totals).first():
            raise RowCountError(f"{table}: the erasure changed its rows or its revenue")
    return warehouse.discard_own_copies(table)
