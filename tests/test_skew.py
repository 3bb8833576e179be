"""Data skew tests: when a hot key holds a third of the rows, each task must read well under a third of a shuffle.

The jobs run in a separate session, with auto-broadcast joins disabled and size thresholds scaled down so that Spark
plans the small test tables as it would large ones. Per-task shuffle read metrics come from that session's event log.
"""

import json
import multiprocessing
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from tests.support import FAST_JVM_CONFIG, create_arrow_table, connect_duckdb
from tillstone.jobs import discover_batch_jobs
from tillstone.operators.merge import get_latest_per_key, merge_into
from tillstone.sources.schemas import SCHEMAS
from tillstone.sources.shop import open_shop
from tillstone.sources.warehouse import open_warehouse

JOBS = """
    approx_monthly_buyers approx_order_value_quantiles basket_pairs category_demand_forecast category_monthly_growth
    csv_schema_inference customer_identity_groups customer_lifetime_summary customer_revenue_rank double_charges
    duplicate_keys feed_delivery_report join_row_preservation new_and_returning_revenue order_detail_full
    order_items_quarantine order_line_anomalies order_status_transitions orders_merge_preview orphan_order_items
    payment_reconciliation product_rank_in_category reorder_gaps revenue_rollup seller_scorecard stock_cover
    timeline_violations copurchase_centrality product_recommendations gold_star_schema seller_settlement
""".split()

# Columns to skew, each mapped to the expression whose hash selects the third of the rows that get the hot key.
HOT_COLUMNS = {
    "customers": {"email": "customer_id", "state": "name"},
    "products": {"category_id": "product_id", "seller_id": "product_name"},
    "orders": {"customer_id": "order_id", "order_date": "-order_id"},
    "order_items": {
        "order_id": "order_id + product_id",
        "product_id": "order_id - product_id",
    },
    "payments": {"order_id": "payment_id"},
    "order_updates": {"order_id": "update_id"},
    "csv_lines": {"entity": "line_id", "file_name": "line_id"},
}

SPARK_CONFIG = FAST_JVM_CONFIG | {
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.shuffle.compress": "false",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.files.openCostInBytes": "1k",
    "spark.sql.files.minPartitionNum": "8",
}

# Shuffles with fewer rows than this hold aggregates, which a single task may legitimately read.
SUMMARY_ROWS = 1000
MAX_SHARE = 0.25


def plain_window(spark, folder):
    items = open_shop(spark, folder)["order_items"]
    return items.withColumn(
        "place", F.rank().over(Window.partitionBy("product_id").orderBy("quantity"))
    )


def merge_into_a_hot_key(spark, folder):
    warehouse = open_warehouse(spark, None)
    items = open_shop(spark, folder)["order_items"]
    warehouse.overwrite("lines", items)
    return merge_into(
        warehouse,
        "lines",
        get_latest_per_key(items.dropna(), ["order_id"], ["product_id"]),
        "order_id",
    )


def scorecard_of_a_product_that_everyone_lists(spark, folder):
    shop = open_shop(spark, folder)
    hot_product_id = shop["order_items"].agg(F.mode("product_id")).first()[0]
    listings = shop["sellers"].select(
        "seller_id", F.lit(hot_product_id).cast("bigint").alias("product_id")
    )
    products = shop["products"].unionByName(listings, allowMissingColumns=True)
    return discover_batch_jobs()["seller_scorecard"](
        spark, shop.replacing(products=products)
    )


CUSTOM_JOBS = [
    plain_window,
    merge_into_a_hot_key,
    scorecard_of_a_product_that_everyone_lists,
]


def write_skewed_shop(source, folder):
    with connect_duckdb(source) as conn:
        for table, schema in SCHEMAS.items():
            skew_exprs = {
                column: f"""CASE WHEN md5_number(({hash_expr})::VARCHAR) % 3 = 0
                    THEN (SELECT max({column}) FROM (FROM shop_{table} LIMIT 5)) ELSE {column} END"""
                for column, hash_expr in HOT_COLUMNS.get(table, {}).items()
            }
            columns = ", ".join(
                skew_exprs.get(column, column) for column in schema.names
            )
            rows = conn.sql(f"SELECT {columns} FROM shop_{table}").fetchall()
            pq.write_table(
                create_arrow_table(schema, rows),
                folder / f"shop_{table}.parquet",
                len(rows) // 16 + 1,
            )


def run_jobs(folder):
    path_config = {
        "spark.eventLog.dir": f"{folder}/events",
        "spark.checkpoint.dir": f"{folder}/shared",
    }
    with SparkSession.builder.master("local[*]").config(
        map=SPARK_CONFIG | path_config
    ).getOrCreate() as spark:
        for job in [*CUSTOM_JOBS, *map(discover_batch_jobs().get, JOBS)]:
            spark.sparkContext.setLocalProperty("job", job.__name__)
            job(spark, folder).write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def largest_shares(data_dir, tmp_path_factory):
    """Return, for each job, the largest fraction of a shuffle read by a single task."""
    folder = tmp_path_factory.mktemp("skewed")
    (folder / "events").mkdir()
    write_skewed_shop(data_dir / "sf0.01", folder)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_jobs, str(folder)).result()

    job_by_stage = {}
    rows_read = defaultdict(list)
    max_shares = defaultdict(float)
    for event in map(
        json.loads, next(folder.glob("events/local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]["job"]
        elif event["Event"] == "SparkListenerTaskEnd":
            rows_read[event["Stage ID"]].append(
                event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
            )
    for stage, counts in rows_read.items():
        if sum(counts) >= SUMMARY_ROWS:
            max_shares[job_by_stage[stage]] = max(
                max_shares[job_by_stage[stage]], max(counts) / sum(counts)
            )
    return dict(max_shares)


def test_detects_skew_in_plain_window(largest_shares):
    assert largest_shares["plain_window"] > 1 / 3


@pytest.mark.parametrize(
    "job", ["merge_into_a_hot_key", "scorecard_of_a_product_that_everyone_lists", *JOBS]
)
def test_hot_key_does_not_skew_shuffle(largest_shares, job):
    assert largest_shares[job] < MAX_SHARE
