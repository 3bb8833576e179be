"""Test that a small micro-batch reads roughly the same number of rows regardless of history size.

The jobs run in a separate session, whose event log records how many rows each task read from storage.
"""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from functools import partial

import pytest

from tests.support import FAST_JVM_CONFIG
from tillstone import Shop, Warehouse, build_session
from tillstone.jobs import STREAMING_JOBS
from tillstone.plans.silver import store_silver
from tillstone.session import run_concurrently
from tillstone.sources.schemas import SCHEMAS
from tillstone.streaming.orders import IDS_PER_RANGE
from tillstone.streaming.runner import read_parquet_stream

JOBS = ["upsert_orders", "track_fulfilment", "match_payments", "track_category_revenue"]
ROWS_PER_MONTH = 500
SHORT, LONG = 3, 12

DATE_EXPR = f"add_months(DATE '2026-01-15', -CAST(id DIV {ROWS_PER_MONTH} AS INT))"
COLUMN_EXPRS = dict.fromkeys(["changed_at", "order_date", "payment_date"], DATE_EXPR)
COLUMN_EXPRS |= {
    "order_id": f"(20 - id DIV {ROWS_PER_MONTH}) * {IDS_PER_RANGE} + id",
    "payment_status": "'Success'",
}
COLUMN_EXPRS |= {"update_id": "id", "product_id": "id"}


def generate_monthly_rows(spark, table, start, end):
    """Generate rows dated ``start`` to ``end`` months (inclusive) before January 2026. Order IDs increase over time."""
    dtypes = {field.name: field.dataType.simpleString() for field in SCHEMAS[table]}
    columns = [
        f"CAST({COLUMN_EXPRS.get(name, 1)} AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    ]
    return spark.range(
        start * ROWS_PER_MONTH, (end + 1) * ROWS_PER_MONTH, numPartitions=1
    ).selectExpr(*columns)


def run_history_and_batch(spark, folder, name, months):
    job, tables = STREAMING_JOBS[name]
    warehouse = Warehouse(spark, f"{folder}/warehouse")
    shop = Shop(lambda table: generate_monthly_rows(spark, table, 0, 0))
    store_silver(warehouse, shop, "orders")
    for step, month_range in {
        "history": (1, months),
        f"{name} after {months}": (0, 0),
    }.items():
        for table in tables:
            generate_monthly_rows(spark, table, *month_range).write.parquet(
                f"{folder}/{table}/{month_range[0]}"
            )
        spark.sparkContext.setLocalProperty("step", step)
        streams = [
            read_parquet_stream(spark, f"{folder}/{table}", table) for table in tables
        ]
        job(
            *streams, *[shop] * (name == "track_category_revenue"), warehouse
        ).awaitTermination()


def run_jobs(folder):
    log_config = {
        "enabled": "true",
        "dir": f"{folder}/events",
        "compress": "false",
        "rolling.enabled": "false",
    }
    config = {f"spark.eventLog.{name}": value for name, value in log_config.items()}
    config |= {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.shuffle.partitions": "2",
    }
    with build_session("local[*]", FAST_JVM_CONFIG | config) as spark:
        runs = [
            (f"{folder}/{name}{months}", name, months)
            for name in JOBS
            for months in (SHORT, LONG)
        ]
        run_concurrently(
            spark, [partial(run_history_and_batch, spark, *run) for run in runs]
        )


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    folder = tmp_path_factory.mktemp("histories")
    (folder / "events").mkdir()
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(run_jobs, str(folder)).result()

    step_by_stage, row_counts = {}, Counter()
    for event in map(
        json.loads, next(folder.glob("events/local-*")).read_text().splitlines()
    ):
        if event["Event"] == "SparkListenerStageSubmitted":
            step_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "step"
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            row_counts[step_by_stage[event["Stage ID"]]] += event["Task Metrics"][
                "Input Metrics"
            ]["Records Read"]
    return row_counts


@pytest.mark.parametrize("job", JOBS)
def test_micro_batch_does_not_scan_full_history(rows_read, job):
    assert (
        0 < rows_read[f"{job} after {LONG}"] < 1.1 * rows_read[f"{job} after {SHORT}"]
    )
