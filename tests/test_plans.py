"""Tests that physical plans use predicate pushdown and pruning, and avoid operators that do not scale."""

import inspect
import re

import pytest

from tests.support import settings
from tillstone import Shop
from tillstone.jobs import discover_batch_jobs
from tillstone.operators import ordered
from tillstone.plans.silver import store_silver

JOBS = discover_batch_jobs()

# Exclude iterative jobs, since their final plan only reads a materialized result.
ITERATIVE_JOBS = {
    "copurchase_centrality",
    "customer_identity_groups",
    "customer_segments",
    "frequent_product_sets",
}
REPORT_JOBS = [
    name
    for name, job in JOBS.items()
    if "warehouse" not in inspect.signature(job).parameters
]

# These jobs broadcast the offsets of a range-partitioned window (at most two per shuffle partition).
SLICED_JOBS = """
    assign_order_ids customer_revenue_rank open_order_backlog order_status_transitions product_abc_classes
    product_rank_in_category
""".split()


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""

    def get_physical_plan(job_name, **options):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[job_name](spark, data_dir / "sf0.001", **options).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", sorted(set(REPORT_JOBS) - ITERATIVE_JOBS))
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(plan_of, name):
    plan = plan_of(name)
    assert "Scan parquet" in plan
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|ExistingRDD", plan
    )
    assert name in SLICED_JOBS or "BroadcastExchange" not in plan


@pytest.mark.parametrize(
    ("name", "row_column"),
    [
        ("customer_revenue_rank", "customer_id"),
        ("product_abc_classes", "product_id"),
        ("assign_order_ids", "update_id"),
    ],
)
def test_global_rankings_apply_windows_only_to_partition_summaries(
    plan_of, name, row_column
):
    window_inputs = re.findall(r"\) Window\nInput \[\d+\]: (.*)", plan_of(name))
    assert window_inputs
    assert all(
        "_slice" in columns and row_column not in columns for columns in window_inputs
    )


def test_top_products_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of("top_products_by_month"))


@pytest.mark.parametrize(
    ("name", "options", "pushed"),
    [
        ("customers_in_state", {"state": "Upland"}, "EqualTo(state,Upland)"),
        ("completed_revenue", {}, "EqualTo(order_status,Delivered)"),
        ("successful_payments_by_method", {}, "EqualTo(payment_status,Success)"),
        ("orders_on_date", {"date": "2025-12-02"}, "EqualTo(order_date,2025-12-02)"),
        ("orders_from_id", {"first_id": 7}, "GreaterThanOrEqual(order_id,7)"),
        ("range_violations", {}, "LessThanOrEqual(quantity,0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, options, pushed):
    assert pushed in plan_of(name, **options)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("cancellation_rate", {"order_status"}),
        ("quantity_by_product", {"product_id", "product_name", "quantity"}),
        (
            "revenue_by_month",
            {"order_id", "order_date", "quantity", "price_at_purchase"},
        ),
        (
            "join_row_preservation",
            {"order_id", "product_id", "category_id", "customer_id"},
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(name)))
    assert set(re.findall(r"(\w+):", read_schemas)) == columns


def test_silver_reads_use_partition_pruning_and_skip_reparsing(
    spark, exports, warehouse, capsys
):
    for entity in ("orders", "payments"):
        store_silver(warehouse, Shop.from_csv(spark, exports), entity)
    silver_shop = Shop.from_warehouse(warehouse)
    JOBS["orders_on_date"](spark, silver_shop, "2025-01-20").explain("formatted")
    assert re.search(
        r"PartitionFilters: .*order_year#\d+ = 2025.*order_month#\d+ = 1",
        capsys.readouterr().out,
    )
    assert JOBS["orders_on_date"](spark, silver_shop).first().order_id == 503
    JOBS["successful_payments_by_method"](spark, silver_shop).explain("formatted")
    assert "RLIKE" not in capsys.readouterr().out


def test_range_partitioned_window_avoids_hash_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(ordered, "materialize", lambda df: df.explain() or df)
    ordered.with_row_number(
        spark.range(9).selectExpr("id", "id % 2 AS half"), "place", ["id"], ["half"]
    )
    plan = capsys.readouterr().out
    assert "Window" in plan and "hashpartitioning" not in plan
