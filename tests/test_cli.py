"""Tests for the CLI commands, run in the shared test SparkSession."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.samples import CSV_EXPORTS
from tests.support import to_multiset, create_df
from tillstone import cli
from tillstone.jobs import STREAMING_JOBS, discover_batch_jobs
from tillstone.sources.csv_files import read_csv
from tillstone.streaming.revenue import LIVE_CATEGORY_REVENUE


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_with_description(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("jobs").splitlines())
    assert descriptions["revenue_by_product"] == "Revenue per product, highest first."
    assert descriptions.keys() == discover_batch_jobs().keys()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name in [*discover_batch_jobs(), *STREAMING_JOBS]
        if f"`{name}`" not in jobs_doc
    ] == []


def test_jobs_and_sql_run_against_loaded_warehouse(spark, run, exports, tmp_path):
    location = tmp_path / "warehouse"
    assert "gold_category_revenue" in run(
        "pipeline", exports, location, "--new-orders", exports / "orders.csv"
    )
    assert "|506 " in run("sql", location, "SELECT max(order_id) FROM silver_orders")
    assert "bronze_sellers" in run("sql", location, "SHOW TABLES LIKE 'bronze*'")

    run(
        "run",
        "orders_from_id",
        "--warehouse",
        location,
        "--set",
        "first_id=505",
        "--output",
        tmp_path / "newest",
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "newest")).select("order_id")
    ) == to_multiset([(505,), (506,)])

    run("book", exports / "orders.csv", location, "--as-completed")
    new_orders_df = spark.sql(
        "SELECT order_id, is_completed FROM silver_orders WHERE order_id > 506"
    )
    assert to_multiset(new_orders_df) == to_multiset([(507, 1), (508, 1), (509, 1)])

    run("compact", location, "bronze_sellers")
    assert "/bronze_sellers/data/" in run("unused", location)


def test_writes_results_to_csv_or_catalog(spark, run, exports, tmp_path):
    job_args = [
        "run",
        "customers_in_state",
        "--csv",
        exports,
        "--single-line",
        "--set",
        "state=Upland",
    ]
    run(*job_args, "--output", tmp_path / "upland", "--format", "csv")
    run(*job_args, "--save-as", "upland_customers")
    run(*job_args, "--save-as", "upland_customers", "--replace")
    expected = to_multiset([("Bo Reed", "Elmby", "Upland")])
    assert (
        to_multiset(read_csv(spark, str(tmp_path / "upland")))
        == to_multiset(spark.table("upland_customers"))
        == expected
    )


def test_publishes_bronze_tables_with_inferred_schema(spark, run, exports, tmp_path):
    assert "|double " in run(
        "bronze",
        exports,
        tmp_path / "warehouse",
        "--infer-types",
        "--single-line",
        "orders",
    )
    run("publish", tmp_path / "warehouse", "raw", "--tables", "bronze_orders")
    assert spark.newSession().table("raw.bronze_orders").dtypes[0] == (
        "order_id",
        "int",
    )


def test_fail_on_rows_exits_when_check_returns_rows(run, exports):
    run("run", "orphan_order_items", "--csv", exports, "--fail-on-rows")
    (exports / "products.csv").write_text("\n".join(CSV_EXPORTS["products"][:2]))
    with pytest.raises(SystemExit, match="has findings"):
        run("run", "orphan_order_items", "--csv", exports, "--fail-on-rows")


def test_stream_stops_after_processing_available_data(
    spark, run, exports, warehouse, tmp_path
):
    create_df(spark, "order_items", [(9, 11, 3, Decimal(4))]).write.parquet(
        str(tmp_path / "in" / "order_items" / "1")
    )
    run(
        "stream",
        "track_category_revenue",
        tmp_path / "in",
        warehouse.location,
        "--csv",
        exports,
    )
    assert to_multiset(warehouse.read(LIVE_CATEGORY_REVENUE)) == to_multiset(
        [("Tea", 1, Decimal(12))]
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [(["--set", "colour=red"], "it has: places"), ([], "name the input")],
)
def test_invalid_arguments_exit_with_error_message(run, arguments, message):
    with pytest.raises(SystemExit, match=message):
        run("run", "top_products_by_month", *arguments)
