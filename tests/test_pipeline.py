"""Tests for the medallion pipeline, using a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from tests.samples import CSV_EXPORTS
from tests.support import to_multiset, create_df, settings, create_shop, stopping_before
from tillstone.jobs import discover_batch_jobs
from tillstone.plans.bronze import load_bronze, load_bronze_inferred
from tillstone.plans.gold import CATEGORY_REVENUE, ORDER_DETAILS
from tillstone.plans.medallion import TABLES, load_layers, run_pipeline
from tillstone.plans.silver import (
    catalog_schema_report,
    silver_categories,
    silver_payments,
    silver_sellers,
)
from tillstone.quality.profile import AUDIT_REPORT
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import SchemaMismatchError

NEW_ORDERS = [(1, 2, None, "Pending"), (2, 1, None, "Delivered")]

ROW_COUNTS = {
    f"{layer}_{name}": len(lines) - 1
    for layer in ("bronze", "silver")
    for name, lines in CSV_EXPORTS.items()
}
ROW_COUNTS |= {"gold_category_revenue": 2, "gold_customer_orders_details": 4}


def get_row_counts(report_df):
    return dict(report_df.select("table_name", "row_count").collect())


def test_full_run_builds_all_layers_and_is_idempotent(spark, exports, warehouse):
    for _ in range(2):
        report_df = run_pipeline(
            spark, exports, warehouse, create_df(spark, "orders", NEW_ORDERS)
        )
        assert get_row_counts(report_df) == ROW_COUNTS | {"silver_orders": 5}

    assert dict(spark.table("gold_category_revenue").collect()) == {
        "Tea": Decimal("26.50"),
        "Pots, cups": Decimal(55),
    }
    inserted_df = spark.sql("SELECT * FROM silver_orders WHERE order_id > 503")
    order_date = date(2025, 3, 2)
    assert to_multiset(inserted_df) == to_multiset(
        [
            (504, 2, order_date, "Pending", 0, 2025, 3),
            (505, 1, order_date, "Delivered", 1, 2025, 3),
        ]
    )
    null_counts_df = warehouse.read("report_silver_nulls").filter("null_count > 0")
    assert to_multiset(null_counts_df) == to_multiset(
        [
            ("silver_customers", "email_domain", 1, 2),
            ("silver_payments", "amount", 1, 3),
        ]
    )
    assert warehouse.read("report_orders_repeated_keys").isEmpty()
    assert warehouse.read("report_order_items_repeated_keys").isEmpty()


@pytest.mark.parametrize(
    ("stopped_at", "unfinished"),
    [
        (
            "bronze_sellers",
            {"bronze_sellers", "silver_sellers", CATEGORY_REVENUE, ORDER_DETAILS},
        ),
        ("silver_order_items", {"silver_order_items", CATEGORY_REVENUE, ORDER_DETAILS}),
        (ORDER_DETAILS, {ORDER_DETAILS}),
    ],
)
def test_resume_builds_only_unfinished_tables(
    spark, exports, warehouse, stopped_at, unfinished
):
    shop = Shop.from_csv(spark, exports)
    with stopping_before(stopped_at):
        load_layers(spark, shop, warehouse)
    completed_versions = {
        table: warehouse.version(table) for table in TABLES if table not in unfinished
    }

    report_df = load_layers(spark, shop, warehouse.location, resume=True)
    assert to_multiset(report_df) == to_multiset(
        [
            (table, 2 if table in unfinished else 1, ROW_COUNTS[table])
            for table in TABLES
        ]
    )
    assert {
        table: warehouse.version(table) for table in completed_versions
    } == completed_versions


def test_resume_rebuilds_stale_tables_from_previous_run(spark, exports, warehouse):
    run_pipeline(spark, exports, warehouse)
    (exports / "order_items.csv").write_text("\n".join(CSV_EXPORTS["order_items"][:2]))
    with stopping_before("silver_order_items"):
        run_pipeline(spark, exports, warehouse)
    assert (
        get_row_counts(run_pipeline(spark, exports, warehouse, resume=True))[
            ORDER_DETAILS
        ]
        == 1
    )


def test_resume_does_not_duplicate_new_orders(spark, exports, warehouse):
    new_orders_df = create_df(spark, "orders", NEW_ORDERS)
    with stopping_before("report_silver_nulls"):
        run_pipeline(spark, exports, warehouse, new_orders_df)
    assert (
        get_row_counts(
            run_pipeline(spark, exports, warehouse, new_orders_df, resume=True)
        )["silver_orders"]
        == 5
    )


def test_invalid_payments_are_reported_and_retained(spark, warehouse):
    # The invalid amounts and dates are synthetic.
    payments = [
        (1, 5, "Card", " 80 ", "Success", "2025-01-31"),
        (2, None, "Card", "-1", "Repaid", None),
    ]
    unparseable_payments = [
        (3, 5, "Card", "1,250.00", "Success", "2025-01-31"),
        (4, 5, "Card", "5", "Success", "2025-02-29"),
    ]
    assert (
        silver_payments(
            spark,
            create_shop(spark, payments=payments + unparseable_payments),
            warehouse,
        ).count()
        == 4
    )
    assert to_multiset(warehouse.read("report_payments_unreadable")) == to_multiset(
        unparseable_payments
    )
    assert to_multiset(
        warehouse.read("report_payments_out_of_range").select("payment_id")
    ) == to_multiset([("2",)])
    null_counts_df = (
        warehouse.read("report_payments_nulls")
        .filter("null_count > 0")
        .drop("row_count")
    )
    assert dict(null_counts_df.collect()) == {
        "order_id": 1,
        "amount": 1,
        "payment_date": 2,
    }


def test_rating_range_check_reports_values_outside_one_to_five_and_ignores_nulls(
    spark, warehouse
):
    ratings = [1.0, 5.0, None, 0.99, 5.01, float("nan")]
    sellers = [
        (seller_id, "Kiln", "Oakford", rating, None)
        for seller_id, rating in enumerate(ratings)
    ]
    silver_sellers(spark, create_shop(spark, sellers=sellers), warehouse)
    assert to_multiset(
        warehouse.read("report_sellers_out_of_range").select("seller_id")
    ) == to_multiset([(3,), (4,), (5,)])


def test_duplicate_key_report_includes_null_keys(spark, warehouse):
    silver_categories(
        spark,
        create_shop(
            spark, categories=[(1, "a"), (1, "b"), (2, "a"), *[(None, "c")] * 3]
        ),
        warehouse,
    )
    assert dict(warehouse.read("report_categories_repeated_keys").collect()) == {
        1: 2,
        None: 3,
    }


def test_catalog_report_raises_on_schema_mismatch(spark, exports, warehouse):
    warehouse.overwrite(
        "silver_categories",
        create_df(spark, "category_id int, category_name string", [(1, "Tea")]),
    )
    with pytest.raises(SchemaMismatchError, match="silver_categories"):
        catalog_schema_report(spark, Shop.from_csv(spark, exports), warehouse)


@pytest.fixture
def flawed_exports(exports):
    """Append rows with synthetic data quality issues to the sample CSV exports."""
    invalid_lines = {
        "customers": ['2,"Bo\nReed",,Elmby,Upland,2025-01-01'],
        "products": ["13,,1,21,0,1"],
        "orders": ["503,1,2025-02-27,"],
        "order_items": ["503,11,-1,"],
    }
    for entity, lines in invalid_lines.items():
        (exports / f"{entity}.csv").write_text("\n".join(CSV_EXPORTS[entity] + lines))
    return exports


@pytest.mark.parametrize(
    ("job", "reports"),
    [
        (
            "silver_customers",
            {"customers_nulls": [("email", 1, 3)], "customers_repeated_keys": [(2, 2)]},
        ),
        (
            "silver_products",
            {
                "products_nulls": [("product_name", 1, 3)],
                "products_out_of_range": [(13, None, 1, 21, 0, 1, "in_stock")],
            },
        ),
        (
            "silver_order_items",
            {
                "order_items_nulls": [("price_at_purchase", 1, 5)],
                "order_items_out_of_range": [(503, 11, -1, None, None)],
            },
        ),
        (
            "silver_orders",
            {"orders_statuses": [("Delivered", 2), ("Cancelled", 1), (None, 1)]},
        ),
        ("gold_customer_orders_details", {"order_details_rows": [(8,)]}),
    ],
)
def test_jobs_write_data_quality_reports(
    spark, flawed_exports, warehouse, job, reports
):
    discover_batch_jobs()[job](spark, Shop.from_csv(spark, flawed_exports), warehouse)
    for name, expected in reports.items():
        report_df = warehouse.read(f"report_{name}")
        assert to_multiset(
            report_df.filter("null_count > 0") if name.endswith("nulls") else report_df
        ) == to_multiset(expected)


def test_audit_records_pass_or_fail_per_export(spark, flawed_exports, warehouse):
    discover_batch_jobs()["quality_audit"](
        spark, Shop.from_csv(spark, flawed_exports), warehouse
    )
    passed_by_entity = {
        row[0]: row.passed for row in warehouse.read(AUDIT_REPORT).collect()
    }
    assert (
        len(passed_by_entity) == 7
        and passed_by_entity["sellers"]
        and passed_by_entity["categories"]
    )
    assert not any(
        passed_by_entity[entity]
        for entity in ("customers", "products", "orders", "order_items")
    )


def test_full_run_reports_duplicate_keys(spark, flawed_exports, warehouse):
    run_pipeline(spark, flawed_exports, warehouse)
    assert to_multiset(warehouse.read("report_orders_repeated_keys")) == to_multiset(
        [(503, 2)]
    )
    assert to_multiset(
        warehouse.read("report_order_items_repeated_keys")
    ) == to_multiset([(503, 11, 2)])


def test_bronze_load_splits_single_line_csvs_and_preserves_multiline_fields(
    spark, flawed_exports, warehouse
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "32"}):
        load_bronze(spark, flawed_exports, warehouse, single_line=["orders"])
    for entity in ("order_items", "orders"):
        bronze_df = warehouse.read(f"bronze_{entity}")
        assert len(bronze_df.inputFiles()) > 2 and bronze_df.count() == len(
            CSV_EXPORTS[entity]
        )
    assert ("Bo\nReed",) in to_multiset(
        warehouse.read("bronze_customers").select("name")
    )


def test_schema_inference_adds_new_columns_with_inferred_types(
    spark, exports, warehouse
):
    load_bronze(spark, exports, warehouse)
    lines = [
        "category_id,category_name,tax.rate,since,note",
        '1,"a\n""b"" ",0.5,2025-01-31,',
        '2147483648,"",NaN,,',
    ]
    (exports / "categories.csv").write_text("\n".join(lines))
    assert to_multiset(
        load_bronze_inferred(spark, exports, warehouse, ["categories"]).drop(
            "table_name", "row_count"
        )
    ) == to_multiset(
        [
            ("category_id", "bigint", 0, 1, 2**31),
            ("category_name", "string", 1, None, None),
            ("tax.rate", "double", 0, 0.5, 0.5),
            ("since", "date", 1, None, None),
            ("note", "string", 2, None, None),
        ]
    )
    assert warehouse.read("bronze_categories").first().category_name == 'a\n"b" '
