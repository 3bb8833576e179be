"""Tests for the stored output of the catalog, star schema, erasure and storefront jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import to_multiset, create_df
from tests.test_landing import create_delivery
from tillstone import Shop
from tillstone.plans.catalog import publish_tables
from tillstone.plans.erasure import (
    ERASURE_LOG,
    ERASURE_LEFTOVERS_REPORT,
    customer_data_erasure,
)
from tillstone.plans.gold import CATEGORY_REVENUE, ORDER_DETAILS
from tillstone.plans.silver import store_silver
from tillstone.plans.star import (
    DIMENSIONS,
    EXCLUDED_ROWS_REPORT,
    SALES_FACT,
    gold_star_schema,
)
from tillstone.plans.storefront import storefront_consolidation


@pytest.fixture
def shop(spark, exports):
    return Shop.from_csv(spark, exports)


def test_republishing_refreshes_table_only_in_target_namespace(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(3))
    for namespace in ("north", "south"):
        publish_tables(warehouse, namespace, ["numbers"])
    warehouse.overwrite("numbers", spark.range(5))
    publish_tables(warehouse, "north", ["numbers"])
    session = spark.newSession()
    assert (
        session.table("north.numbers").count(),
        session.table("south.numbers").count(),
    ) == (5, 3)
    with pytest.raises(ValueError, match="plain namespace"):
        publish_tables(warehouse, "north; south")


def test_star_schema_deduplicates_dimensions_and_adds_unknown_member(
    spark, shop, warehouse
):
    categories = create_df(
        spark, "categories", [(1, None), (1, "Tea"), (1, "tea"), (None, "Spoons")]
    )
    gold_star_schema(spark, shop.replacing(categories=categories), warehouse)
    assert to_multiset(warehouse.read("gold_dim_category")) == to_multiset(
        [("1", 1, "Tea"), ("unknown", None, None)]
    )
    assert to_multiset(warehouse.read(EXCLUDED_ROWS_REPORT)) == to_multiset(
        [("categories", 1, 2), ("categories", None, 1)]
    )
    keys = warehouse.read(SALES_FACT).select(*[f"{name}_key" for name in DIMENSIONS])
    assert to_multiset(keys) == {
        ("1", "1", "11", "21"): 2,
        ("1", "unknown", "12", "21"): 1,
        ("2", "unknown", "12", "21"): 1,
    }


def find_files_containing(folder, text):
    return [
        file
        for file in Path(folder).rglob("*.parquet")
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_values_from_all_files_and_is_idempotent(
    spark, shop, warehouse, tmp_path
):
    # Bo Reed's last order was 38 days before the latest order in the dataset.
    assert not any(
        row.erased
        for row in customer_data_erasure(
            spark, shop, warehouse, retention_days=38
        ).collect()
    )
    assert len(find_files_containing(tmp_path, "Bo Reed")) == 3
    for target in (warehouse, warehouse.location):
        customers = customer_data_erasure(spark, shop, target, retention_days=37)
        assert to_multiset(customers.filter("erased")) == to_multiset(
            [(2, None, None, None, "Upland", True, 1, 0)]
        )
        assert not find_files_containing(
            tmp_path, "Bo Reed"
        ) and not find_files_containing(tmp_path, "Elmby")
        assert to_multiset(
            warehouse.read(ERASURE_LOG).select("customer_id")
        ) == to_multiset([(2,)])
        assert warehouse.read(ERASURE_LEFTOVERS_REPORT).isEmpty()


def test_erasure_reports_but_does_not_delete_copies_from_previous_runs(
    spark, shop, warehouse, tmp_path
):
    store_silver(warehouse, shop, "customers")
    customer_data_erasure(spark, shop, warehouse.location, retention_days=37)
    (file,) = find_files_containing(tmp_path, "Bo Reed")
    assert to_multiset(warehouse.read(ERASURE_LEFTOVERS_REPORT)) == to_multiset(
        [(f"file:{file.parent}",)]
    )


def test_storefront_consolidation_updates_silver_and_gold_idempotently(
    spark, shop, warehouse
):
    # The malformed lines are synthetic test data.
    lines = [
        "order_id,product_id,quantity,price_at_purchase",
        "501,11,9,1",
        "501,11,3,1",
        "502,11,1,2",
    ]
    lines += ["503,,1,1", "1,1,x,1"]
    payments = [
        "payment_id,order_id,payment_method,amount,payment_status,payment_date",
        "902,502,,25,Success,",
    ]
    files = [
        ("order_items", "a.csv", lines),
        ("categories", "b.csv", ["category_name,category_id", "Pots,2"]),
    ]
    source = shop.replacing(
        csv_lines=create_delivery(spark, *files, ("payments", "c.csv", payments))[
            "csv_lines"
        ]
    )
    for _ in range(2):
        summary = storefront_consolidation(spark, source, warehouse)
        assert ("order_items", 2, 1, 1, 5) in to_multiset(summary)
        assert dict(warehouse.read(CATEGORY_REVENUE).collect()) == {
            "Tea": 23,
            "Pots": 55,
        }
        details = warehouse.read(ORDER_DETAILS).select("order_id", "line_total")
        assert to_multiset(details) == to_multiset(
            [(501, 3), (501, 30), (502, 25), (502, 2), (503, 18)]
        )
        assert ("902", 502, None, 25, "Success", None) in to_multiset(
            warehouse.read("silver_payments")
        )
    rejected = [("a.csv", 5, "503,,1,1", "key"), ("a.csv", 6, "1,1,x,1", "type")]
    assert to_multiset(
        warehouse.read("quarantine_storefront_order_items")
    ) == to_multiset(rejected)
