"""Tests for ingesting unvalidated CSV files into the landing layer. Malformed lines are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_shop, stopping_before
from tillstone.plans.landing import (
    LANDED_FILES,
    LANDED_ROWS,
    MALFORMED_LINES,
    overwrite_bronze_table,
    load_landing_csv,
    ingest_order_items_csv,
    load_typed_csv,
)
from tillstone.plans.silver import silver_sellers
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import SchemaMismatchError

MONDAY_FILE = (
    "orders",
    "monday.csv",
    ["id,note", '1,"a,b"', "", "id,note", '2,"open', "3"],
)
TUESDAY_FILE = ("orders", "tuesday.csv", ["x,x", "4,5"])


def create_delivery(spark, *files, **tables):
    lines = [
        (entity, file_name, line_no, text)
        for entity, file_name, file_lines in files
        for line_no, text in enumerate(file_lines, 1)
    ]
    return create_shop(
        spark,
        csv_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
        **tables
    )


def read_landed_rows(warehouse):
    return sorted(
        map(
            tuple,
            warehouse.read(LANDED_ROWS)
            .select("file_name", "line_no", "fields")
            .collect(),
        )
    )


def test_landing_preserves_lineage_and_loads_each_file_once(spark, warehouse):
    load_landing_csv(spark, create_delivery(spark, MONDAY_FILE), warehouse)
    manifest_df = load_landing_csv(
        spark, create_delivery(spark, MONDAY_FILE, TUESDAY_FILE), warehouse
    )
    assert to_multiset(manifest_df) == to_multiset(
        [
            ("orders", "monday.csv", 5, 1, 1, 2, 1),
            ("orders", "tuesday.csv", 1, 0, 0, 0, 1),
        ]
    )
    assert read_landed_rows(warehouse) == [
        ("monday.csv", 2, {"id": "1", "note": "a,b"}),
        ("tuesday.csv", 2, {"x#1": "4", "x#2": "5"}),
    ]
    assert to_multiset(
        warehouse.read(MALFORMED_LINES).select("line_no", "line_text")
    ) == to_multiset([(5, '2,"open'), (6, "3")])


def test_retry_replaces_load_interrupted_before_manifest_write(spark, warehouse):
    with stopping_before(LANDED_FILES):
        load_landing_csv(spark, create_delivery(spark, MONDAY_FILE), warehouse)
    load_landing_csv(spark, create_delivery(spark, MONDAY_FILE), warehouse)
    assert (
        len(read_landed_rows(warehouse)),
        warehouse.read(MALFORMED_LINES).count(),
    ) == (1, 2)


def test_modified_file_replaces_its_rows_after_interrupted_load(spark, warehouse):
    extended_file = (*MONDAY_FILE[:2], [*MONDAY_FILE[2][:2], "7,new", "8"])
    corrected_file = ("orders", "friday.csv", ["x", "2"])
    load_landing_csv(
        spark,
        create_delivery(
            spark, MONDAY_FILE, TUESDAY_FILE, ("orders", "friday.csv", ["x", "1"])
        ),
        warehouse,
    )
    with stopping_before(LANDED_FILES):
        load_landing_csv(
            spark, create_delivery(spark, extended_file, corrected_file), warehouse
        )
    manifest_df = load_landing_csv(
        spark, create_delivery(spark, extended_file, corrected_file), warehouse
    )
    line_counts = dict(manifest_df.select("file_name", "data_lines").collect())
    assert (manifest_df.count(), line_counts) == (
        3,
        {"monday.csv": 3, "tuesday.csv": 1, "friday.csv": 1},
    )
    assert read_landed_rows(warehouse) == [
        ("friday.csv", 2, {"x": "2"}),
        ("monday.csv", 2, {"id": "1", "note": "a,b"}),
        ("monday.csv", 3, {"id": "7", "note": "new"}),
        ("tuesday.csv", 2, {"x#1": "4", "x#2": "5"}),
    ]
    assert to_multiset(
        warehouse.read(MALFORMED_LINES).select("line_text")
    ) == to_multiset([("8",)])


def test_order_items_are_mapped_by_header_or_quarantined_with_raw_text(
    spark, warehouse
):
    header = "Quantity,note,price_at_purchase,product_id,order_id"
    reordered_columns_file = (
        "order_items",
        "moved.csv",
        [header, " 2 ,gift,9.5,,1", "two,,9.5,7,1", "2,,9.5"],
    )
    missing_columns_file = ("order_items", "short.csv", ["order_id,quantity", "1,2"])
    ingest_order_items_csv(
        spark,
        create_delivery(spark, reordered_columns_file, missing_columns_file),
        warehouse,
    )
    assert to_multiset(warehouse.read("bronze_landed_order_items")) == to_multiset(
        [(1, "moved.csv", 2, 1, None, 2, Decimal("9.5"))]
    )
    assert to_multiset(
        warehouse.read("quarantine_landed_order_items").drop("line_id")
    ) == to_multiset(
        [
            ("moved.csv", 3, "two,,9.5,7,1", "type"),
            ("moved.csv", 4, "2,,9.5", "malformed"),
            ("short.csv", 2, "1,2", "header"),
        ]
    )


def test_typed_csv_load_can_feed_silver_layer(spark, warehouse):
    header = "seller_id,seller_name,city,rating,joining_date"
    lines = [
        header,
        '1,"Kiln, The",,4.5,2024-02-29',
        "2,Loom,Elmby,NaN,2024-01-01",
        "3,Mill,Elmby,4,2023-02-29",
    ]
    counts_df = load_typed_csv(
        spark, create_delivery(spark, ("sellers", "all.csv", lines)), warehouse
    )
    assert to_multiset(counts_df.filter("entity = 'sellers'")) == to_multiset(
        [("sellers", 1, 0, 0, 2)]
    )
    silver_df = silver_sellers(
        spark, Shop.from_warehouse(warehouse, "bronze_landed"), warehouse
    )
    assert to_multiset(silver_df) == to_multiset(
        [(1, "Kiln, The", None, 4.5, date(2024, 2, 29))]
    )


def test_overwrite_with_changed_schema_requires_replace_schema(spark, warehouse):
    shop = create_delivery(
        spark, MONDAY_FILE, TUESDAY_FILE, orders=[(9, 9, None, "Pending")]
    )
    with pytest.raises(SchemaMismatchError):
        overwrite_bronze_table(spark, shop, warehouse, replace_schema=False)
    assert to_multiset(warehouse.read("bronze_orders")) == to_multiset(
        [(9, 9, None, "Pending")]
    )
    overwrite_bronze_table(spark, shop, warehouse)
    assert [row.asDict() for row in warehouse.read("bronze_orders").collect()] == [
        {"id": "1", "note": "a,b"}
    ]
