"""Tests for the shuffle, sort and storage costs of jobs. All rows are synthetic."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import to_multiset, create_df, settings, create_shop, stopping_before
from tests.test_landing import create_delivery
from tillstone import Shop
from tillstone.jobs import discover_batch_jobs
from tillstone.operators import pagerank, tasks
from tillstone.operators.merge import replace_keys
from tillstone.plans import settlement
from tillstone.plans.catalog import publish_tables
from tillstone.sources.csv_files import read_csv, write_csv

JOBS = discover_batch_jobs()


@pytest.fixture
def shop(spark, exports):
    """Provide a small shop with automatic broadcast joins disabled, so it is planned like a large one."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Shop.from_csv(spark, exports)


@pytest.fixture
def writes(monkeypatch):
    """Capture the query plan of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, *args, **kwargs):
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return plans


def explain_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_shuffles(plans, *columns):
    """Count the shuffles whose input includes all of ``columns``."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "".join(plans))
    return sum(
        set(columns) <= set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in exchange_inputs
    )


def test_consolidation_does_not_shuffle_order_items_with_customer_columns(
    spark, shop, writes
):
    csv_lines_df = create_delivery(
        spark, ("categories", "b.csv", ["category_name,category_id", "Pots,2"])
    )["csv_lines"]
    JOBS["storefront_consolidation"](spark, shop.replacing(csv_lines=csv_lines_df))
    assert count_shuffles(writes, "quantity") and not count_shuffles(
        writes, "quantity", "name"
    )


def test_published_tables_use_zstd_compression(spark, warehouse):
    warehouse.overwrite("numbers", spark.range(3))
    publish_tables(warehouse, "east", ["numbers"])
    assert {
        file.split(".")[-2] for file in spark.table("east.numbers").inputFiles()
    } == {"zstd"}


@pytest.fixture
def rebalanced(spark, monkeypatch):
    """Capture the row count of every DataFrame given a rebalance hint."""
    row_counts, df_class = [], type(spark.range(0))
    original_hint = df_class.hint

    def capture_hint(df, name, *columns):
        if name == "rebalance":
            row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(df_class, "hint", capture_hint)
    return row_counts


def test_unchanged_rows_are_copied_without_shuffle(spark, warehouse, rebalanced):
    rows = [(i, i % 2) for i in range(100)] + [(None, 1)]
    warehouse.overwrite(
        "numbers",
        create_df(spark, "id long, half int", rows * 2),
        partition_by=["half"],
    )
    keys_df = create_df(spark, "id int", [(7,), (7,), (500,), (None,)])
    updates_df = create_df(spark, "id long, half int", [(7, 0)])
    stored_df = replace_keys(warehouse, "numbers", keys_df, updates_df, "id")
    assert to_multiset(stored_df) == to_multiset(
        [row for row in rows * 2 if row[0] != 7] + [(7, 0)]
    )
    assert rebalanced == [202, 1]


def test_fact_table_is_shuffled_twice_for_four_dimensions(spark, shop):
    assert (
        count_shuffles(
            [explain_plan(JOBS["gold_star_schema"](spark, shop))], "quantity"
        )
        == 2
    )


def test_splitting_adjacency_list_preserves_hub_score(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "LINKS_PER_LIST", 50)
    order_items = [
        (order_id, product_id, 1, None)
        for order_id in range(1, 1001)
        for product_id in (0, order_id)
    ]
    ranked = JOBS["copurchase_centrality"](
        spark, create_shop(spark, order_items=order_items), iterations=2
    ).collect()
    hub_score = leaf_score = 1 / 1001
    for _ in range(2):
        hub_score, leaf_score = (
            0.15 / 1001 + 0.85 * 1000 * leaf_score,
            0.15 / 1001 + 0.85 * hub_score / 1000,
        )
    assert [row.neighbours for row in sorted(ranked)] == [1000] + [1] * 1000
    assert [row.score for row in sorted(ranked)] == pytest.approx(
        [hub_score] + [leaf_score] * 1000, rel=1e-12
    )


def test_compressed_csv_export_round_trips(spark, tmp_path):
    df = create_df(
        spark, "categories", [(1, "two\nlines"), (2, ""), (None, ' a,"b" '), (3, None)]
    )
    write_csv(df, str(tmp_path / "export"), "gzip")
    assert list(tmp_path.glob("export/*.csv.gz"))
    assert to_multiset(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_multiset(df)


def test_basket_pairs_partitions_scale_with_pair_count(spark, writes, monkeypatch):
    monkeypatch.setattr("tillstone.operators.tasks.ROWS_PER_TASK", 9)
    order_items = [
        (order_id, product_id, 1, None)
        for order_id in range(3)
        for product_id in range(10)
    ]
    original_conf = spark.conf.getAll
    assert (
        JOBS["basket_pairs"](spark, create_shop(spark, order_items=order_items)).count()
        == 45
    )
    assert re.search(r"hashpartitioning\(item#\w+, other#\w+, 15\)", "".join(writes))
    assert spark.conf.getAll == original_conf


def test_erasure_shuffles_only_order_items_of_erased_customers(spark, shop, rebalanced):
    JOBS["customer_data_erasure"](spark, shop, retention_days=37)
    assert rebalanced == [1]


def test_recommendation_partitions_scale_with_purchase_count(
    spark, shop, writes, monkeypatch
):
    monkeypatch.setattr("tillstone.operators.tasks.ROWS_PER_TASK", 2)
    items_df = create_df(
        spark,
        "order_items",
        [(501 + product_id % 3, product_id, 1, None) for product_id in range(22)],
    )
    JOBS["product_recommendations"](
        spark, shop.replacing(order_items=items_df), held_out_days=1
    )
    assert re.search(
        r"hashpartitioning\(customer_id#\w+, product_id#\w+, 11\)", writes[0]
    )


@pytest.mark.parametrize("small_order", [256, 2])
def test_settlement_range_partitions_only_large_orders(
    spark, warehouse, writes, monkeypatch, small_order
):
    monkeypatch.setattr(settlement, "SMALL_ORDER", small_order)
    payments = [
        (1, 1, "1"),
        (2, 1, "-9999999999999999.98"),
        (3, 2, "5"),
        (4, None, "7"),
    ]
    shop = create_shop(
        spark,
        products=[(1, "a", 1, 8, None, None), (2, "b", 1, 7, None, None)],
        order_items=[(1, product_id, 1, Decimal(1)) for product_id in (1, 2, 3)],
        payments=[
            (payment_id, order_id, "Card", amount, "Success", None)
            for payment_id, order_id, amount in payments
        ],
    )
    settlement.seller_settlement(spark, shop, warehouse)
    share_cents_df = warehouse.read(settlement.LEDGER).selectExpr(
        "payment_id", "seller_id", "share * 100"
    )
    third = 10**18 // 3
    expected_shares = [
        (1, 7, 34),
        (1, 8, 33),
        (1, None, 33),
        (2, 7, -third),
        (2, 8, -third),
        (2, None, 1 - third),
    ]
    assert to_multiset(share_cents_df) == to_multiset(
        [*expected_shares, (3, None, 500), (4, None, 700)]
    )
    assert ("rangepartitioning" in "".join(writes)) == (small_order == 2)


def test_all_layers_use_zstd_compression(spark, shop, warehouse):
    tables = [
        row.table_name
        for row in JOBS["load_layers"](spark, shop, warehouse, resume=True).collect()
    ]
    assert {
        file.split(".")[-2]
        for table in tables
        for file in warehouse.read(table).inputFiles()
    } == {"zstd"}


def test_resumed_load_derives_partition_count_from_stored_order_items(
    spark, shop, warehouse, writes, monkeypatch
):
    monkeypatch.setattr("tillstone.operators.tasks.ROWS_PER_TASK", 2)
    items_df = create_df(spark, "order_items", [(501, 11, 1, None)] * 30)
    with stopping_before("silver_order_items"):
        JOBS["load_layers"](spark, shop.replacing(order_items=items_df), warehouse)
    assert ("gold_customer_orders_details", 2, 30) in JOBS["load_layers"](
        spark, shop, warehouse, resume=True
    ).collect()
    assert set(
        re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", "".join(writes))
    ) == {"15"}


def test_load_sorts_large_month_partition_in_multiple_tasks(
    spark, shop, warehouse, monkeypatch
):
    monkeypatch.setitem(tasks.SCAN_BYTES, "spark.sql.files.maxPartitionBytes", 1 << 20)
    monkeypatch.setitem(
        tasks.SHUFFLE_BYTES, "spark.sql.adaptive.advisoryPartitionSizeInBytes", 2000
    )
    columns = [
        "id order_id",
        "id customer_id",
        "DATE'2025-03-01' order_date",
        "'Pending' order_status",
    ]
    orders_df = spark.range(8000, numPartitions=4).selectExpr(columns)
    original_conf = spark.conf.getAll
    JOBS["load_layers"](spark, shop.replacing(orders=orders_df), warehouse)
    stored_df = warehouse.read("silver_orders")
    assert len(stored_df.inputFiles()) == 4 and to_multiset(
        stored_df.select(orders_df.columns)
    ) == to_multiset(orders_df)
    assert spark.conf.getAll == original_conf


def test_order_details_are_written_without_rebalance(spark, shop, rebalanced):
    assert JOBS["gold_customer_orders_details"](spark, shop).count() == 4
    assert not rebalanced


def test_order_details_partitions_scale_with_row_count(
    spark, shop, writes, monkeypatch
):
    monkeypatch.setattr("tillstone.operators.tasks.ROWS_PER_TASK", 2)
    item = shop["order_items"].first()
    items_df = create_df(spark, "order_items", [tuple(item)] * 26)
    original_conf = spark.conf.getAll
    assert (
        JOBS["gold_customer_orders_details"](
            spark, shop.replacing(order_items=items_df)
        ).count()
        == 26
    )
    assert set(re.findall(r"hashpartitioning\(order_id#\w+, (\d+)\)", writes[0])) == {
        "13"
    }
    assert spark.conf.getAll == original_conf


def test_rollup_shuffles_order_items_once_without_writes(spark, shop, writes):
    plan = explain_plan(JOBS["revenue_rollup"](spark, shop))
    assert not writes and count_shuffles([plan], "order_id", "product_id") == 1


def test_customer_columns_are_shuffled_per_order_not_per_item(spark, shop):
    plans = [explain_plan(JOBS["order_detail_full"](spark, shop))]
    assert count_shuffles(plans, "city") and not count_shuffles(
        plans, "city", "quantity"
    )


def test_category_join_does_not_sort_by_product_id(spark, shop):
    assert not re.search(
        r"product_id#\w+ ASC", explain_plan(JOBS["order_category_lines"](spark, shop))
    )


def test_product_join_does_not_sort(spark, shop):
    assert "Sort" not in explain_plan(JOBS["order_product_lines"](spark, shop))
