"""Tests for incremental loads: upserts, selective file rewrites and recovery from interruptions."""

from datetime import date, datetime

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from tests.support import to_multiset, create_df, create_shop, stopping_before
from tillstone.marketplace.changes import ORDER_COLUMNS
from tillstone.marketplace.marks import compute_high_water_marks
from tillstone.operators.merge import AmbiguousMergeError, merge_into
from tillstone.plans.batches import MERGE_LOG, REJECTED_UPDATES, orders_merge_log
from tillstone.plans.gold import (
    ORDER_DETAILS,
    gold_customer_orders_details,
    refresh_gold_after_merge,
)
from tillstone.plans.incremental import (
    HELD_ORDERS,
    prepare_new_orders,
    append_orders_after_high_water_mark,
)
from tillstone.plans.merges import rewrite_order_month_partitions
from tillstone.plans.silver import SILVER_ORDERS, store_silver, stored_orders
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import open_warehouse

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 10) for month in (1, 2, 3, 4))

ORDERS = [
    (1, 10, JANUARY, "Pending"),
    (2, 20, FEBRUARY, "Pending"),
    (3, 30, MARCH, "Pending"),
    (None, 40, None, None),
]


def make_update(update_id, batch_no, *order_fields):
    """Build a change feed row timestamped ``update_id`` hours after midnight on 2026-01-01."""
    return (update_id, batch_no, datetime(2026, 1, 1, update_id), *order_fields)


UPDATES = [
    make_update(1, 1, 2, 20, MARCH, "Preparing"),
    make_update(2, 1, 4, 40, APRIL, "Pending"),
    make_update(3, 2, 4, 40, APRIL, "Delivered"),
    make_update(4, 2, 5, 50, APRIL, "Pending"),
    make_update(5, 2, None, 60, APRIL, "Pending"),
]
EXPECTED_ORDERS = [
    ORDERS[0],
    UPDATES[0][3:],
    ORDERS[2],
    ORDERS[3],
    UPDATES[2][3:],
    UPDATES[3][3:],
]
EXPECTED_MERGE_LOG = [(1, 2, 0, 1, 1, 5), (2, 3, 1, 1, 1, 6)]


@pytest.fixture
def shop(spark):
    return create_shop(spark, orders=ORDERS, order_updates=UPDATES)


def read_silver_orders(warehouse):
    return to_multiset(warehouse.read(SILVER_ORDERS).select(*ORDER_COLUMNS))


values = st.none() | st.integers(0, 5)


@pytest.mark.parametrize("partition_by", [[], ["value"]], ids=["whole", "partitioned"])
@given(st.lists(st.tuples(values, values)), st.dictionaries(st.integers(0, 8), values))
@example([(1, 1), (1, 2), (None, 1), (2, None)], {1: None, 3: 2})
def test_merge_upserts_rows_and_is_idempotent(spark, partition_by, target, source):
    target_keys = {key for key, _ in target}
    expected = [(key, source.get(key, value)) for key, value in target]
    expected += [
        (key, value) for key, value in source.items() if key not in target_keys
    ]
    warehouse = open_warehouse(spark, None)
    source_df = create_df(spark, "key long, value long", list(source.items()))
    warehouse.overwrite(
        "pairs",
        create_df(spark, "key long, value long", target),
        partition_by=partition_by,
    )
    for _ in range(2):
        assert to_multiset(
            merge_into(warehouse, "pairs", source_df, "key")
        ) == to_multiset(expected)


@pytest.mark.parametrize("partition_by", [[], ["value"]], ids=["whole", "partitioned"])
def test_insert_only_merge_does_not_rewrite_files(spark, warehouse, partition_by):
    before_df = warehouse.overwrite(
        "pairs",
        create_df(spark, "key long, value long", [(1, 7)]),
        partition_by=partition_by,
    )
    after_df = merge_into(
        warehouse, "pairs", create_df(spark, "key long, value long", [(2, 7)]), "key"
    )
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())


@pytest.mark.parametrize(
    "source", [[(1, "a"), (1, "b")], [(None, "a")]], ids=["repeated_key", "null_key"]
)
def test_merge_rejects_duplicate_or_null_source_keys(spark, warehouse, source):
    warehouse.overwrite(
        "names", create_df(spark, "key long, name string", [(1, "old")])
    )
    with pytest.raises(AmbiguousMergeError):
        merge_into(
            warehouse, "names", create_df(spark, "key long, name string", source), "key"
        )
    assert to_multiset(warehouse.read("names")) == to_multiset([(1, "old")])


def test_merge_moves_orders_clears_empty_partitions_and_preserves_other_files(
    spark, shop, warehouse
):
    original_files = set(stored_orders(warehouse, shop).inputFiles())
    report_df = rewrite_order_month_partitions(spark, shop, warehouse)
    retained_files = original_files & set(warehouse.read(SILVER_ORDERS).inputFiles())
    assert retained_files == {
        file for file in original_files if "order_month=2/" not in file
    }
    assert read_silver_orders(warehouse) == to_multiset(EXPECTED_ORDERS)
    expected_partitions = [
        (2025, 1, 1, 1, False),
        (2025, 2, 1, 0, True),
        (2025, 3, 1, 2, True),
        (2025, 4, 0, 2, True),
    ]
    assert to_multiset(report_df) == to_multiset(
        [(None, None, 1, 1, False), *expected_partitions]
    )


def test_batches_are_merged_once_and_null_id_updates_are_quarantined(
    spark, shop, warehouse
):
    assert to_multiset(
        orders_merge_log(spark, shop, warehouse, stop_after=1)
    ) == to_multiset(EXPECTED_MERGE_LOG[:1])
    assert to_multiset(
        orders_merge_log(spark, shop, warehouse.location)
    ) == to_multiset(EXPECTED_MERGE_LOG)
    final_version = warehouse.version(SILVER_ORDERS)
    assert to_multiset(
        orders_merge_log(spark, shop, warehouse.location)
    ) == to_multiset(EXPECTED_MERGE_LOG)
    assert warehouse.version(SILVER_ORDERS) == final_version
    assert to_multiset(warehouse.read(REJECTED_UPDATES)) == to_multiset(UPDATES[4:])


@pytest.mark.parametrize(
    "table",
    [SILVER_ORDERS, MERGE_LOG],
    ids=["during_the_merge", "before_the_log_entry"],
)
def test_interrupted_batch_load_resumes_with_same_result(spark, shop, warehouse, table):
    orders_merge_log(spark, shop, warehouse, stop_after=1)
    after_first_batch = read_silver_orders(warehouse)
    with stopping_before(table):
        orders_merge_log(spark, shop, warehouse)
    assert read_silver_orders(warehouse) == (
        after_first_batch if table == SILVER_ORDERS else to_multiset(EXPECTED_ORDERS)
    )

    assert to_multiset(
        orders_merge_log(spark, shop, warehouse.location)
    ) == to_multiset(EXPECTED_MERGE_LOG)
    assert read_silver_orders(warehouse) == to_multiset(EXPECTED_ORDERS)
    assert to_multiset(warehouse.read(REJECTED_UPDATES)) == to_multiset(UPDATES[4:])


def test_all_batches_are_replayed_after_orders_reload(spark, shop, warehouse):
    orders_merge_log(spark, shop, warehouse)
    store_silver(warehouse, shop, "orders")
    assert to_multiset(orders_merge_log(spark, shop, warehouse)) == to_multiset(
        EXPECTED_MERGE_LOG
    )
    assert read_silver_orders(warehouse) == to_multiset(EXPECTED_ORDERS)


def test_new_orders_start_after_high_water_marks_and_merge_idempotently(
    spark, shop, warehouse
):
    high_water_marks = compute_high_water_marks(stored_orders(warehouse, shop))
    batch_df = prepare_new_orders(
        high_water_marks,
        create_df(
            spark, "orders", [(None, 8, None, "Pending"), (1, 7, APRIL, "Delivered")]
        ),
    )
    expected_new_orders = [
        (4, 7, date(2025, 3, 13), "Delivered"),
        (5, 8, date(2025, 3, 13), "Pending"),
    ]
    assert to_multiset(batch_df) == to_multiset(
        [(*expected_new_orders[0], 1, 2025, 3), (*expected_new_orders[1], 0, 2025, 3)]
    )
    for _ in range(2):
        merge_into(warehouse, SILVER_ORDERS, batch_df, "order_id")
        assert read_silver_orders(warehouse) == to_multiset(
            ORDERS + expected_new_orders
        )


def test_append_is_idempotent_and_held_orders_persist_across_loads(spark, warehouse):
    updates = [
        make_update(1, 1, 7, 1, APRIL, "Pending"),
        make_update(2, 1, 8, 1, MARCH, "Pending"),
        make_update(3, 1, 9, 1, None, None),
    ]
    for _ in range(2):
        append_orders_after_high_water_mark(
            spark, create_shop(spark, orders=ORDERS, order_updates=updates), warehouse
        )
        assert read_silver_orders(warehouse) == to_multiset([*ORDERS, updates[0][3:]])
        assert dict(
            warehouse.read(HELD_ORDERS).select("order_id", "outcome").collect()
        ) == {8: "late", 9: "undated"}

    update_with_date = make_update(4, 2, 9, 1, date(2025, 5, 1), "Pending")
    append_orders_after_high_water_mark(
        spark, create_shop(spark, order_updates=[update_with_date]), warehouse
    )
    assert read_silver_orders(warehouse) == to_multiset(
        [*ORDERS, updates[0][3:], update_with_date[3:]]
    )
    assert to_multiset(warehouse.read(HELD_ORDERS).select("order_id")) == to_multiset(
        [(8,)]
    )


def test_gold_refresh_matches_full_rebuild_after_interruption_or_rerun(
    spark, shop_folders, warehouse
):
    shop = Shop.from_parquet(spark, shop_folders["awkward"])
    stale_rows = to_multiset(gold_customer_orders_details(spark, shop, warehouse))
    with stopping_before(ORDER_DETAILS):
        refresh_gold_after_merge(spark, shop, warehouse)

    rebuilt_rows = to_multiset(
        gold_customer_orders_details(
            spark, shop.replacing(orders=warehouse.read(SILVER_ORDERS))
        )
    )
    assert rebuilt_rows != stale_rows
    for _ in range(2):
        assert (
            to_multiset(refresh_gold_after_merge(spark, shop, warehouse))
            == rebuilt_rows
        )
