"""Test streaming jobs with late and duplicate rows, and with replays of partially or fully written micro-batches."""

import itertools
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests.support import Stopped, to_multiset, create_df, create_shop, stopping_before
from tillstone.jobs import STREAMING_JOBS
from tillstone.plans.silver import SILVER_ORDERS, store_silver, stored_orders
from tillstone.streaming.orders import (
    APPLIED_CHANGES,
    HOURLY_STATUS_COUNTS,
    SEEN_CHANGES,
    get_order_fulfilment,
)
from tillstone.streaming.payments import (
    QUARANTINED_PAYMENTS,
    UNPAID_ORDERS,
    read_ingested_payments,
    read_matched_payments,
)
from tillstone.streaming.revenue import LIVE_CATEGORY_REVENUE
from tillstone.streaming.runner import read_parquet_stream


class StreamHarness:
    """Writes input rows as Parquet files and runs a streaming job on them."""

    def __init__(self, warehouse, folder, job, **options):
        self.warehouse = warehouse
        self.folder = folder
        self.options = options
        self.job, self.tables = STREAMING_JOBS[job]
        self.numbers = itertools.count()

    def deliver(self, *rows_per_table):
        for table, rows in zip(self.tables, rows_per_table, strict=True):
            df = create_df(self.warehouse.spark, table, rows).coalesce(1)
            df.write.parquet(f"{self.folder}/{table}/{next(self.numbers)}")
        return self

    def run(self):
        streams = [
            read_parquet_stream(self.warehouse.spark, f"{self.folder}/{table}", table)
            for table in self.tables
        ]
        self.job(*streams, warehouse=self.warehouse, **self.options).awaitTermination()

    def run_twice(self):
        """Fail after the micro-batch is written but before it is committed, then restart to replay it."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise Stopped

            return original_foreach_batch(writer, process_and_fail)

        with mock.patch.object(DataStreamWriter, "foreachBatch", failing_foreach_batch):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                self.run()
        self.run()


def at(day, hour=0, minute=0):
    return datetime(2026, 1, day, hour, minute)


def make_update(update_id, changed_at, order_id, status):
    return (update_id, 1, changed_at, order_id, 7, date(2026, 1, 1), status)


def payment(payment_id, order_id, payment_date, amount="5", status="Success"):
    return (payment_id, order_id, "Card", amount, status, payment_date)


def test_payments_are_ingested_exactly_once(warehouse, tmp_path):
    # The unparseable amount is synthetic test data.
    valid = payment(1, 1, "2026-01-01")
    invalid = payment(2, 1, "2026-01-01", amount="n/a")
    harness = StreamHarness(warehouse, tmp_path, "ingest_payments")
    harness.deliver([valid, valid, invalid]).run_twice()
    with stopping_before(QUARANTINED_PAYMENTS):
        harness.deliver([valid, invalid]).run()
    harness.run()
    payments = read_ingested_payments(warehouse).select(
        "payment_id", "amount", "destination"
    )
    assert to_multiset(payments) == {
        ("1", Decimal(5), "silver"): 3,
        ("2", None, "quarantine"): 2,
    }
    assert to_multiset(warehouse.read(QUARANTINED_PAYMENTS)) == {invalid: 2}


def test_older_update_does_not_overwrite_newer_update(spark, warehouse, tmp_path):
    stored_orders(
        warehouse, create_shop(spark, orders=[(1, 7, date(2025, 5, 1), "Pending")] * 2)
    )
    harness = StreamHarness(warehouse, tmp_path, "upsert_orders")
    harness.deliver(
        [make_update(5, at(3), 1, "Delivered"), make_update(6, at(3), 2, "Pending")]
    ).run_twice()
    late_updates = [
        make_update(9, at(2), 1, "Preparing"),
        make_update(7, at(3), 2, "Cancelled"),
        make_update(8, at(4), None, "Pending"),
    ]
    with stopping_before(APPLIED_CHANGES):
        harness.deliver(late_updates).run()
    harness.deliver([make_update(6, at(3), 2, "Pending")]).run()
    orders = warehouse.read(SILVER_ORDERS).select(
        "order_id", "order_status", "order_year"
    )
    assert to_multiset(orders) == {(1, "Delivered", 2026): 2, (2, "Cancelled", 2026): 1}


def test_streamed_updates_are_reapplied_after_orders_reload(spark, warehouse, tmp_path):
    shop = create_shop(spark, orders=[(1, 7, date(2025, 5, 1), "Pending")])
    store_silver(warehouse, shop, "orders")
    harness = StreamHarness(warehouse, tmp_path, "upsert_orders")
    harness.deliver(
        [make_update(5, at(3), 1, "Delivered"), make_update(6, at(3), 2**40, "Pending")]
    ).run()
    store_silver(warehouse, shop, "orders")
    harness.run()
    orders = warehouse.read(SILVER_ORDERS).select("order_id", "order_status")
    assert to_multiset(orders) == to_multiset([(1, "Delivered"), (2**40, "Pending")])


def test_category_revenue_updates_after_each_batch(spark, warehouse, tmp_path):
    products = [(1, "Green", 1, 1, Decimal(4), 1), (2, "Pot", 2, 1, Decimal(30), 1)]
    shop = create_shop(spark, products=products, categories=[(1, "Tea"), (2, None)])
    harness = StreamHarness(warehouse, tmp_path, "track_category_revenue", shop=shop)
    harness.deliver([(1, 1, 2, Decimal(4)), (1, 3, 1, Decimal(9))]).run()
    assert to_multiset(warehouse.read(LIVE_CATEGORY_REVENUE)) == to_multiset(
        [("Tea", 1, Decimal(8))]
    )
    harness.deliver([(1, 1, 2, Decimal(4)), (2, 2, None, Decimal(30))]).run_twice()
    assert to_multiset(warehouse.read(LIVE_CATEGORY_REVENUE)) == to_multiset(
        [("Tea", 2, Decimal(16)), (None, 1, None)]
    )


def test_updates_are_counted_once_by_event_hour_regardless_of_lateness(
    warehouse, tmp_path
):
    first_update = make_update(1, at(1, 9, 59), 1, "Pending")
    later_update = make_update(2, at(30), None, None)
    harness = StreamHarness(warehouse, tmp_path, "count_hourly_statuses")
    harness.deliver([first_update, first_update, later_update]).run_twice()
    with stopping_before(HOURLY_STATUS_COUNTS):
        harness.deliver([first_update, make_update(3, at(1, 9), 2, "Pending")]).run()
    with stopping_before(SEEN_CHANGES):
        harness.run()
    harness.run()
    assert to_multiset(warehouse.read(HOURLY_STATUS_COUNTS)) == to_multiset(
        [(at(1, 9), "Pending", 2), (at(30), None, 1)]
    )


def test_order_stays_unpaid_until_successful_payment_within_term(warehouse, tmp_path):
    order_date = date(2026, 1, 31)
    harness = StreamHarness(warehouse, tmp_path, "match_payments")
    with stopping_before(UNPAID_ORDERS):
        harness.deliver(
            [(1, 7, order_date, "Pending"), (2, 7, order_date, "Pending")],
            [payment(30, 3, "2026-03-01")],
        ).run()
    harness.run_twice()
    assert to_multiset(
        read_matched_payments(warehouse).select("order_id", "payment_id")
    ) == to_multiset([(1, None), (2, None)])

    ineligible = [
        payment(20, 2, "2026-02-08"),
        payment(21, 2, "2026-02-01", status="Declined"),
    ]
    harness.deliver(
        [(3, 7, date(2026, 3, 1), "Pending")],
        [payment(10, 1, "2026-02-07"), *ineligible],
    ).run_twice()
    matched = read_matched_payments(warehouse).select(
        "order_id", "payment_id", "days_to_pay"
    )
    assert to_multiset(matched) == to_multiset(
        [(1, 10, 7), (2, None, None), (3, 30, 0)]
    )


def test_payment_matching_handles_min_and_max_sentinel_dates(warehouse, tmp_path):
    harness = StreamHarness(warehouse, tmp_path, "match_payments")
    harness.deliver([(1, 7, date.min, None), (2, 7, date.max, None)], []).run()
    harness.deliver(
        [], [payment(10, 1, "0001-01-02"), payment(20, 2, "9999-12-31")]
    ).run()
    assert dict(
        read_matched_payments(warehouse).select("payment_id", "days_to_pay").collect()
    ) == {10: 1, 20: 0}


def test_late_updates_adjust_order_open_and_close_times(warehouse, tmp_path):
    harness = StreamHarness(warehouse, tmp_path, "track_fulfilment")
    harness.deliver(
        [
            make_update(1, at(3), 1, "Delivered"),
            make_update(2, at(1), 2, "Pending"),
            make_update(3, at(2), 3, None),
        ]
    ).run()
    assert to_multiset(get_order_fulfilment(warehouse).select("outcome")) == {
        ("delivered",): 1,
        ("open",): 2,
    }

    late_updates = [
        make_update(4, at(1), 1, "Pending"),
        make_update(5, at(2, 0, 30), 1, "Cancelled"),
        make_update(6, at(5), None, "Pending"),
    ]
    harness.deliver(late_updates).run_twice()
    assert sorted(map(tuple, get_order_fulfilment(warehouse).collect())) == [
        (1, at(1), at(2, 0, 30), 24.5, "cancelled"),
        (2, at(1), None, None, "overdue"),
        (3, at(2), None, None, "open"),
    ]
