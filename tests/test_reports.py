"""Test the main reports against hand-calculated results for the sample tea shop."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import to_multiset, create_shop
from tillstone import Shop
from tillstone.jobs import discover_batch_jobs

JOBS = discover_batch_jobs()

# January orders: 501 totals 38.50 and 502 (cancelled) totals 25.00. February order: 503 totals 18.00.
EXPECTED_RESULTS = {
    "revenue_by_customer": [(1, "Ada Moss", Decimal("56.50")), (2, "Bo Reed", 25)],
    "revenue_by_month": [(2025, 1, Decimal("63.50")), (2025, 2, 18)],
    "revenue_by_product": [(12, "Teapot", 55), (11, "Green tea", Decimal("26.50"))],
    "revenue_by_seller": [(21, "Kiln", Decimal("81.50"))],
    "quantity_by_product": [(11, "Green tea", 6), (12, "Teapot", 2)],
    "successful_payments_by_method": [("Card", Decimal("56.50"))],
    "order_status_pivot": [(2, 1, 0, 0, 0)],
    "orders_per_customer": [(1, 2), (2, 1)],
    "average_order_value": [(pytest.approx(81.5 / 3),)],
    "completed_revenue": [(Decimal("56.50"),)],
    "cancellation_rate": [(3, 1, pytest.approx(100 / 3))],
    "customer_revenue_rank": [
        (1, "Ada Moss", Decimal("56.50"), 1),
        (2, "Bo Reed", 25, 2),
    ],
    "monthly_growth": [
        (2025, 1, Decimal("63.50"), None, None),
        (2025, 2, 18, Decimal("63.50"), pytest.approx(-4550 / 63.5)),
    ],
    "high_water_mark": [(date(2025, 2, 27), 503, 3, 1)],
}


@pytest.fixture
def shop(spark, exports):
    return Shop.from_csv(spark, exports)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_returns_expected_rows_in_order(spark, shop, name):
    assert list(map(tuple, JOBS[name](spark, shop).collect())) == EXPECTED_RESULTS[name]


def test_report_can_exclude_cancelled_orders(spark, shop):
    filtered_shop = shop.replacing(
        orders=shop["orders"].filter("order_status != 'Cancelled'")
    )
    assert to_multiset(JOBS["revenue_by_month"](spark, filtered_shop)) == to_multiset(
        [(2025, 1, Decimal("38.50")), (2025, 2, 18)]
    )


@pytest.mark.parametrize(("across_years", "january"), [(False, None), (True, -100)])
def test_growth_spans_years_only_when_enabled_and_is_null_after_zero_revenue(
    spark, across_years, january
):
    sales = [
        (None, 7),
        (date(2024, 12, 1), 10),
        (date(2025, 1, 1), 0),
        (date(2025, 3, 1), 4),
        (date(2025, 5, 1), 6),
    ]
    shop = create_shop(
        spark,
        orders=[
            (order_id, 1, order_date, "Delivered")
            for order_id, (order_date, _) in enumerate(sales)
        ],
        order_items=[
            (order_id, 1, 1, Decimal(price))
            for order_id, (_, price) in enumerate(sales)
        ],
    )
    growth_rates = [
        row.growth_percentage
        for row in JOBS["monthly_growth"](spark, shop, across_years).collect()
    ]
    assert growth_rates == [None, None, january, None, 50]


@pytest.mark.parametrize(
    ("name", "options", "column", "expected"),
    [
        (
            "customer_state_label",
            {"state": "Upland"},
            "customer_label",
            ["Other Customer", "Upland Customer"],
        ),
        ("top_products_by_month", {"places": 1}, "product_id", [11, 12]),
        ("orders_on_date", {"date": date(2025, 1, 20)}, "order_id", [502]),
        (
            "product_abc_classes",
            {"a_percent": 50, "b_percent": 60},
            "abc_class",
            ["A", "C"],
        ),
        ("basket_pairs", {"min_orders": 1}, "lift", [0.75]),
    ],
)
def test_options_take_effect(spark, shop, name, options, column, expected):
    assert (
        sorted(row[column] for row in JOBS[name](spark, shop, **options).collect())
        == expected
    )


def at(day, hour=0):
    return datetime(2026, 1, day, hour)


@pytest.fixture
def shop_with_feed(spark):
    """Order 1 stays open, 2 is delivered, 3 is returned, and 4 is new with one late-arriving update."""
    order_date = date(2025, 12, 30)
    existing_orders = [
        (1, "Pending"),
        (2, "Pending"),
        (2, "Preparing"),
        (3, "Delivered"),
        (None, "Pending"),
    ]
    updates = [
        (1, 1, at(1), 4, "Pending"),
        (3, 1, at(3, 6), 4, "Preparing"),
        (4, 1, at(2), 2, "Delivered"),
    ]
    updates += [(2, 2, at(2), 4, "Pending"), *[(5, 2, at(3), 3, "Returned")] * 2]
    return create_shop(
        spark,
        orders=[
            (order_id, 7, order_date, status) for order_id, status in existing_orders
        ],
        order_updates=[(*update[:4], 7, order_date, update[4]) for update in updates],
    )


def test_backlog_starts_from_existing_orders(spark, shop_with_feed):
    daily_counts = {
        "Pending": [2, 2, 1],
        "Preparing": [1, 0, 1],
        "Out for Delivery": [0, 0, 0],
    }
    expected = [
        (date(2026, 1, day), status, n)
        for status, counts in daily_counts.items()
        for day, n in enumerate(counts, 1)
    ]
    assert to_multiset(
        JOBS["open_order_backlog"](spark, shop_with_feed)
    ) == to_multiset(expected)


def test_transition_from_stored_status_is_counted_with_null_duration(
    spark, shop_with_feed
):
    assert to_multiset(
        JOBS["order_status_transitions"](spark, shop_with_feed)
    ) == to_multiset(
        [
            ("Preparing", "Delivered", 1, None, None),
            ("Delivered", "Returned", 1, None, None),
            ("Pending", "Preparing", 1, 54, 54),
        ]
    )


def test_feed_reports_show_late_updates_and_merge_preview(spark, shop_with_feed):
    assert to_multiset(
        JOBS["feed_delivery_report"](spark, shop_with_feed)
    ) == to_multiset([(1, 3, 0, 2, 0), (2, 3, 1, 2, 1)])
    expected_preview = [
        (2, "update", 2, "order_status"),
        (3, "update", 1, "order_status"),
    ]
    expected_preview.append((4, "insert", 0, ""))
    assert to_multiset(
        JOBS["orders_merge_preview"](spark, shop_with_feed)
    ) == to_multiset(expected_preview)


def test_misspelled_status_is_reported_with_suggested_correction(spark):
    # The misspellings are synthetic test data.
    orders = [
        (1, 1, None, status)
        for status in ("Canceled", "Canceled", " pending", "Lost", "Delivered")
    ]
    result = JOBS["misspelled_statuses"](
        spark, create_shop(spark, orders=orders, payments=[])
    )
    assert to_multiset(result.select("meant", "row_count")) == to_multiset(
        [("Cancelled", 2), ("Pending", 1), (None, 1)]
    )


def test_long_outage_does_not_lower_alert_baseline(spark):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(120)]
    orders = [(None, None, day, None) for day in days[:40] + days[75:]] * 100
    alerts = JOBS["order_volume_alerts"](spark, create_shop(spark, orders=orders))
    assert to_multiset(alerts) == to_multiset(
        [(day, 0, 100, "missing") for day in days[40:75]]
    )


@pytest.fixture
def shop_with_debts(spark):
    """Five orders worth 10 each. The first has a duplicate line item; the unparseable amount is synthetic."""
    payments = [
        (11, 1, "10", "2025-01-01"),
        *[(12, 2, "4", "2024-12-30")] * 2,
        (13, 3, "n/a", "2025-01-01"),
    ]
    payments += [(14, 4, "10", "2025-01-01"), (15, 4, "10", "2025-01-01")]
    return create_shop(
        spark,
        customers=[(1, "Ada Moss", None, None, None, date(2025, 1, 4))],
        orders=[
            (order, order, date(2025, 3 if order == 5 else 1, 1), "Delivered")
            for order in range(1, 6)
        ],
        order_items=[(order, 1, 1, Decimal(10)) for order in [1, *range(1, 6)]],
        payments=[
            (payment, order, "Card", amount, "Success", day)
            for payment, order, amount, day in payments
        ],
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("receivables_aging", [(0, 1, 10, 0, 0), (31, 1, 6, 1, 10)]),
        ("double_charges", [(4, 10, 10, 2, 10)]),
        (
            "timeline_violations",
            [
                (
                    "order_before_registration",
                    1,
                    1,
                    None,
                    date(2025, 1, 1),
                    date(2025, 1, 4),
                    3,
                ),
                *[
                    (
                        "payment_before_order",
                        2,
                        None,
                        12,
                        date(2024, 12, 30),
                        date(2025, 1, 1),
                        2,
                    )
                ]
                * 2,
            ],
        ),
        (
            "payment_value_formats",
            [
                ("amount", "99", 3, 3, "10"),
                ("amount", "9", 2, 2, "4"),
                ("amount", "n/a", 1, 0, "n/a"),
                ("payment_date", "9999-99-99", 6, 6, "2024-12-30"),
            ],
        ),
    ],
)
def test_payment_check_returns_expected_rows(spark, shop_with_debts, name, expected):
    assert to_multiset(JOBS[name](spark, shop_with_debts)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            "customer_directory",
            ["name", "city"],
            [("Ada Moss", "Oakford"), ("Bo Reed", "Elmby")],
        ),
        ("revenue_by_category", ["*"], [("Tea", 26.5), ("Pots, cups", 55)]),
        (
            "order_category_lines",
            ["category_name", "line_total"],
            [("Tea", 8.5), ("Tea", 18), ("Pots, cups", 30), ("Pots, cups", 25)],
        ),
        (
            "order_customer_lines",
            ["customer_id", "line_total"],
            [(1, 8.5), (1, 30), (2, 25), (1, 18)],
        ),
        ("orders_from_id", ["order_id"], [(503,)]),
        (
            "new_and_returning_revenue",
            ["*"],
            [(date(2025, 1, 1), 2, 0, 63.5, 0), (date(2025, 2, 1), 0, 1, 0, 18)],
        ),
    ],
)
def test_listing_returns_expected_rows(spark, shop, name, columns, expected):
    assert to_multiset(JOBS[name](spark, shop).select(*columns)) == to_multiset(
        expected
    )
