"""Tests that evaluate models on holdout data against simple baselines computed outside Spark."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, connect_duckdb, create_df, create_shop
from tillstone import Shop
from tillstone.models import recommendations
from tillstone.models.anomalies import order_line_anomalies
from tillstone.models.cancellation import cancellation_risk, predict_cancellation_risk
from tillstone.models.forecast import (
    category_demand_forecast,
    forecast_category_demand,
    forecast_demand,
)
from tillstone.models.recommendations import (
    get_top_unpurchased_products,
    product_recommendations,
)
from tillstone.models.segments import customer_segments

LATEST_ORDER_DATE_SQL = "(SELECT max(order_date) FROM shop_orders)"


def squared_error(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def area_under_roc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    negatives = np.sort(scores[labels == 0])
    positives = scores[labels == 1]
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def test_segments_are_at_least_as_compact_as_single_feature_quintiles(
    spark, shop_folder
):
    rows = sorted(customer_segments(spark, shop_folder).collect())
    expected_rfm = connect_duckdb(shop_folder).sql(f"""
        SELECT customer_id, {LATEST_ORDER_DATE_SQL} - max(order_date), count(DISTINCT order_id),
            sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS monetary
        FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_status = 'Delivered'
        GROUP BY customer_id HAVING monetary > 0 ORDER BY customer_id
    """)
    assert [row[:4] for row in rows] == expected_rfm.fetchall()
    labels = np.array([row.segment for row in rows])
    assert set(labels) <= set(range(5))
    if len(rows) < 100:
        return

    points = np.array(
        [
            [row.recency_days, math.log(row.frequency), math.log(row.monetary)]
            for row in rows
        ]
    )
    points = (points - points.mean(0)) / points.std(0)
    centroids = np.array([points[labels == label].mean(0) for label in range(5)])
    assert set(labels) == set(range(5))
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    quintiles = [
        np.argsort(np.argsort(feature, kind="stable")) * 5 // len(rows)
        for feature in points.T
    ]
    assert squared_error(points, labels) <= min(
        squared_error(points, quintile_labels) for quintile_labels in quintiles
    )


def test_recommendations_exclude_purchases_and_beat_best_seller_baseline(
    spark, shop_folder, warehouse
):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, is_holdout in connect_duckdb(shop_folder).sql(f"""
        SELECT customer_id, product_id, order_date > {LATEST_ORDER_DATE_SQL} - 90
        FROM shop_orders JOIN shop_order_items USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
    """).fetchall():
        if is_holdout:
            holdout_purchases.add((customer, product))
        else:
            train_purchases[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(list)
    for customer, rank, product in sorted(
        product_recommendations(spark, shop_folder, warehouse).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    assert set(recommended) <= set(train_purchases)
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        baseline_products = list(
            islice((product for product in best_sellers if product not in products), 10)
        )
        assert (
            len(recommended[customer])
            == len(set(recommended[customer]))
            == len(baseline_products)
        )
        assert all(
            product in buyer_counts and product not in products
            for product in recommended[customer]
        )
        hits += sum(
            (customer, product) in holdout_purchases
            for product in recommended[customer]
        )
        baseline_hits += sum(
            (customer, product) in holdout_purchases for product in baseline_products
        )

    assert tuple(warehouse.read("report_product_recommendations").first()) == (
        hits,
        baseline_hits,
    )
    if len(train_purchases) >= 500:
        assert hits > baseline_hits


def test_recommendations_skip_purchased_products_across_rank_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "PLACES_PER_STRETCH", 4)
    purchases = {
        1: set(range(1, 20)) - {5, 13},
        2: {20},
        3: set(range(1, 21)),
        4: set(range(2, 21)),
    }
    purchases_df = create_df(
        spark,
        "customer_id long, product_id long",
        [(c, p) for c, ps in purchases.items() for p in ps],
    )
    members_df = create_df(
        spark,
        "customer_id long, group int, bought long",
        [(c, 0, len(ps)) for c, ps in purchases.items()],
    )
    ranking_df = create_df(
        spark,
        "group int, position long, product_id long",
        [(0, p, p) for p in range(1, 21)],
    )
    assert sorted(
        map(
            tuple,
            get_top_unpurchased_products(
                purchases_df, members_df, ranking_df, 3
            ).collect(),
        )
    ) == [
        *[(1, 1, 5), (1, 2, 13), (1, 3, 20)],
        *[(2, 1, 1), (2, 2, 2), (2, 3, 3)],
        (4, 1, 1),
    ]


def test_cancellation_risk_beats_state_average_baseline_and_is_calibrated(
    spark, shop_folder, warehouse
):
    rows = sorted(cancellation_risk(spark, shop_folder, warehouse).collect())
    holdout_rows = connect_duckdb(shop_folder).sql(f"""
        WITH examples AS (
            SELECT order_id, state, (order_status = 'Cancelled')::INT AS cancelled,
                order_date > {LATEST_ORDER_DATE_SQL} - 90 AS is_late
            FROM (FROM shop_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1)
            LEFT JOIN (SELECT customer_id, min(state) AS state FROM shop_customers GROUP BY ALL) USING (customer_id)
            WHERE order_date IS NOT NULL AND order_status IN ('Cancelled', 'Delivered')
        )
        SELECT order_id, cancelled, coalesce(share, (SELECT avg(cancelled) FROM examples WHERE NOT is_late))
        FROM examples
        LEFT JOIN (SELECT state, avg(cancelled) AS share FROM examples WHERE NOT is_late GROUP BY ALL) USING (state)
        WHERE is_late ORDER BY order_id
    """).fetchall()
    assert [row[:2] for row in rows] == [row[:2] for row in holdout_rows]
    assert all(0 <= row.risk <= 1 for row in rows)
    labels = [row.cancelled for row in rows]
    risks = [row.risk for row in rows]
    if sum(labels) < 100:
        return

    auc = area_under_roc(risks, labels)
    assert auc > area_under_roc([row[2] for row in holdout_rows], labels)
    assert abs(np.mean(risks) - np.mean(labels)) < 0.05
    assert warehouse.read(
        "report_cancellation_risk"
    ).first().area_under_roc == pytest.approx(auc)


def test_cancellation_risk_does_not_leak_holdout_labels(spark, data_dir):
    shop = Shop.from_parquet(spark, data_dir / "sf0.001")
    status = F.col("order_status")
    is_holdout = F.col("order_date") > date(2025, 12, 31) - timedelta(90)
    flipped_status = (
        F.when(is_holdout & (status == "Cancelled"), "Delivered")
        .when(is_holdout & (status == "Delivered"), "Cancelled")
        .otherwise(status)
    )
    flipped_shop = shop.replacing(
        orders=shop["orders"].withColumn("order_status", flipped_status)
    )
    original_risks, flipped_risks = (
        dict(cancellation_risk(spark, s).select("order_id", "risk").collect())
        for s in (shop, flipped_shop)
    )
    assert original_risks and original_risks == pytest.approx(flipped_risks)


def test_every_dated_open_order_with_unique_id_is_scored(spark, shop_folder):
    rows = sorted(predict_cancellation_risk(spark, shop_folder).collect())
    open_orders = connect_duckdb(shop_folder).sql("""
        SELECT order_id FROM (FROM shop_orders QUALIFY count(order_id) OVER (PARTITION BY order_id) = 1)
        WHERE order_date IS NOT NULL AND order_status IN ('Pending', 'Preparing', 'Out for Delivery') ORDER BY order_id
    """)
    assert [row[:1] for row in rows] == open_orders.fetchall()
    assert all(0 <= row.risk <= 1 for row in rows)


def test_open_order_risk_matches_cancellation_rate_of_similar_orders(spark):
    order_date = date(2025, 1, 1)
    states = ["Fickle", "Steady"]
    cancelled_ids = {
        order for order in range(400) if order % 20 in (0, 1, 2, 4, 6, 8, 10)
    }
    closed_orders = [
        (
            order,
            order,
            order_date,
            "Cancelled" if order in cancelled_ids else "Delivered",
        )
        for order in range(400)
    ]
    shop = create_shop(
        spark,
        orders=[
            *closed_orders,
            (400, 400, order_date, "Pending"),
            (401, 401, order_date, "Preparing"),
            (402, None, order_date, "Pending"),
        ],
        customers=[
            (customer, None, None, None, states[customer % 2], None)
            for customer in range(402)
        ],
        order_items=[],
    )
    assert dict(predict_cancellation_risk(spark, shop).collect()) == pytest.approx(
        {400: 0.6, 401: 0.1, 402: 0.35}, abs=0.03
    )


def test_forecast_beats_seasonal_naive_baseline(spark, shop_folder, warehouse):
    connection = connect_duckdb(shop_folder)
    latest_date = connection.sql(f"SELECT {LATEST_ORDER_DATE_SQL}").fetchall()[0][0]
    order_counts = connection.sql(f"""
        SELECT (category_id, order_date - {LATEST_ORDER_DATE_SQL} + 28), count(DISTINCT order_id)
        FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
        WHERE order_date IS NOT NULL AND category_id IS NOT NULL GROUP BY category_id, order_date
    """)
    demand = Counter(dict(order_counts.fetchall()))
    rows = category_demand_forecast(spark, shop_folder, warehouse).collect()
    keys = [(row.category_id, (row.order_date - latest_date).days + 28) for row in rows]
    assert sorted(keys) == sorted(
        {
            (category, horizon)
            for category, day in demand
            if day <= 0
            for horizon in range(1, 29)
        }
    )
    assert [row.actual for row in rows] == [demand[key] for key in keys]
    assert all(0 <= row.forecast < math.inf for row in rows)
    if sum(row.actual for row in rows) < 1000:
        return

    model_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    baseline_error = sum(
        (demand[category, (day - 1) % 7 - 6] - demand[category, day]) ** 2
        for category, day in keys
    )
    assert model_error <= 0.9 * baseline_error
    assert tuple(
        warehouse.read("report_category_demand_forecast").first()
    ) == pytest.approx((model_error, baseline_error))


def test_forecast_beats_baseline_on_high_volume_noise_free_demand(spark):
    cutoff_date = date(2025, 12, 3)

    def simulate_demand(day):
        order_date = cutoff_date + timedelta(day)
        promotion_factor = 1 + math.exp(
            -(((order_date - date(order_date.year, 10, 18)).days / 8) ** 2)
        )
        return round(
            1000
            * (1500 + day)
            * (1.5 if order_date.weekday() >= 5 else 1)
            * promotion_factor
        )

    history_df = create_df(
        spark,
        "category_id long, day int, demand long",
        [(1, day, simulate_demand(day)) for day in range(-900, 1)],
    )
    rows = forecast_demand(history_df, F.lit(cutoff_date), 28).collect()
    model_error = sum((row.forecast - simulate_demand(row.day)) ** 2 for row in rows)
    assert model_error < 0.5 * sum(
        (simulate_demand((row.day - 1) % 7 - 6) - simulate_demand(row.day)) ** 2
        for row in rows
    )


def test_forecast_uses_full_demand_history(spark):
    def compute_peak_ratio(historical_peak):
        rows = [
            (1, day, historical_peak if day < -730 and day % 7 == 0 else 100)
            for day in range(-1100, 1)
        ]
        history_df = create_df(spark, "category_id long, day int, demand long", rows)
        forecast_df = forecast_demand(history_df, F.lit(date(2025, 6, 1)), 7)
        forecast_by_day = dict(forecast_df.select("day", "forecast").collect())
        return forecast_by_day[7] / forecast_by_day[6]

    assert compute_peak_ratio(100) == pytest.approx(1, abs=0.01)
    assert compute_peak_ratio(400) > 1.2


@pytest.mark.parametrize(
    "days", [[0], range(-13, 1), range(-99, 1), [-20_000, *range(-460, 1)]], ids=len
)
def test_forecast_handles_varying_history_lengths(spark, days):
    def simulate_demand(day):
        return 200 if day % 7 == 3 and len(days) > 1 else 100

    history_df = create_df(
        spark,
        "category_id long, day int, demand long",
        [(1, day, simulate_demand(day)) for day in days],
    )
    rows = forecast_demand(history_df, F.lit(date(2025, 6, 20)), 28).collect()
    assert [row.forecast for row in rows] == pytest.approx(
        [simulate_demand(row.day) for row in rows], rel=0.15
    )


def test_forecast_does_not_leak_holdout_demand(spark, data_dir):
    shop = Shop.from_parquet(spark, data_dir / "sf0.001")
    filtered_orders_df = shop["orders"].filter(
        ~F.col("order_date").between(date(2025, 12, 4), date(2025, 12, 30))
    )
    original_forecast, filtered_forecast = (
        {
            row[:2]: row.forecast
            for row in category_demand_forecast(spark, source).collect()
        }
        for source in (shop, shop.replacing(orders=filtered_orders_df))
    )
    assert original_forecast and original_forecast == pytest.approx(filtered_forecast)


def test_future_forecast_matches_backtest_for_same_period(spark, shop_folder):
    shop = Shop.from_parquet(spark, shop_folder)
    horizon_end_df = shop["orders"].select(
        F.date_add(F.max("order_date"), 28).alias("order_date")
    )
    extended_shop = shop.replacing(
        orders=shop["orders"].unionByName(horizon_end_df, allowMissingColumns=True)
    )
    future_forecast = {
        row[:2]: row.forecast for row in forecast_category_demand(spark, shop).collect()
    }
    assert future_forecast == pytest.approx(
        {
            row[:2]: row.forecast
            for row in category_demand_forecast(spark, extended_shop).collect()
        }
    )


def test_anomalies_include_entry_errors_but_not_discounts_or_wholesale(spark):
    typical_items = [
        (order, product, 1 + order % 3, Decimal(100))
        for order in range(30)
        for product in (1, 2, 3)
    ]
    benign_items = [
        (40, 1, 1, Decimal(60)),
        (41, 1, 60, Decimal(90)),
        (41, 2, 50, Decimal(90)),
    ]
    benign_items += [
        (42, 1, -900, Decimal(100)),
        (43, 8, 1, Decimal(7)),
        (44, None, None, None),
    ]
    benign_items += [(50, 1, -222, Decimal(100))] * 2 + [
        (45, 1, -(2**31), Decimal(100))
    ]
    entry_errors = {
        (50, 1, 222, Decimal(100)): "quantity_high",
        (51, 2, 1, Decimal(1000)): "price_high",
        (52, 3, 1, Decimal(1)): "price_low",
        (53, 9, 1, Decimal(500)): "price_high",
        (None, None, 5000, Decimal(5)): "quantity_high",
    }
    shop = create_shop(
        spark,
        order_items=typical_items + benign_items + list(entry_errors),
        products=[(9, "rare", 1, 1, Decimal(5), 1)],
    )
    anomalies = order_line_anomalies(spark, shop).collect()
    assert to_multiset([(row[:4], row.reason) for row in anomalies]) == to_multiset(
        list(entry_errors.items())
    )
    assert [row.order_id for row in anomalies if row.is_reversed] == [50]


def test_anomaly_baseline_adapts_to_low_volume_products(spark):
    bulk_items = [
        (10 * product + order, product, 24, Decimal(3))
        for product in range(1, 7)
        for order in range(product)
    ]
    entry_error = (99, 4, 2400, Decimal(3))
    anomalies_df = order_line_anomalies(
        spark, create_shop(spark, order_items=[*bulk_items, entry_error], products=[])
    )
    assert [row[:4] for row in anomalies_df.collect()] == [entry_error]


def test_anomalies_are_rare_and_include_all_extreme_quantities(spark, data_dir):
    shop = Shop.from_parquet(spark, data_dir / "sf0.01")
    anomalies_df = order_line_anomalies(spark, shop)
    is_extreme = F.col("quantity") > 1000
    assert (
        anomalies_df.filter(is_extreme).count()
        == shop["order_items"].filter(is_extreme).count()
        > 0
    )
    assert anomalies_df.count() < shop["order_items"].count() / 200
    assert anomalies_df.filter(
        is_extreme & (F.col("verdict") != "implausible")
    ).isEmpty()
