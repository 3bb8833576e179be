"""Check that sketch-based estimates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

from tests.support import connect_duckdb
from tillstone.analytics.estimates import (
    QUANTILES,
    approx_frequent_products,
    approx_monthly_buyers,
    approx_order_value_quantiles,
)


def test_monthly_buyers_are_within_five_percent(spark, shop_folder):
    exact = connect_duckdb(shop_folder).sql("""
        WITH months AS (
            SELECT category_id, date_trunc('month', order_date)::DATE AS month, list(DISTINCT customer_id) AS ids
            FROM shop_orders JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND category_id IS NOT NULL
            GROUP BY ALL
        )
        SELECT category_id, month, len(ids),
            list_unique(flatten(list(ids) OVER (PARTITION BY category_id, year(month) ORDER BY month)))
        FROM months ORDER BY ALL
    """)
    for actual, expected in zip(
        sorted(approx_monthly_buyers(spark, shop_folder).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert all(
            abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
            for estimate, exact_count in zip(actual[2:], expected[2:])
        )


def test_order_value_quantiles_are_observed_values_within_rank_error(
    spark, shop_folder
):
    exact = connect_duckdb(shop_folder).sql("""
        SELECT month, list(value ORDER BY value)
        FROM (
            SELECT date_trunc('month', order_date)::DATE AS month, order_id,
                sum(quantity * price_at_purchase::DECIMAL(28, 2)) AS value
            FROM shop_orders JOIN shop_order_items USING (order_id)
            GROUP BY ALL
        )
        WHERE month IS NOT NULL AND value IS NOT NULL
        GROUP BY month ORDER BY month
    """)
    result = sorted(approx_order_value_quantiles(spark, shop_folder).collect())
    for row, (month, values) in zip(result, exact.fetchall(), strict=True):
        assert (row.month_start, row.order_count) == (month, len(values))
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_frequent_products_match_exact_counts(spark, shop_folder):
    exact = connect_duckdb(shop_folder).sql("""
        SELECT product_id, count(*) FROM shop_order_items WHERE product_id IS NOT NULL
        GROUP BY product_id HAVING count(*) * 200 >= (SELECT count(product_id) FROM shop_order_items)
    """)
    assert dict(approx_frequent_products(spark, shop_folder).collect()) == dict(
        exact.fetchall()
    )
