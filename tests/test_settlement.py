"""Test seller statements against a reference allocation using Python's arbitrary-precision integers."""

import re
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

from tests.support import to_multiset, connect_duckdb, create_shop
from tillstone.plans.settlement import LEDGER, seller_settlement


def parse_month(text):
    try:
        return date.fromisoformat(
            re.fullmatch(r" *(\d{4}-\d\d-\d\d) *", text)[1]
        ).replace(day=1)
    except (TypeError, ValueError):
        return None


def brute_force_settlement(conn):
    listings = conn.sql(
        "SELECT product_id, min(seller_id) FROM shop_products GROUP BY product_id"
    ).fetchall()
    seller_by_product = dict(listings) | {None: None}
    order_weights = defaultdict(Counter)
    shares = defaultdict(list)
    is_valid = "order_id IS NOT NULL AND quantity > 0 AND price_at_purchase > 0"
    for order, product, quantity, price in set(
        conn.sql(f"FROM shop_order_items WHERE {is_valid}").fetchall()
    ):
        order_weights[order][seller_by_product.get(product)] += quantity * int(
            price * 100
        )
    for _, order, _, amount, status, day in set(
        conn.sql("FROM shop_payments").fetchall()
    ):
        if status == "Success" and re.fullmatch(
            r" *-?[0-9]{1,16}([.][0-9]{1,2})? *", amount or ""
        ):
            cents, weights = int(Decimal(amount) * 100), order_weights.get(
                order, Counter([None])
            )
            quotas = {
                seller: divmod(abs(cents) * weight, weights.total())
                for seller, weight in weights.items()
            }
            remainder = abs(cents) - sum(
                base_cents for base_cents, _ in quotas.values()
            )
            ranked_sellers = sorted(
                quotas, key=lambda seller: (-quotas[seller][1], seller is None, seller)
            )
            for rank, seller in enumerate(ranked_sellers):
                shares[seller, parse_month(day)].append(
                    (quotas[seller][0] + (rank < remainder)) * (-1 if cents < 0 else 1)
                )
    return [
        (*key, len(cents), Decimal(sum(cents)) / 100) for key, cents in shares.items()
    ]


def test_statements_match_brute_force(spark, shop_folder):
    with connect_duckdb(shop_folder) as conn:
        assert to_multiset(seller_settlement(spark, shop_folder)) == to_multiset(
            brute_force_settlement(conn)
        )


def test_allocates_remainder_to_lowest_seller_id_and_unmatched_payments_to_null_seller(
    spark, warehouse
):
    payments = [(1, 1, "1"), (2, 1, "-0.02"), (3, 2, "5")]
    shop = create_shop(
        spark,
        products=[(1, "a", 1, 8, None, None), (2, "b", 1, 7, None, None)],
        order_items=[(1, product, 1, Decimal(1)) for product in (1, 2, 3)],
        payments=[
            (payment, order, "Card", amount, "Success", None)
            for payment, order, amount in payments
        ],
    )
    seller_settlement(spark, shop, warehouse)
    ledger_cents = warehouse.read(LEDGER).selectExpr(
        "payment_id", "seller_id", "share * 100"
    )
    expected_shares = [
        (1, 7, 34),
        (1, 8, 33),
        (1, None, 33),
        (2, 7, -1),
        (2, 8, -1),
        (2, None, 0),
    ]
    assert to_multiset(ledger_cents) == to_multiset([*expected_shares, (3, None, 500)])
