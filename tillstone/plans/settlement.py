"""Allocate each successful payment across the sellers of its order, exact to the cent."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import month_start
from tillstone.functions.money import line_total
from tillstone.marketplace.refine import parse_payment_columns
from tillstone.operators.checks import require_row_count, value_counts
from tillstone.operators.frames import (
    hint_shuffle_hash,
    allow_skew_join_split,
    union_all,
)
from tillstone.operators.ordered import with_row_number
from tillstone.sources.schemas import PaymentStatus
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

LEDGER = "seller_ledger"
STATEMENTS = "seller_statements"

# Maximum combined number of payments and sellers for an order to be processed in a single task.
SMALL_ORDER = 256

_INTEGRAL_DECIMAL_TYPE = "decimal(38,0)"


def seller_settlement(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish each seller's share of each successful payment, and monthly statements reconciled with the payments.

    Payments are prorated by the value of each seller's order items using the largest remainder method: shares are
    truncated to cents, and leftover cents go to the largest remainders, with ties broken by the lowest seller id.
    Unattributable amounts are assigned to a null seller. Exact duplicate payments and order items count once.
    Fails if the statement and payment totals differ for any month.
    """
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    successful = (
        shop["payments"]
        .filter(F.col("payment_status") == PaymentStatus.SUCCESS)
        .distinct()
    )
    parsed = successful.withColumns(parse_payment_columns()).dropna(subset=["amount"])
    month = month_start("payment_date").alias("payment_month")
    row_id = F.monotonically_increasing_id().alias("payment")
    payments = materialize(
        parsed.select(row_id, "payment_id", "order_id", month, "amount")
    )

    ledger = warehouse.overwrite(
        LEDGER, _allocate_payments(payments, _compute_seller_weights(shop))
    )
    totals = F.count("*").alias("payment_count"), F.sum("share").cast(
        "decimal(38,2)"
    ).alias("collected")
    statements = warehouse.overwrite(
        STATEMENTS, ledger.groupBy("seller_id", "payment_month").agg(*totals)
    )

    entries = payments.select("payment_month", "amount").union(
        statements.select("payment_month", -F.col("collected"))
    )
    balances = entries.groupBy("payment_month").agg(F.sum("amount").alias("balance"))
    require_row_count(
        f"months of {STATEMENTS} that do not add up",
        0,
        balances.filter(F.col("balance") != 0).count(),
    )
    return statements


def _compute_seller_weights(shop: Shop) -> DataFrame:
    """Compute each seller's ``weight`` per order: the total value of their items in cents."""
    sellers = (
        shop["products"]
        .groupBy("product_id")
        .agg(F.min("seller_id").alias("seller_id"))
    )
    is_valid = (
        F.col("order_id").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price_at_purchase") > 0)
    )
    items = (
        shop["order_items"]
        .filter(is_valid)
        .distinct()
        .join(hint_shuffle_hash(sellers), "product_id", "left")
    )
    total_cents = F.sum((line_total() * 100).cast(_INTEGRAL_DECIMAL_TYPE))
    return materialize(
        items.groupBy("order_id", "seller_id").agg(total_cents.alias("weight"))
    )


def _allocate_payments(payments: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the ``share`` of each payment for each ``seller_id``."""
    without_order = payments.filter(F.isnull("order_id"))
    with_order = payments.dropna(subset=["order_id"])
    shares = [
        without_order.withColumns(
            {"seller_id": F.lit(None), "share": F.col("amount").cast("decimal(18,2)")}
        )
    ]
    order_sizes = value_counts(
        with_order.select("order_id").union(weights.select("order_id")), ["order_id"]
    )
    large_orders, inputs = materialize(
        order_sizes.filter(F.col("row_count") > SMALL_ORDER)
    ), [with_order, weights]
    if not large_orders.isEmpty():
        shares.append(
            _allocate_large_orders(
                *[
                    allow_skew_join_split(
                        df.join(large_orders, "order_id", "left_semi")
                    )
                    for df in inputs
                ]
            )
        )
        inputs = [
            allow_skew_join_split(df.join(large_orders, "order_id", "left_anti"))
            for df in inputs
        ]
    shares.append(_allocate_small_orders(*inputs))
    return union_all(
        df.select(*payments.columns, "seller_id", "share") for df in shares
    ).drop("payment")


def _allocate_small_orders(payments: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate payments using windows that reuse the join's partitioning, avoiding another shuffle."""
    payment_window = Window.partitionBy("order_id", "payment")
    allocations = payments.join(weights, "order_id", "left").fillna(1, ["weight"])
    allocations = _with_quotient_and_remainder(
        allocations.withColumn("total", F.sum("weight").over(payment_window))
    )
    rank_window = payment_window.orderBy(*_largest_remainder_order())
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = {
        "place": F.row_number().over(rank_window),
        "spare": F.col("cents") - F.sum("quotient").over(full_window),
    }
    return _with_share(allocations.withColumns(window_columns))


def _allocate_large_orders(payments: DataFrame, weights: DataFrame) -> DataFrame:
    """Allocate payments for skewed orders, distributing each order and even each payment across tasks."""
    totals = weights.groupBy("order_id").agg(F.sum("weight").alias("total"))
    allocations = payments.join(
        allow_skew_join_split(weights.join(allow_skew_join_split(totals), "order_id")),
        "order_id",
        "left",
    )
    allocations = materialize(
        _with_quotient_and_remainder(allocations.fillna(1, ["weight", "total"]))
    )
    leftover_cents = allocations.groupBy("payment").agg(
        (F.max("cents") - F.sum("quotient")).alias("spare")
    )
    return _with_share(
        with_row_number(
            allocations, "place", _largest_remainder_order(), ["payment"]
        ).join(allow_skew_join_split(leftover_cents), "payment")
    )


def _with_quotient_and_remainder(allocations: DataFrame) -> DataFrame:
    allocations = allocations.withColumn(
        "cents", (F.abs("amount") * 100).cast("bigint")
    )
    allocations = allocations.withColumn(
        "part", _prorate(F.col("cents"), F.col("weight"), F.col("total"))
    )
    return allocations.select("*", "part.*").drop("part", "weight", "total")


def _largest_remainder_order() -> list[Column]:
    return [F.desc("remainder"), F.asc_nulls_last("seller_id")]


def _with_share(allocations: DataFrame) -> DataFrame:
    cents = F.col("quotient") + (F.col("place") <= F.col("spare")).cast("int")
    signed_cents = (
        F.when(F.col("amount") < 0, -cents).otherwise(cents).cast("decimal(18,0)")
    )
    return allocations.withColumn(
        "share", (signed_cents * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
    )


def _prorate(cents: Column, weight: Column, total_weight: Column) -> Column:
    """Return the exact ``quotient`` and ``remainder`` of ``cents * weight / total_weight``, in 64 bits if possible."""
    product = F.try_multiply(cents, weight.try_cast("bigint"))
    divisor = total_weight.try_cast("bigint")
    quotient = F.call_function("div", product, divisor)
    remainder = (product % divisor).cast(_INTEGRAL_DECIMAL_TYPE)
    fast_path = F.struct(quotient.alias("quotient"), remainder.alias("remainder"))
    return F.when(product.isNotNull() & divisor.isNotNull(), fast_path).otherwise(
        _prorate_by_long_division(cents, weight, total_weight)
    )


def _prorate_by_long_division(
    cents: Column, weight: Column, total_weight: Column
) -> Column:
    """Prorate three digits of ``cents`` at a time, since the full product can exceed the maximum decimal precision."""

    def divide_step(acc: Column, place_value: Column) -> Column:
        dividend = (
            acc["remainder"] * 1000
            + F.call_function("div", cents, place_value) % 1000 * weight
        )
        quotient = acc["quotient"] * 1000 + F.call_function(
            "div", dividend, total_weight
        )
        return F.struct(
            quotient.alias("quotient"), (dividend % total_weight).alias("remainder")
        )

    initial = F.struct(
        F.lit(0).cast("bigint").alias("quotient"),
        F.lit(0).cast(_INTEGRAL_DECIMAL_TYPE).alias("remainder"),
    )
    return F.aggregate(
        F.lit([1000**power for power in range(5, -1, -1)]), initial, divide_step
    )
