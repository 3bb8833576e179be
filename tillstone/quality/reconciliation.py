"""Payment quality checks: reconciliation against order lines and profiling of value formats."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import line_total, null_to_zero
from tillstone.marketplace.marks import latest_order_date
from tillstone.marketplace.refine import parse_payment_columns, refined
from tillstone.marketplace.sales import with_sales
from tillstone.operators.frames import explode_records
from tillstone.sources.schemas import OrderStatus, PaymentStatus
from tillstone.sources.shop import Shop, ShopSource, open_shop

# Lower bounds, in days, of the aging buckets for unpaid orders.
AGE_BANDS = (0, 31, 61, 91, 366)


def payment_reconciliation(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Reconcile each order's line totals with its successful payments.

    Rows are not deduplicated, so a double charge or a duplicate line shows up as a difference.
    """
    shop = open_shop(spark, source)
    due = shop["order_items"].select(
        "order_id", F.lit(True).alias("is_line"), line_total().alias("due")
    )
    paid = _get_successful_payments(shop).select(
        "order_id", F.lit(False).alias("is_line"), F.col("amount").alias("paid")
    )

    # Aggregating the union once avoids two aggregations and a full outer join.
    ledger = due.unionByName(paid, allowMissingColumns=True).filter(
        F.col("order_id").isNotNull()
    )
    balances = ledger.groupBy("order_id").agg(
        null_to_zero(F.sum("due")).cast("decimal(38,2)").alias("amount_due"),
        null_to_zero(F.sum("paid")).cast("decimal(38,2)").alias("amount_paid"),
        F.bool_or("is_line").alias("has_lines"),
        F.bool_and("is_line").alias("only_lines"),
    )
    difference = F.col("amount_paid") - F.col("amount_due")
    outcome = (
        F.when(~F.col("has_lines"), "no_lines")
        .when(F.col("only_lines"), "unpaid")
        .when(difference == 0, "matched")
        .when(difference < 0, "underpaid")
        .otherwise("overpaid")
    )
    return balances.select(
        "order_id",
        "amount_due",
        "amount_paid",
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def double_charges(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return orders charged in full more than once, with the same amount under different payment IDs.

    Equal installments and duplicate exports of the same payment do not count as double charges.
    """
    shop = open_shop(spark, source)
    charges = (
        _get_successful_payments(shop)
        .filter(F.col("amount") > 0)
        .groupBy("order_id", "amount")
    )
    repeated_charges = charges.agg(
        F.count_distinct("payment_id").alias("charges")
    ).filter(F.col("charges") > 1)
    excess_amount = (F.col("amount") * (F.col("charges") - 1)).alias("excess_amount")
    full_charges = with_sales(repeated_charges, shop, "order_id").filter(
        F.col("amount") >= F.col("revenue")
    )
    return full_charges.select(
        "order_id",
        F.col("revenue").alias("amount_due"),
        "amount",
        "charges",
        excess_amount,
    )


def receivables_aging(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return outstanding balances on delivered orders by aging bucket, as of the latest order date.

    Each row covers ages from ``from_days`` up to the next bucket. To avoid reporting export errors as debt, exact
    duplicate lines and payments are removed, and orders with an unparseable amount on a successful payment are
    reported separately in ``unverified_orders`` and ``unverified_amount``.
    """
    shop = open_shop(spark, source)
    orders = shop["orders"]
    payments = _get_successful_payments(shop).distinct()
    amount = F.col("amount")
    entries = [
        orders.filter(F.col("order_status") == OrderStatus.DELIVERED).select(
            "order_id", "order_date"
        ),
        shop["order_items"].distinct().select("order_id", line_total().alias("open")),
        payments.select(
            "order_id", (-amount).alias("open"), amount.isNull().alias("unread")
        ),
    ]
    ledger = functools.reduce(
        functools.partial(DataFrame.unionByName, allowMissingColumns=True), entries
    )
    balances = (
        ledger.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("placed_on"),
            F.sum("open").alias("open"),
            F.count_if("unread").alias("unread"),
        )
    )
    age = F.datediff(latest_order_date(orders), "placed_on")
    outstanding = balances.dropna().filter(F.col("open") > 0).withColumn("age", age)
    bucket = F.greatest(*[F.when(F.col("age") >= days, days) for days in AGE_BANDS])
    is_verified = F.col("unread") == 0
    return outstanding.groupBy(bucket.alias("from_days")).agg(
        F.count_if(is_verified).alias("order_count"),
        null_to_zero(F.sum(F.when(is_verified, F.col("open")))).alias("amount_owed"),
        F.count_if(~is_verified).alias("unverified_orders"),
        null_to_zero(F.sum(F.when(~is_verified, F.col("open")))).alias(
            "unverified_amount"
        ),
    )


def payment_value_formats(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Profile payment amount and date formats, with total and parseable row counts and an example of each.

    A format is the raw value with every digit replaced by 9, so ``1,250.00`` becomes ``9,999.99``. This reveals
    upstream formatting problems that inspecting the first few values of a column would miss.
    """
    values = open_shop(spark, source)["payments"].select(
        explode_records(
            {
                "column_name": column,
                "text": F.col(column),
                "readable": parsed_value.isNotNull(),
            }
            for column, parsed_value in parse_payment_columns().items()
        )
    )
    return values.groupBy(
        "column_name", F.translate("text", "012345678", "9" * 9).alias("value_format")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if("readable").alias("readable_rows"),
        F.min("text").alias("example"),
    )


def _get_successful_payments(shop: Shop) -> DataFrame:
    return refined(shop, "payments").filter(
        F.col("payment_status") == PaymentStatus.SUCCESS
    )
