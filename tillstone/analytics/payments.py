"""Reports on successful, declined and refunded payments. Unparseable amounts are excluded from totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.dates import month_start
from tillstone.functions.money import null_to_zero, percent
from tillstone.marketplace.refine import refined
from tillstone.sources.schemas import PaymentStatus
from tillstone.sources.shop import ShopSource, open_shop


def successful_payments_by_method(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the total amount of successful payments per payment method, highest first."""
    payments = refined(open_shop(spark, source), "payments")
    successful = payments.filter(F.col("payment_status") == PaymentStatus.SUCCESS)
    totals = successful.groupBy("payment_method").agg(
        _sum_amount(F.col("amount")).alias("total_amount")
    )
    return totals.orderBy(F.desc_nulls_last("total_amount"), "payment_method")


def payment_outcomes_by_month(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Aggregate attempts, failures, collections and refunds by month and method; undated payments get a null month."""
    payments = refined(open_shop(spark, source), "payments")
    status = F.col("payment_status")
    amount = F.col("amount")
    attempts = F.count("*")
    failures = F.count_if(status == PaymentStatus.DECLINED)
    return payments.groupBy(
        month_start("payment_date").alias("payment_month"), "payment_method"
    ).agg(
        attempts.alias("attempts"),
        failures.alias("failures"),
        percent(failures, attempts).alias("failure_rate"),
        null_to_zero(
            _sum_amount(F.when(status == PaymentStatus.SUCCESS, amount))
        ).alias("collected"),
        null_to_zero(_sum_amount(F.when(status == PaymentStatus.REPAID, amount))).alias(
            "refunded"
        ),
    )


def _sum_amount(amount: Column) -> Column:
    return F.sum(amount.cast("decimal(38,2)"))
