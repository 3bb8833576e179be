"""Date-based quality checks: out-of-sequence events and daily order volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import explode_date_range
from tillstone.functions.money import null_to_zero
from tillstone.marketplace.refine import refined
from tillstone.operators.checks import value_counts
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop

# Random noise in a daily count is roughly its square root. Alert only on deviations above this multiple of the noise.
NOISE_MULTIPLE = 3


def timeline_violations(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return orders dated before their customer registered and payments dated before their order.

    Order violations include ``customer_id``; payment violations include ``payment_id``. If the referenced customer
    or order has multiple dates, the earliest is used.
    """
    shop = open_shop(spark, source)
    orders = _find_premature_events(
        shop["orders"],
        "order_date",
        shop["customers"],
        "registration_date",
        key="customer_id",
    )
    payments = _find_premature_events(
        refined(shop, "payments"),
        "payment_date",
        shop["orders"],
        "order_date",
        key="order_id",
    )
    violations = orders.withColumn(
        "violation", F.lit("order_before_registration")
    ).unionByName(
        payments.withColumn("violation", F.lit("payment_before_order")),
        allowMissingColumns=True,
    )
    id_cols = ["order_id", "customer_id", F.col("payment_id").cast("bigint")]
    return violations.select(
        "violation", *id_cols, "event_date", "earliest_date", "days_early"
    )


def order_volume_alerts(
    spark: SparkSession, source: ShopSource, weeks: int = 4
) -> DataFrame:
    """Flag days with under half or over twice the baseline order count, suggesting a missing or duplicate export.

    The baseline is the median count over the previous ``weeks`` occurrences of the same weekday that had orders.
    Days without orders are excluded, so even a long outage never becomes the baseline.
    """
    dated_orders = open_shop(spark, source)["orders"].filter(
        F.col("order_date").isNotNull()
    )
    weekday_window = Window.partitionBy(F.dayofweek("order_date")).orderBy("order_date")
    rolling_median = F.percentile("row_count", 0.5).over(
        weekday_window.rowsBetween(1 - weeks, 0)
    )
    daily_counts = materialize(
        value_counts(dated_orders, ["order_date"]).withColumn("level", rolling_median)
    )
    date_spine = daily_counts.select(
        explode_date_range(F.min("order_date"), F.max("order_date")).alias("order_date")
    )
    prior_median = F.last("level", ignorenulls=True).over(
        weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = F.col("order_count")
    baseline = F.col("usual_count")
    alert = (
        F.when(actual == 0, "missing")
        .when(actual * 2 < baseline, "low")
        .when(actual > baseline * 2, "high")
    )
    return (
        date_spine.join(daily_counts, "order_date", "left")
        .select(
            "order_date",
            null_to_zero("row_count").alias("order_count"),
            prior_median.alias("usual_count"),
        )
        .withColumn("alert", alert)
        .filter(
            alert.isNotNull()
            & (
                F.abs(actual - baseline)
                > NOISE_MULTIPLE * F.sqrt(F.greatest(actual, baseline))
            )
        )
    )


def _find_premature_events(
    events: DataFrame,
    event_date_col: str,
    parents: DataFrame,
    parent_date_col: str,
    key: str,
) -> DataFrame:
    earliest_dates = parents.groupBy(key).agg(
        F.min(parent_date_col).alias("earliest_date")
    )
    violations = events.join(allow_skew_join_split(earliest_dates), key).filter(
        F.col(event_date_col) < F.col("earliest_date")
    )
    days_early = F.datediff("earliest_date", event_date_col).alias("days_early")
    return violations.select("*", F.col(event_date_col).alias("event_date"), days_early)
