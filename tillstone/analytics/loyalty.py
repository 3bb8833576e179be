"""Customer loyalty reports: RFM scores, retention and reorder intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import month_index, month_start
from tillstone.functions.money import null_to_zero, ratio
from tillstone.marketplace.marks import latest_order_date
from tillstone.marketplace.sales import with_sales
from tillstone.operators.checks import value_counts
from tillstone.operators.frames import explode_records
from tillstone.operators.ordered import with_running_total
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop

RFM_GRADES = 5


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` per customer from delivered orders that have lines."""
    delivered = (
        shop["orders"]
        .filter(F.col("order_status") == OrderStatus.DELIVERED)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("order_id", "customer_id")
        .agg(F.max("order_date").alias("order_date"), F.count("*").alias("row_count"))
    )
    rfm_metrics = (
        with_sales(delivered, shop, "order_id")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order"),
            F.count("*").alias("frequency"),
            null_to_zero(F.sum(F.col("revenue") * F.col("row_count"))).alias(
                "monetary"
            ),
        )
    )
    recency = F.datediff(latest_order_date(shop["orders"]), "last_order")
    return rfm_metrics.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def customer_rfm_scores(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Score buyers from 1 to 5 on recency, frequency and spend, based on the share of buyers ranked strictly lower.

    Equal values get equal scores. A cumulative histogram of each measure gives the exact lower bound of each
    score; customers are then scored against those few thresholds without another shuffle.
    """
    rfm_metrics = materialize(compute_rfm_metrics(open_shop(spark, source)))
    measures = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    values = rfm_metrics.select(
        explode_records(
            {"measure": name, "value": value.cast("decimal(38,2)")}
            for name, value in measures.items()
        )
    )
    histogram = value_counts(values, ["measure", "value"])
    cumulative = with_running_total(
        histogram, "so_far", F.col("row_count"), ["value"], partition_by=["measure"]
    )

    num_below = F.col("so_far") - F.col("row_count")
    num_customers = rfm_metrics.count()
    bounds = [
        F.min(F.when(num_below * RFM_GRADES >= i * num_customers, F.col("value")))
        for i in range(1, RFM_GRADES)
    ]
    thresholds = dict(
        cumulative.groupBy("measure").agg(F.array_compact(F.array(*bounds))).collect()
    )
    return rfm_metrics.withColumns(
        {
            name: sum(
                (
                    (value >= threshold).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                F.lit(1),
            )
            for name, value in measures.items()
        }
    )


def cohort_retention(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the share of each monthly cohort of first-time buyers that orders in each later month."""
    orders = open_shop(spark, source)["orders"].dropna(
        subset=["customer_id", "order_date"]
    )
    # collect_set is safe here: its size is bounded by the number of calendar months, regardless of order count.
    buyers = orders.groupBy("customer_id").agg(
        F.collect_set(month_start("order_date")).alias("months")
    )
    activity = (
        buyers.select(F.array_min("months").alias("cohort_month"), "months")
        .select("cohort_month", F.explode("months").alias("month"))
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": ratio(F.col("active_customers"), cohort_size),
        }
    )


def new_and_returning_revenue(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return monthly buyer counts and revenue, split into new (first purchase month) and returning customers."""
    shop = open_shop(spark, source)
    orders = with_sales(
        shop["orders"].dropna(subset=["customer_id", "order_date"]), shop, "order_id"
    )
    is_new = F.col("is_new")
    revenue = F.col("revenue")
    return (
        orders.groupBy("customer_id", month_start("order_date").alias("month_start"))
        .agg(F.sum(revenue).alias("revenue"))
        .withColumn(
            "is_new",
            F.col("month_start")
            == F.min("month_start").over(Window.partitionBy("customer_id")),
        )
        .groupBy("month_start")
        .agg(
            F.count_if(is_new).alias("new_customers"),
            F.count_if(~is_new).alias("returning_customers"),
            null_to_zero(F.sum(F.when(is_new, revenue))).alias("new_revenue"),
            null_to_zero(F.sum(F.when(~is_new, revenue))).alias("returning_revenue"),
        )
    )


def reorder_gaps(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Summarise days between order dates per repeat customer; lapsed means inactive for longer than any past gap."""
    orders = open_shop(spark, source)["orders"]
    # collect_set is safe here: its size is bounded by the number of calendar days, regardless of order count.
    repeat_buyers = (
        orders.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        .withColumn("count", F.size("days") - 1)
        .filter(F.col("count") > 0)
    )
    gaps = F.zip_with(
        F.slice("days", 2, "count"), F.slice("days", 1, "count"), F.datediff
    )
    gap_count = F.col("count")
    median = (
        F.get("gaps", F.shiftright(gap_count - 1, 1))
        + F.get("gaps", F.shiftright(gap_count, 1))
    ) / 2
    days_since_last_order = F.datediff(latest_order_date(orders), F.array_max("days"))
    return repeat_buyers.withColumn("gaps", F.sort_array(gaps)).select(
        "customer_id",
        gap_count.cast("bigint").alias("gap_count"),
        median.alias("median_gap_days"),
        F.array_max("gaps").alias("max_gap_days"),
        (days_since_last_order > F.array_max("gaps")).alias("is_lapsed"),
    )
