"""Revenue reports by period, category and customer state."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import (
    explode_date_range,
    month_index,
    order_month_columns,
)
from tillstone.functions.money import percent_change, line_total, null_to_zero
from tillstone.marketplace.lines import get_products_with_category
from tillstone.marketplace.sales import (
    monthly_product_revenue,
    sales_by_category,
    aggregate_sales_by_key,
    with_sales,
)
from tillstone.operators.checks import value_counts
from tillstone.operators.frames import hint_shuffle_hash
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop


def revenue_by_category(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return revenue per category name, for ad hoc analysis without publishing a table."""
    shop = open_shop(spark, source)
    totals = sales_by_category(
        aggregate_sales_by_key(shop["order_items"], "product_id"), shop
    )
    return totals.select("category_name", F.col("revenue").alias("total_revenue"))


def revenue_by_month(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return revenue per calendar month in chronological order, with undated orders grouped in the first row."""
    return _monthly_revenue(open_shop(spark, source)).orderBy(
        "order_year", "order_month"
    )


def monthly_growth(
    spark: SparkSession, source: ShopSource, across_years: bool = False
) -> DataFrame:
    """Compute each month's revenue growth relative to the previous month with sales in the same year.

    With ``across_years``, the comparison also crosses year boundaries.
    """
    monthly_totals = _monthly_revenue(open_shop(spark, source)).toDF(
        "year", "month", "revenue"
    )
    partition_key = F.col("year").isNull() if across_years else F.col("year")
    prev_revenue = F.lag("revenue").over(
        Window.partitionBy(partition_key).orderBy("year", "month")
    )
    columns = {
        "prev_month_revenue": prev_revenue,
        "growth_percentage": percent_change(F.col("revenue"), prev_revenue),
    }
    return monthly_totals.withColumns(columns).orderBy("year", "month")


def category_monthly_growth(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    shop = open_shop(spark, source)
    monthly_totals = (
        monthly_product_revenue(shop)
        .join(
            value_counts(
                get_products_with_category(shop), ["product_id", "category_name"]
            ),
            "product_id",
        )
        .groupBy("category_name", "month_start")
        .agg(F.sum(F.col("revenue") * F.col("row_count")).alias("revenue"))
    )
    # A range frame selects the month at the exact offset, and is empty if that month had no sales.
    category_window = Window.partitionBy("category_name").orderBy(
        month_index("month_start")
    )
    return monthly_totals.withColumns(
        {
            name: percent_change(
                F.col("revenue"),
                F.max("revenue").over(category_window.rangeBetween(-lag, -lag)),
            )
            for name, lag in {"month_growth": 1, "year_growth": 12}.items()
        }
    )


def daily_revenue_trend(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return revenue for every day from the first sale to the last, with rolling 7-day and year-to-date totals."""
    shop = open_shop(spark, source)
    dated_orders = shop["orders"].filter(F.col("order_date").isNotNull())
    sales = (
        with_sales(dated_orders, shop, "order_id")
        .groupBy("order_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    daily_sales = materialize(sales.withColumnRenamed("order_date", "sold_on"))

    date_spine = daily_sales.select(
        explode_date_range(F.min("sold_on"), F.max("sold_on")).alias("order_date")
    )
    # Explode each day into the seven rolling totals that include it, to avoid an unpartitioned window.
    rolling_totals = (
        daily_sales.withColumn(
            "order_date", explode_date_range(F.col("sold_on"), F.date_add("sold_on", 6))
        )
        .groupBy("order_date")
        .agg(
            F.sum(
                F.when(F.col("sold_on") == F.col("order_date"), F.col("revenue"))
            ).alias("revenue"),
            F.sum("revenue").alias("revenue_7d"),
        )
    )
    ytd_window = Window.partitionBy(F.year("order_date")).orderBy("order_date")
    return date_spine.join(rolling_totals, "order_date", "left").select(
        "order_date",
        null_to_zero("revenue").alias("revenue"),
        null_to_zero("revenue_7d").alias("revenue_7d"),
        null_to_zero(F.sum("revenue").over(ytd_window)).alias("revenue_ytd"),
    )


def revenue_rollup(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Roll up revenue and distinct orders by year, category and customer state, with subtotals and a grand total.

    ``depth`` is the number of grouping columns, which distinguishes subtotal nulls from missing values.
    """
    shop = open_shop(spark, source)
    dimensions = ["order_year", "category_name", "state"]
    # At each depth, flag exactly one row per order and group. This makes the distinct counts additive, so the
    # subtotals come from the base aggregates instead of from four more copies of the order lines.
    is_first_category = F.col("first_category")
    is_first_state = F.col("first_state")
    depth_flags = [
        F.col("first_place") & is_first_category,
        is_first_state & is_first_category,
        is_first_state,
        F.lit(True),
    ]
    sales = _revenue_by_order_category(shop).join(
        _get_order_years_and_states(shop), "order_id"
    )
    base_totals = sales.groupBy(*dimensions).agg(
        F.array(*map(F.count_if, depth_flags)).alias("orders"),
        F.sum(_multiply_by_row_count(F.col("revenue"))).alias("revenue"),
    )
    rollup_totals = base_totals.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
        F.array(
            *[F.sum(F.col("orders")[depth]) for depth in range(len(depth_flags))]
        ).alias("orders"),
        F.sum("revenue").alias("revenue"),
    )
    return rollup_totals.select(
        "depth", *dimensions, F.get("orders", "depth").alias("order_count"), "revenue"
    )


def _monthly_revenue(shop: Shop) -> DataFrame:
    orders = with_sales(shop["orders"], shop, "order_id").withColumns(
        order_month_columns()
    )
    return orders.groupBy("order_year", "order_month").agg(
        F.sum("revenue").alias("total_revenue")
    )


def _multiply_by_row_count(revenue: Column) -> Column:
    """Multiply ``revenue`` by ``row_count``, skipping the wide decimal multiplication for the usual count of 1."""
    return F.when(F.col("row_count") == 1, revenue).otherwise(
        revenue * F.col("row_count")
    )


def _revenue_by_order_category(shop: Shop) -> DataFrame:
    """Return ``revenue`` per order and category, flagging one row per order as ``first_category``."""
    listings = value_counts(
        get_products_with_category(shop), ["product_id", "category_name"]
    )
    lines = shop["order_items"].join(hint_shuffle_hash(listings), "product_id")
    sales = lines.groupBy("order_id", "category_name").agg(
        F.sum(_multiply_by_row_count(line_total())).alias("revenue")
    )
    is_first_category = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category_name"))
        == 1
    )
    return sales.withColumn("first_category", is_first_category)


def _get_order_years_and_states(shop: Shop) -> DataFrame:
    """Return each order's year and customer state.

    Duplicate keys can produce several rows per order, so ``first_place`` flags the first row per order and
    ``first_state`` flags the first row per order and year.
    """
    order_window = Window.partitionBy("order_id").orderBy("order_year", "state")
    is_first_row = F.row_number().over(order_window) == 1
    year_changed = ~F.col("order_year").eqNullSafe(
        F.lag("order_year").over(order_window)
    )
    return (
        shop["orders"]
        .join(value_counts(shop["customers"], ["customer_id", "state"]), "customer_id")
        .groupBy("order_id", F.year("order_date").alias("order_year"), "state")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumns(
            {"first_place": is_first_row, "first_state": is_first_row | year_changed}
        )
    )
