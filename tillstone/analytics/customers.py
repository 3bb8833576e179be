"""Customer profile, revenue and identity resolution reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import line_total, null_to_zero
from tillstone.functions.text import ascii_fold
from tillstone.marketplace.sales import label_totals_with_names, with_sales
from tillstone.operators.checks import get_distinct_keys
from tillstone.operators.components import (
    connected_components,
    edges_from_shared_values,
)
from tillstone.operators.frames import allow_skew_join_split
from tillstone.operators.ordered import with_rank
from tillstone.sources.shop import Shop, ShopSource, open_shop

# Default state for the reports that filter or label customers by state.
HOME_STATE = "Delhi"


def customer_directory(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the name, city and state of every customer."""
    return open_shop(spark, source)["customers"].select("name", "city", "state")


def customers_in_state(
    spark: SparkSession, source: ShopSource, state: str = HOME_STATE
) -> DataFrame:
    """Return the customer directory filtered to the given state."""
    return customer_directory(spark, source).filter(F.col("state") == state)


def customer_state_label(
    spark: SparkSession, source: ShopSource, state: str = HOME_STATE
) -> DataFrame:
    """Label each customer by whether they live in the given state."""
    label = F.when(F.col("state") == state, f"{state} Customer").otherwise(
        "Other Customer"
    )
    return open_shop(spark, source)["customers"].withColumn("customer_label", label)


def revenue_by_customer(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return revenue per customer, sorted by customer id."""
    return _customer_revenue(open_shop(spark, source)).orderBy("customer_id")


def customer_revenue_rank(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Rank all customers by revenue. Ties share a rank."""
    totals = _customer_revenue(open_shop(spark, source))
    return with_rank(
        totals, "rank", "total_revenue", spread_by=["customer_id", "name"]
    ).orderBy("rank", "customer_id")


def customer_lifetime_summary(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return each customer's order count, first and last order date, revenue and top category by line count.

    Customers with no orders are included. Duplicate customer, order and product rows do not inflate the results.
    """
    shop = open_shop(spark, source)
    orders = (
        shop["orders"]
        .filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    )
    order_stats = orders.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
    )
    customers = get_distinct_keys(shop["customers"], "customer_id")
    return (
        customers.join(order_stats, "customer_id", "left")
        .join(_aggregate_customer_spending(shop, orders), "customer_id", "left")
        .select(
            "customer_id",
            null_to_zero("orders").alias("order_count"),
            "first_order_date",
            "last_order_date",
            null_to_zero("revenue").alias("revenue"),
            "top_category_id",
        )
    )


def customer_identity_groups(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Group accounts into connected components, linked by a matching email or a matching name and city.

    Matching ignores leading and trailing spaces and ASCII case. ``group_id`` is the group's minimum customer id.
    """
    customers = open_shop(spark, source)["customers"]
    normalised = customers.select(
        "customer_id",
        *[ascii_fold(F.col(c)).alias(c) for c in ("email", "name", "city")],
    )
    email_key = F.when(F.col("email").contains("@"), F.array("email"))
    name_city_key = F.when(
        (F.col("name") != "") & (F.col("city") != ""), F.array("name", "city")
    )
    match_keys = normalised.select(
        "customer_id", F.explode(F.array(email_key, name_city_key)).alias("trait")
    )
    non_root_nodes = connected_components(
        edges_from_shared_values(match_keys, "customer_id", "trait")
    )

    sizes = allow_skew_join_split(
        non_root_nodes.groupBy("component").agg((F.count("*") + 1).alias("size"))
    )
    members = non_root_nodes.join(sizes, "component").unionByName(
        sizes.withColumn("node", F.col("component"))
    )
    customer_ids = get_distinct_keys(customers, "customer_id")
    return customer_ids.join(
        members.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def _customer_revenue(shop: Shop) -> DataFrame:
    orders = with_sales(shop["orders"], shop, "order_id")
    totals = orders.groupBy("customer_id").agg(F.sum("revenue").alias("total_revenue"))
    return label_totals_with_names(totals, shop["customers"], "name")


def _aggregate_customer_spending(shop: Shop, orders: DataFrame) -> DataFrame:
    """Return each customer's ``revenue`` and ``top_category_id``.

    Lines are pre-aggregated by order and category to limit join fan-out when a placeholder order id has both many
    lines and many customers.
    """
    categories = (
        shop["products"]
        .groupBy("product_id")
        .agg(F.min("category_id").alias("category_id"))
    )
    category_sort_key = F.when(
        F.col("category_id").isNotNull(), F.struct(-F.col("lines"), "category_id")
    )
    return (
        shop["order_items"]
        .join(allow_skew_join_split(categories), "product_id", "left")
        .groupBy("order_id", "category_id")
        .agg(F.count("*").alias("lines"), F.sum(line_total()).alias("revenue"))
        .join(orders, "order_id")
        .groupBy("customer_id", "category_id")
        .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
        .groupBy("customer_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.min_by("category_id", category_sort_key).alias("top_category_id"),
        )
    )
