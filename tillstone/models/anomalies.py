"""Anomaly detection for order lines whose values are in range but look like data entry errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.operators.checks import value_counts
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop

# Values are compared on a log scale, since entry errors such as an extra digit are multiplicative.
STEPS_PER_LOG_UNIT = 100

# Lower bounds on spread, so that normal variation is not flagged for a product always sold singly at one price.
MIN_QUANTITY_SPREAD = 0.75
MIN_PRICE_SPREAD = 0.25

# Prior weights, in order lines. The prior assumes a quantity of one at list price, with the minimum spread.
# Estimating the spread takes more data than estimating the centre.
CENTRE_PRIOR_LINES = 3
SPREAD_PRIOR_LINES = 30

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def order_line_anomalies(
    spark: SparkSession, source: ShopSource, threshold: float = 3.5
) -> DataFrame:
    """Flag lines with an unusually high quantity or an unusually high or low price for their product.

    Only lines with a positive quantity and price are scored. ``score`` is a robust z-score based on the product's
    median and IQR, so outliers cannot inflate the spread. Up to twice the threshold, a line could still be a bulk
    purchase or a clearance price, and its ``verdict`` is ``unusual``; above that it is ``implausible``. To allow for
    wholesale orders, the quantity baseline rises when the order's other lines are also large. ``reason`` is
    ``quantity_high``, ``price_high`` or ``price_low``, and ``is_reversed`` marks lines offset by a negative line.
    """
    shop = open_shop(spark, source)
    order_items = shop["order_items"]
    valid_lines = order_items.filter(
        (F.col("quantity") > 0) & (F.col("price_at_purchase") > 0)
    )
    price_score = (F.log("price_at_purchase") - F.col("price_centre")) / F.col(
        "price_spread"
    )
    is_outlier = (
        F.greatest(_quantity_z_score(F.col("quantity_centre")), F.abs(price_score))
        > threshold
    )
    candidates = _with_baseline_stats(valid_lines, shop["products"]).filter(is_outlier)

    order_stats = valid_lines.groupBy("order_id").agg(
        F.count("*").alias("lines"), F.sum(F.log("quantity")).alias("bulk")
    )
    leave_one_out_mean = F.try_divide(
        F.col("bulk") - F.log("quantity"), F.col("lines") - 1
    )
    quantity_score = _quantity_z_score(
        F.greatest("quantity_centre", leave_one_out_mean)
    )
    score = F.greatest(quantity_score, F.abs(price_score))
    reason = (
        F.when(score == quantity_score, "quantity_high")
        .when(price_score > 0, "price_high")
        .otherwise("price_low")
    )
    return (
        candidates.join(allow_skew_join_split(order_stats), "order_id", "left")
        .filter(score > threshold)
        .join(
            allow_skew_join_split(_get_reversed_quantities(order_items)),
            ["order_id", "product_id", "quantity"],
            "left",
        )
        .select(
            *order_items.columns,
            F.round(F.exp("quantity_centre"), 1).alias("usual_quantity"),
            F.round(F.exp("price_centre"), 2).alias("usual_price"),
            reason.alias("reason"),
            score.alias("score"),
            F.when(score > 2 * threshold, "implausible")
            .otherwise("unusual")
            .alias("verdict"),
            F.col("reversals").isNotNull().alias("is_reversed"),
        )
    )


def _with_baseline_stats(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the centre and spread of the product's log quantities and log prices to each line."""
    list_prices = (
        products.filter(F.col("price") > 0)
        .groupBy("product_id")
        .agg(F.max("price").alias("price"))
    )
    median_log_price = F.col("prices")[1]
    baseline_cols = {
        "quantity_centre": _shrink_to_prior(
            F.col("quantities")[1], F.lit(0.0), CENTRE_PRIOR_LINES
        ),
        "price_centre": _shrink_to_prior(
            median_log_price,
            F.coalesce(F.log("price"), median_log_price),
            CENTRE_PRIOR_LINES,
        ),
        "quantity_spread": _estimate_spread("quantities", MIN_QUANTITY_SPREAD),
        "price_spread": _estimate_spread("prices", MIN_PRICE_SPREAD),
    }
    product_stats = (
        _compute_product_quartiles(lines)
        .join(list_prices, "product_id", "left")
        .withColumns(baseline_cols)
    )
    enriched_lines = lines.join(
        materialize(product_stats.select("product_id", *baseline_cols)),
        "product_id",
        "left",
    )
    return enriched_lines.fillna(
        {"quantity_centre": 0.0, "quantity_spread": MIN_QUANTITY_SPREAD}
    )


def _get_reversed_quantities(order_items: DataFrame) -> DataFrame:
    """Count negative-quantity lines per order, product and reversed quantity."""
    reversed_quantity = F.try_multiply("quantity", F.lit(-1)).alias("quantity")
    reversal_lines = order_items.filter(F.col("quantity") < 0)
    return reversal_lines.groupBy("order_id", "product_id", reversed_quantity).agg(
        F.count("*").alias("reversals")
    )


def _compute_product_quartiles(lines: DataFrame) -> DataFrame:
    """Compute the quartiles of each product's log ``quantities`` and log ``prices``.

    Values are first counted in bins about one percent wide, so the work per product is bounded by the number
    of bins regardless of its line count.
    """
    binned_cols = {
        name: F.rint(F.log(column) * STEPS_PER_LOG_UNIT) / STEPS_PER_LOG_UNIT
        for name, column in {
            "quantities": "quantity",
            "prices": "price_at_purchase",
        }.items()
    }
    histogram = value_counts(
        lines.withColumns(binned_cols), ["product_id", *binned_cols]
    )
    quartiles = [
        F.percentile(name, [0.25, 0.5, 0.75], F.col("row_count")).alias(name)
        for name in binned_cols
    ]
    return histogram.groupBy("product_id").agg(
        F.sum("row_count").alias("history"), *quartiles
    )


def _shrink_to_prior(estimate: Column, prior: Column, prior_weight: int) -> Column:
    return (estimate * F.col("history") + prior * prior_weight) / (
        F.col("history") + prior_weight
    )


def _estimate_spread(quartiles_col: str, min_spread: float) -> Column:
    spread = F.greatest(
        (F.col(quartiles_col)[2] - F.col(quartiles_col)[0]) / NORMAL_IQR,
        F.lit(min_spread),
    )
    return _shrink_to_prior(spread, F.lit(min_spread), SPREAD_PRIOR_LINES)


def _quantity_z_score(baseline: Column) -> Column:
    return (F.log("quantity") - baseline) / F.col("quantity_spread")
