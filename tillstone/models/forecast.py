"""Daily demand forecasts per category, using a shared seasonal profile scaled to each category.

A single category has too few daily orders to estimate seasonality reliably. Weekday, month and trend effects are
therefore fitted to total demand by Poisson regression, and only the recent level is estimated per category.
The same model is used for any length of history, with exponentially decaying weights that favour recent days.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero, ratio
from tillstone.marketplace.marks import compute_high_water_marks
from tillstone.marketplace.sales import get_distinct_order_categories
from tillstone.models.holdout import get_training_cutoff, store_holdout_metrics
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget

LEVEL_HALF_LIFE_DAYS = 21
SEASONALITY_HALF_LIFE_DAYS = 365

# Weight of the flat-demand prior, in days. Coefficients with little supporting data shrink towards it.
PRIOR_DAYS = 0.5


def category_demand_forecast(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    horizon_days: int = 28,
) -> DataFrame:
    """Backtest on the last ``horizon_days``, returning ``forecast`` and ``actual`` daily orders per category.

    The stored metrics are the sums of squared errors of the model and of a seasonal naive baseline that repeats
    the last training week.
    """
    shop = open_shop(spark, source)
    cutoff_date = get_training_cutoff(shop["orders"], horizon_days)
    demand = _aggregate_daily_demand(shop, cutoff_date)
    last_week = demand.filter(F.col("day").between(-6, 0)).withColumnsRenamed(
        {"day": "weekday", "demand": "repeated"}
    )
    backtest_df = materialize(
        forecast_demand(demand.filter(F.col("day") <= 0), cutoff_date, horizon_days)
        .withColumn("weekday", (F.col("day") - 1) % 7 - 6)
        .join(demand.filter(F.col("day") > 0), ["category_id", "day"], "left")
        .join(last_week, ["category_id", "weekday"], "left")
        .fillna(0, ["demand", "repeated"])
    )
    metrics = backtest_df.agg(
        F.sum(F.pow(F.col("forecast") - F.col("demand"), 2)).alias("model_error"),
        F.sum(F.pow(F.col("repeated") - F.col("demand"), 2)).alias("baseline_error"),
    )
    store_holdout_metrics(warehouse, "category_demand_forecast", metrics)
    order_date = F.date_add(cutoff_date, "day").alias("order_date")
    return backtest_df.select(
        "category_id", order_date, F.col("demand").alias("actual"), "forecast"
    )


def forecast_category_demand(
    spark: SparkSession, source: ShopSource, horizon_days: int = 28
) -> DataFrame:
    """Forecast each category's daily orders after the latest order date, using the full history."""
    shop = open_shop(spark, source)
    as_of_date = compute_high_water_marks(shop["orders"]).latest_order_date
    forecasts = forecast_demand(
        _aggregate_daily_demand(shop, as_of_date), as_of_date, horizon_days
    )
    return forecasts.select(
        "category_id", F.date_add(as_of_date, "day").alias("order_date"), "forecast"
    )


def forecast_demand(
    history: DataFrame, as_of_date: Column, horizon_days: int
) -> DataFrame:
    """Return the ``forecast`` per ``category_id`` and future ``day``, based on historical ``demand``.

    ``day`` is an offset from ``as_of_date``, the last observed date (day 0).
    """
    seasonality = materialize(_estimate_seasonality(history, as_of_date, horizon_days))
    weight = F.pow(0.5, -F.col("day") / LEVEL_HALF_LIFE_DAYS)
    expected_demand = (
        seasonality.filter(F.col("day") <= 0)
        .agg(F.sum(weight * F.col("shape")))
        .scalar()
    )
    return (
        history.groupBy("category_id")
        .agg(F.sum(weight * F.col("demand")).alias("observed"))
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))))
        .join(seasonality, "day")
        .select(
            "category_id",
            "day",
            null_to_zero(
                ratio(F.col("observed"), expected_demand) * F.col("shape")
            ).alias("forecast"),
        )
    )


def _aggregate_daily_demand(shop: Shop, as_of_date: Column) -> DataFrame:
    """Count distinct orders per category and ``day`` offset from ``as_of_date``."""
    order_days = (
        shop["orders"]
        .select("order_id", F.datediff("order_date", as_of_date).alias("day"))
        .dropna()
        .distinct()
    )
    order_categories = get_distinct_order_categories(shop).join(order_days, "order_id")
    return materialize(
        order_categories.groupBy("category_id", "day").agg(F.count("*").alias("demand"))
    )


def _estimate_seasonality(
    history: DataFrame, as_of_date: Column, horizon_days: int
) -> DataFrame:
    """Estimate the expected total demand (``shape``) for each past and future ``day``.

    Weeks with no orders are excluded, since they indicate a closure or a missing export rather than zero demand.
    """
    daily_totals = history.groupBy("day").agg(F.sum("demand").alias("label"))
    first_day, last_day = history.agg(F.min("day"), F.max("day")).first()
    if first_day is None:
        return daily_totals.select("day", F.lit(1.0).alias("shape"))
    week_end = F.col("day") + F.pmod(-F.col("day"), F.lit(7))
    past_days = daily_totals.select(
        F.explode(F.sequence(week_end - 6, week_end)).alias("day")
    ).distinct()
    future_days = history.sparkSession.range(
        1, horizon_days + 1, numPartitions=1
    ).select(F.col("id").cast("int"))
    calendar = past_days.filter(F.col("day") >= first_day).union(future_days)

    # The trend saturates in the distant past, so that an outlier date cannot distort it. It has a quadratic term
    # because, under the log link, a linear term alone would turn steady growth into exponential growth.
    date = F.date_add(as_of_date, "day")
    trend = 8 * F.tanh(F.col("day") / (8 * 365))
    feature_cols = [
        (F.dayofweek(date) == weekday).cast("double") for weekday in range(1, 8)
    ]
    feature_cols += [
        (F.month(date) == month).cast("double") for month in range(1, 13)
    ] + [trend, trend * trend]
    weight = F.pow(0.5, F.abs(last_day - F.col("day")) / SEASONALITY_HALF_LIFE_DAYS)

    features_df = materialize(
        calendar.join(daily_totals, "day", "left")
        .fillna(0)
        .withColumn("weight", weight)
    )
    features_df = features_df.withColumn(
        "features", array_to_vector(F.array(*feature_cols))
    )
    train_df = features_df.filter(F.col("day") <= 0)
    reg_param = PRIOR_DAYS / train_df.agg(F.sum("weight")).first()[0]
    estimator = GeneralizedLinearRegression(
        family="poisson",
        regParam=reg_param,
        tol=1e-3,
        weightCol="weight",
        predictionCol="shape",
    )
    return estimator.fit(train_df).transform(features_df).select("day", "shape")
