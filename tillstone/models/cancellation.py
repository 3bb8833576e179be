"""Order cancellation risk, using logistic regression on features available when the order is placed."""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.marketplace.sales import aggregate_sales_by_key
from tillstone.models.holdout import get_training_cutoff, store_holdout_metrics
from tillstone.operators.frames import allow_skew_join_split
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget

# Smoothing weights: the order count at which a state's or customer's observed rate has the same weight as the prior.
STATE_PRIOR_ORDERS = 50
CUSTOMER_PRIOR_ORDERS = 20

# Account age cutoffs, in days, for the new-account indicator features.
ACCOUNT_AGE_THRESHOLDS = (7, 30, 90, 365)

TERMINAL_STATUSES = (OrderStatus.DELIVERED, OrderStatus.CANCELLED)


def cancellation_risk(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    held_out_days: int = 90,
) -> DataFrame:
    """Train on earlier orders and return each holdout order's predicted ``risk`` and actual ``cancelled`` label.

    The stored metrics are the area under the ROC curve, the mean risk and the actual cancellation rate.
    """
    shop = open_shop(spark, source)
    in_training = F.col("order_date") <= get_training_cutoff(
        shop["orders"], held_out_days
    )
    predictions = _predict_unlabelled(
        _build_examples(shop, TERMINAL_STATUSES, in_training)
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="cancelled", numBins=0
    ).evaluate(predictions)
    metrics = predictions.agg(
        F.when(F.min("cancelled") < F.max("cancelled"), auc).alias("area_under_roc"),
        F.avg("risk").alias("mean_risk"),
        F.avg("cancelled").alias("cancelled_share"),
    )
    store_holdout_metrics(warehouse, "cancellation_risk", metrics)
    return predictions


def predict_cancellation_risk(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Predict each open order's cancellation ``risk``, training on all delivered and cancelled orders."""
    examples = _build_examples(
        open_shop(spark, source),
        (*TERMINAL_STATUSES, *OrderStatus.OPEN),
        in_training=F.lit(True),
    )
    return _predict_unlabelled(examples).drop("cancelled")


def _predict_unlabelled(examples: DataFrame) -> DataFrame:
    """Fit on labelled examples and score the rest. Fall back to the smoothed base rate if a class is missing."""
    labelled_count, cancelled_count = examples.agg(
        F.count("label"), null_to_zero(F.sum("label"))
    ).first()
    base_rate = (cancelled_count + 1) / (labelled_count + 2)
    is_unlabelled = F.col("label").isNull()
    if 0 < cancelled_count < labelled_count:
        features_df = materialize(_with_features(examples, base_rate)).withColumn(
            "features", array_to_vector("features")
        )
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="risk"
        )
        predictions = estimator.fit(features_df.filter(~is_unlabelled)).transform(
            features_df.filter(is_unlabelled)
        )
    else:
        predictions = examples.filter(is_unlabelled).withColumn(
            "risk", F.lit(base_rate)
        )
    return predictions.select("order_id", "cancelled", "risk")


def _build_examples(
    shop: Shop, statuses: Sequence[str], in_training: Column
) -> DataFrame:
    """Build examples from dated orders in ``statuses`` with a unique id. Only training rows have a ``label``."""
    orders = (
        shop["orders"]
        .filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rows"),
            F.max("customer_id").alias("customer_id"),
            F.max("order_date").alias("order_date"),
            F.bool_or(F.col("order_status").isin(*statuses)).alias("is_wanted"),
            F.max(_status_to_label(F.col("order_status"))).alias("cancelled"),
        )
        .filter(
            (F.col("rows") == 1) & F.col("is_wanted") & F.col("order_date").isNotNull()
        )
    )
    accounts = (
        shop["customers"]
        .groupBy("customer_id")
        .agg(
            F.min("state").alias("state"),
            F.min("registration_date").alias("registered"),
        )
    )
    return materialize(
        orders.join(
            aggregate_sales_by_key(shop["order_items"], "order_id"), "order_id", "left"
        )
        .join(allow_skew_join_split(accounts), "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "state",
            "line_count",
            F.col("revenue").cast("double"),
            F.datediff("order_date", "registered").alias("account_age"),
            "cancelled",
            F.when(in_training, F.col("cancelled")).alias("label"),
        )
    )


def _status_to_label(status: Column) -> Column:
    return F.when(status == OrderStatus.CANCELLED, 1).when(
        status == OrderStatus.DELIVERED, 0
    )


def _with_features(examples: DataFrame, base_rate: float) -> DataFrame:
    """Build features from order size, account age and smoothed target encodings of state and customer."""
    enriched_df = examples
    rate = F.lit(base_rate)
    log_odds = []
    for key, prior_weight in (
        ("state", STATE_PRIOR_ORDERS),
        ("customer_id", CUSTOMER_PRIOR_ORDERS),
    ):
        label_stats = examples.groupBy(key).agg(
            F.count("label").alias(f"{key}_all"), F.sum("label").alias(f"{key}_lost")
        )
        enriched_df = enriched_df.join(allow_skew_join_split(label_stats), key, "left")
        # Leave-one-out encoding: exclude the order's own label to prevent target leakage.
        other_orders = F.col(f"{key}_all") - F.col("label").isNotNull().cast("int")
        other_cancellations = F.col(f"{key}_lost") - null_to_zero("label")
        rate = (null_to_zero(other_cancellations) + prior_weight * rate) / (
            null_to_zero(other_orders) + prior_weight
        )
        log_odds.append(F.log(rate / (1 - rate)))

    size_features = [
        F.log1p(F.greatest(column, F.lit(0))) for column in ("line_count", "revenue")
    ]
    age_features = [
        null_to_zero(F.col("account_age").between(0, days - 1).cast("double"))
        for days in ACCOUNT_AGE_THRESHOLDS
    ]
    return enriched_df.select(
        "order_id",
        "cancelled",
        "label",
        F.array(*log_odds, *size_features, *age_features).alias("features"),
    )
