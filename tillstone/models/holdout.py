"""Helpers for time-based train/holdout splits and for storing evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.marketplace.marks import compute_high_water_marks
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

log = logging.getLogger(__name__)


def get_training_cutoff(orders: DataFrame, held_out_days: int) -> Column:
    """Return the last training date, ``held_out_days`` before the latest order date."""
    return F.date_sub(compute_high_water_marks(orders).latest_order_date, held_out_days)


def store_holdout_metrics(
    warehouse: WarehouseTarget, model_name: str, metrics: DataFrame
) -> None:
    """Store and log a model's single row of holdout metrics."""
    stored_metrics = open_warehouse(metrics.sparkSession, warehouse).overwrite(
        f"report_{model_name}", metrics
    )
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", model_name, stored_metrics.first().asDict())
