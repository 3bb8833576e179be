"""Registry of batch and streaming jobs that can be run by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstone import analytics, models, plans, quality
from tillstone.streaming import orders, payments, revenue

JOB_PACKAGES = (plans, quality, analytics, models)

# Maps each job name to its function and streaming input tables, listed in parameter order.
STREAMING_JOBS = {
    "ingest_payments": (payments.ingest_payments, ["payments"]),
    "match_payments": (payments.match_payments, ["orders", "payments"]),
    "upsert_orders": (orders.upsert_orders, ["order_updates"]),
    "count_hourly_statuses": (orders.count_hourly_statuses, ["order_updates"]),
    "track_fulfilment": (orders.track_fulfilment, ["order_updates"]),
    "track_category_revenue": (revenue.track_category_revenue, ["order_items"]),
}


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions whose parameters start with ``(spark, source)``, so new jobs need no registration."""
    jobs = {}
    for package in JOB_PACKAGES:
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "source"]
                if (
                    has_job_signature
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs
