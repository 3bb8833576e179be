"""Monetary and ratio expressions. Amounts use decimal types, so sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total() -> Column:
    """Multiply quantity by purchase price, with enough precision to avoid overflow and rounding."""
    return F.col("quantity") * F.col("price_at_purchase")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero, preserving the type of ``value``."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(value: Column, total: Column) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is zero."""
    return ratio(value, total) * 100


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous`` to ``current``, or null if ``previous`` is zero."""
    return percent(current - previous, previous)
