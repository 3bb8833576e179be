"""High-water marks of the orders table, which determine where the next incremental load starts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# New orders are dated this many days after the latest existing order.
LOAD_DELAY_DAYS = 3


@dataclass(frozen=True)
class HighWaterMarks:
    """The latest order date and maximum order id as literal columns (each null if absent), plus the row count."""

    latest_order_date: Column
    max_order_id: Column
    row_count: int

    def load_date(self, delay_days: int) -> Column:
        """Return the date that the next load assigns to new orders."""
        return F.date_add(self.latest_order_date, delay_days)


def compute_high_water_marks(orders: DataFrame) -> HighWaterMarks:
    """Eagerly compute the high-water marks in a single pass."""
    max_date, max_id, n_rows = orders.agg(
        F.max("order_date").cast("string"), F.max("order_id"), F.count("*")
    ).first()
    return HighWaterMarks(
        F.lit(max_date).cast("date"), F.lit(max_id).cast("bigint"), n_rows
    )


def latest_order_date(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery. Reports use it in place of the current date."""
    return orders.agg(F.max("order_date")).scalar()
