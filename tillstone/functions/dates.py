"""Date and timestamp column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index for computing month differences across year boundaries."""
    return F.year(date) * 12 + F.month(date)


def order_month_columns() -> dict[str, Column]:
    """Derive the order tables' partition columns, ``order_year`` and ``order_month``, from ``order_date``."""
    return {"order_year": F.year("order_date"), "order_month": F.month("order_date")}


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return F.explode(F.sequence(start_date, end_date))


def week_start(time: Column | str) -> Column:
    """Return the date of the Monday that starts the week."""
    return F.trunc(time, "week")


def hour_start(time: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour, avoiding the session time zone conversion in ``date_trunc``."""
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0)
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two TIMESTAMP_NTZ values."""
    return (end - start).cast("decimal(24,6)").cast("double") / 3600
