"""Order state and history derived from the change feed. Changes may be late, out of order or duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.merge import get_latest_per_key
from tillstone.operators.ordered import collapse_consecutive_values
from tillstone.sources.schemas import ENTITIES

ORDER_COLUMNS = list(ENTITIES["orders"].columns)

# Sort changes by event time, regardless of arrival order.
CHANGE_SORT_COLUMNS = ("changed_at", "update_id")


def get_latest_changes(updates: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return each order's latest change, optionally within each ``per`` group (e.g. a batch). Drops null order ids."""
    return get_latest_per_key(
        updates.filter(F.col("order_id").isNotNull()),
        [*per, "order_id"],
        CHANGE_SORT_COLUMNS,
    )


def build_status_versions(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history by event time, with one row per interval in which an order's status is unchanged."""
    changes = updates.filter(F.col("order_id").isNotNull()).select(
        "order_id", "order_status", *CHANGE_SORT_COLUMNS
    )
    runs = collapse_consecutive_values(
        changes.distinct(),
        "order_id",
        "order_status",
        time="changed_at",
        tie_break="update_id",
    )
    return runs.select(
        "order_id",
        F.col("run_no").cast("int").alias("version_no"),
        "order_status",
        F.col("run_start").alias("valid_from"),
        F.col("run_end").alias("valid_to"),
        F.col("run_end").isNull().alias("is_current"),
    )
