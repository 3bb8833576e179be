"""Order status transition and backlog reports, built from the orders snapshot and the change feed.

If an order has conflicting snapshot rows, the status furthest along in the order lifecycle is used.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.functions.dates import explode_date_range, hours_between
from tillstone.functions.money import null_to_zero
from tillstone.marketplace.changes import build_status_versions
from tillstone.operators.frames import explode_records
from tillstone.sources.schemas import OrderStatus
from tillstone.sources.shop import Shop, ShopSource, open_shop


def order_status_transitions(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count transitions between each pair of statuses, with the average and maximum hours spent in ``from_status``.

    Transitions from a snapshot status are counted, but excluded from the durations because the start time is unknown.
    """
    versions = _build_status_history(open_shop(spark, source))
    next_versions = versions.select(
        "order_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("order_status").alias("to_status"),
    )
    hours = hours_between(F.col("valid_from"), F.col("valid_to"))
    return (
        versions.join(
            next_versions.filter(F.col("version_no") >= 0), ["order_id", "version_no"]
        )
        .groupBy(F.col("order_status").alias("from_status"), "to_status")
        .agg(
            F.count("*").alias("transitions"),
            F.avg(hours).alias("avg_hours"),
            F.max(hours).alias("max_hours"),
        )
    )


def open_order_backlog(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count orders pending, being prepared or out for delivery at the end of each day covered by the change feed.

    Orders keep their snapshot status until the feed changes it. The result has one row per day and open status.
    """
    shop = open_shop(spark, source)
    first_day, last_day = (
        agg_func("changed_at").cast("date") for agg_func in (F.min, F.max)
    )
    date_spine = shop["order_updates"].select(
        explode_date_range(first_day, last_day).alias("day")
    )
    status_spine = date_spine.withColumn(
        "order_status", F.explode(F.lit(list(OrderStatus.OPEN)))
    )

    # Emit +1 when an order enters a status and -1 when it leaves, so an interval of any length needs only two rows.
    start_day = F.coalesce(
        F.col("valid_from").cast("date"), shop["order_updates"].agg(first_day).scalar()
    )
    intervals = (
        _build_status_history(shop)
        .filter(F.col("order_status").isin(*OrderStatus.OPEN))
        .withColumn("entered", start_day)
    )
    deltas = explode_records(
        [
            {"day": F.col("entered"), "move": 1},
            {"day": F.col("valid_to").cast("date"), "move": -1},
        ]
    )
    net_deltas = (
        intervals.select("order_status", deltas)
        .groupBy("day", "order_status")
        .agg(F.sum("move").alias("move"))
    )
    backlog = null_to_zero(
        F.sum("move").over(Window.partitionBy("order_status").orderBy("day"))
    ).alias("order_count")
    return status_spine.join(net_deltas, ["day", "order_status"], "left").select(
        "day", "order_status", backlog
    )


def _build_status_history(shop: Shop) -> DataFrame:
    """Return the change feed's status versions, plus each snapshot status as version 0 with a null ``valid_from``.

    If an order's first change matches its snapshot status, version 0 is omitted and version 1 has a null start.
    """
    versions = build_status_versions(shop["order_updates"]).drop("is_current")
    status_rank = null_to_zero(
        F.array_position(F.lit(list(OrderStatus.ALL)), F.col("order_status"))
    )
    max_status = F.max(F.struct(status_rank, "order_status")).alias("stored")
    snapshot = (
        shop["orders"].dropna(subset=["order_id"]).groupBy("order_id").agg(max_status)
    )

    in_snapshot = F.col("stored").isNotNull()
    version_no = F.col("version_no")
    snapshot_status = F.col("stored.order_status")
    is_unchanged = (
        in_snapshot
        & version_no.isNotNull()
        & snapshot_status.eqNullSafe(F.col("order_status"))
    )
    initial_records = [
        (
            F.when(in_snapshot & ~is_unchanged, 0),
            snapshot_status,
            None,
            F.col("valid_from"),
        ),
        (
            version_no,
            F.col("order_status"),
            F.when(~is_unchanged, F.col("valid_from")),
            F.col("valid_to"),
        ),
    ]
    exploded = explode_records(
        dict(zip(versions.columns[1:], values)) for values in initial_records
    )
    initial_versions = (
        versions.filter(version_no == 1)
        .join(snapshot, "order_id", "full")
        .select("order_id", exploded)
    )
    return initial_versions.filter(version_no.isNotNull()).unionByName(
        versions.filter(version_no > 1)
    )
