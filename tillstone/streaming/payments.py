"""Streaming jobs that ingest payments and match them to orders."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.functions.dates import explode_date_range, month_start
from tillstone.marketplace.refine import (
    is_unparseable_payment,
    parse_payment_columns,
    refine_payments,
)
from tillstone.operators.frames import allow_skew_join_split
from tillstone.operators.merge import list_partitions
from tillstone.session import run_concurrently
from tillstone.sources.schemas import PaymentStatus
from tillstone.sources.scratch import materialized
from tillstone.sources.warehouse import Partition, Warehouse
from tillstone.streaming.runner import append_once, start_streaming_job

SILVER_PAYMENTS = "silver_payments"
QUARANTINED_PAYMENTS = "quarantine_payments"
MATCH_INPUTS = "order_payment_inputs"
MATCHES = "order_payment_matches"
UNPAID_ORDERS = "unpaid_orders"

PAYMENT_TERM_DAYS = 7


def ingest_payments(
    payments: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each payment exactly once: parsed rows to silver, unparseable rows to quarantine with their raw values."""
    job = "ingest_payments"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            SILVER_PAYMENTS: refine_payments(
                batch_df.filter(~is_unparseable_payment())
            ),
            QUARANTINED_PAYMENTS: batch_df.filter(is_unparseable_payment()),
        }
        append_tasks = [
            partial(append_once, warehouse, table, df, job, batch_id)
            for table, df in outputs.items()
        ]
        run_concurrently(warehouse.spark, append_tasks)

    return start_streaming_job(job, payments, warehouse, process_batch, every)


def read_ingested_payments(warehouse: Warehouse) -> DataFrame:
    """Return all ingested payments with typed columns and their ``destination``: silver or quarantine."""
    quarantined = refine_payments(warehouse.read(QUARANTINED_PAYMENTS)).withColumn(
        "destination", F.lit("quarantine")
    )
    return (
        warehouse.read(SILVER_PAYMENTS)
        .withColumn("destination", F.lit("silver"))
        .unionByName(quarantined)
    )


def match_payments(
    orders: DataFrame,
    payments: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    term_days: int = PAYMENT_TERM_DAYS,
) -> StreamingQuery:
    """Maintain a table of orders matched to successful payments within ``term_days``, and a table of unpaid orders.

    Either side can arrive first, and the other arbitrarily late. A stream-stream join would need unbounded state
    and could never emit unpaid orders, so both sides are stored in a table partitioned by month. Each micro-batch
    is joined to the months within ``term_days`` of its events, and new matches are appended exactly once.
    """
    job = "match_payments"
    order_events = orders.select(
        "order_id", F.col("order_date").alias("day"), F.lit(True).alias("is_order")
    )
    payment_events = (
        payments.filter(F.col("payment_status") == PaymentStatus.SUCCESS)
        .withColumns(parse_payment_columns())
        .select(
            "order_id",
            F.col("payment_date").alias("day"),
            F.lit(False).alias("is_order"),
            "payment_id",
            "amount",
        )
    )
    events = order_events.unionByName(payment_events, allowMissingColumns=True).dropna(
        subset=["order_id", "day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("bigint")
        with materialized(
            warehouse.spark, batch_df.withColumn("batch_id", batch_id_col)
        ) as new_events:
            partitions = _get_nearby_month_partitions(new_events, term_days)
            append_once(
                warehouse,
                MATCH_INPUTS,
                new_events,
                job,
                batch_id,
                partition_by=["month"],
            )
            stored_events = warehouse.read(MATCH_INPUTS, partitions)
            prior_events = stored_events.filter(F.col("batch_id") < batch_id_col)
            matches = _match_orders_to_payments(
                new_events, stored_events, term_days
            ).unionByName(
                _match_orders_to_payments(prior_events, new_events, term_days)
            )
            with materialized(
                warehouse.spark, matches.withColumn("batch_id", batch_id_col)
            ) as new_matches:
                append_once(warehouse, MATCHES, new_matches, job, batch_id)
                _update_unpaid(warehouse, new_events, new_matches, partitions, batch_id)

    return start_streaming_job(
        job,
        events.withColumn("month", month_start("day")),
        warehouse,
        process_batch,
        every,
    )


def read_matched_payments(warehouse: Warehouse) -> DataFrame:
    """Return one row per order-payment match, plus one row with null payment columns per unpaid order."""
    unpaid_orders = warehouse.read(UNPAID_ORDERS).select("order_id", "order_date")
    return (
        warehouse.read(MATCHES)
        .drop("batch_id")
        .unionByName(unpaid_orders, allowMissingColumns=True)
    )


def _get_nearby_month_partitions(events: DataFrame, days: int) -> list[Partition]:
    nearby_dates = (
        events.select("day")
        .distinct()
        .select(
            explode_date_range(F.col("day") - days, F.col("day") + days).alias("day")
        )
    )
    return list_partitions(
        nearby_dates.select(month_start("day").alias("month")), ["month"]
    )


def _select_order_events(events: DataFrame) -> DataFrame:
    return events.filter("is_order").select(
        "order_id", F.col("day").alias("order_date"), "batch_id", "month"
    )


def _match_orders_to_payments(
    order_events: DataFrame, payment_events: DataFrame, term_days: int
) -> DataFrame:
    payments = payment_events.filter(~F.col("is_order")).withColumnRenamed(
        "day", "payment_date"
    )
    return (
        _select_order_events(order_events)
        .join(payments, "order_id")
        .select("order_id", "order_date", "payment_id", "payment_date", "amount")
        .withColumn("days_to_pay", F.datediff("payment_date", "order_date"))
        .filter(F.col("days_to_pay").between(0, term_days))
    )


def _update_unpaid(
    warehouse: Warehouse,
    new_events: DataFrame,
    new_matches: DataFrame,
    partitions: list[Partition],
    batch_id: int,
) -> None:
    """Add the micro-batch's orders to the unpaid table and remove newly matched orders. This is idempotent."""
    candidates = _select_order_events(new_events)
    if warehouse.exists(UNPAID_ORDERS):
        candidates = candidates.unionByName(
            warehouse.read(UNPAID_ORDERS, partitions).filter(
                F.col("batch_id") < batch_id
            )
        )
    join_keys = ["order_id", "order_date"]
    unpaid_orders = candidates.join(
        allow_skew_join_split(new_matches.select(*join_keys).distinct()),
        join_keys,
        "left_anti",
    )
    warehouse.replace_partitions(
        UNPAID_ORDERS, unpaid_orders, partitions, partition_by=["month"]
    )
