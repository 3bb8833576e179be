"""Incremental aggregation of category revenue from a stream of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstone.marketplace.sales import sales_by_category, aggregate_sales_by_key
from tillstone.sources.scratch import materialized
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse
from tillstone.streaming.runner import is_batch_committed, start_streaming_job

LIVE_CATEGORY_REVENUE = "gold_category_revenue_live"


def track_category_revenue(
    order_items: DataFrame, shop: Shop, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain order line counts and revenue per category, using the products and categories of ``shop``.

    Each micro-batch is aggregated by category and added to the stored totals. Its batch ID is recorded with the
    write so it is counted exactly once. The query is stateless. A line keeps its product's category at processing time.
    """
    job = "track_category_revenue"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(warehouse, LIVE_CATEGORY_REVENUE, job, batch_id):
            return
        with materialized(
            warehouse.spark, aggregate_sales_by_key(batch_df, "product_id")
        ) as product_sales:
            totals = sales_by_category(product_sales, shop)
            if warehouse.exists(LIVE_CATEGORY_REVENUE):
                totals = totals.unionByName(warehouse.read(LIVE_CATEGORY_REVENUE))
            sum_aggs = [
                F.sum(column).alias(column) for column in ("line_count", "revenue")
            ]
            totals = totals.groupBy("category_name").agg(*sum_aggs)
            warehouse.overwrite(LIVE_CATEGORY_REVENUE, totals, notes={job: batch_id})

    return start_streaming_job(job, order_items, warehouse, process_batch, every)
