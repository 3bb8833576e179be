"""Upsert the files delivered by a second storefront into all seven silver tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType

from tillstone.functions.text import fully_matches, parse_as
from tillstone.marketplace.refine import transform_to_silver
from tillstone.operators.checks import any_of
from tillstone.operators.frames import (
    create_single_row_df,
    allow_skew_join_split,
    union_all,
)
from tillstone.operators.merge import get_latest_per_key, merge_into
from tillstone.operators.sieve import split_by_possible_match
from tillstone.plans.gold import (
    CATEGORY_REVENUE,
    ORDER_DETAILS,
    store_category_revenue,
    store_order_details,
)
from tillstone.plans.landing import parse_typed_lines
from tillstone.plans.silver import store_silver
from tillstone.session import run_concurrently
from tillstone.sources.schemas import ENTITIES, Entity
from tillstone.sources.scratch import materialized
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import Warehouse, WarehouseTarget, open_warehouse

# The storefront's number format for prices and ratings.
TWO_DECIMALS_PATTERN = "-?[0-9]+([.][0-9]{1,2})?"


def storefront_consolidation(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Upsert delivered files into all silver tables and rebuild gold; count rejects, updates and inserts per entity.

    Missing tables are created first. The latest valid line per key overwrites all stored rows with that key or is
    inserted, so the merge is idempotent. A key counts as updated if it exists in the source's own export. Rejected
    lines are written to ``quarantine_storefront_<entity>`` with the reason ``header``, ``malformed``, ``type``
    (unparseable value) or ``key`` (missing key).
    """
    warehouse, shop = open_warehouse(spark, warehouse), open_shop(spark, source)
    missing = [
        entity for entity in ENTITIES if not warehouse.exists(f"silver_{entity}")
    ]
    run_concurrently(
        spark, [partial(store_silver, warehouse, shop, entity) for entity in missing]
    )
    writers = {
        CATEGORY_REVENUE: store_category_revenue,
        ORDER_DETAILS: store_order_details,
    }
    gold_jobs = {
        table: partial(writer, warehouse, Shop.from_warehouse(warehouse))
        for table, writer in writers.items()
    }
    run_concurrently(
        spark, [job for table, job in gold_jobs.items() if not warehouse.exists(table)]
    )

    merge_metrics = run_concurrently(
        spark,
        [
            partial(_merge_entity, warehouse, shop, entity)
            for entity in ENTITIES.values()
        ],
    )
    # A changed product, category or customer can affect order items in any month, so gold needs a full rebuild.
    run_concurrently(spark, gold_jobs.values())
    return union_all(merge_metrics)


def _merge_entity(warehouse: Warehouse, shop: Shop, entity: Entity) -> DataFrame:
    spark = warehouse.spark
    key_columns = list(entity.key)
    reason = F.col("reject_reason")
    lines = parse_typed_lines(
        shop["csv_lines"].filter(F.col("entity") == entity.name), entity.columns, _parse
    )
    lines = lines.withColumn(
        "reject_reason",
        F.coalesce(reason, F.when(any_of(map(F.isnull, key_columns)), "key")),
    )
    audit_columns = ["file_name", "line_no", "line_text", "reject_reason"]
    with materialized(
        spark, lines.select("line_id", *entity.columns, *audit_columns)
    ) as validated:
        rejected = validated.filter(reason.isNotNull()).select(*audit_columns)
        rejected = warehouse.overwrite(f"quarantine_storefront_{entity.name}", rejected)
        latest = get_latest_per_key(
            validated.filter(reason.isNull()).drop(*audit_columns),
            key_columns,
            ["line_id"],
        ).drop("line_id")
        with materialized(spark, latest) as accepted:
            candidates, _ = split_by_possible_match(
                shop[entity.name], accepted, key_columns[0]
            )
            num_updated = (
                allow_skew_join_split(
                    candidates.join(accepted, key_columns, "left_semi")
                )
                .select(*key_columns)
                .distinct()
                .count()
            )
            changes = transform_to_silver(entity.name, accepted)
            merged = merge_into(
                warehouse,
                f"silver_{entity.name}",
                changes,
                *key_columns,
                check_source=False,
            )
            counts = {
                "rejected_lines": rejected.count(),
                "updated_keys": num_updated,
                "inserted_keys": accepted.count() - num_updated,
                "row_count": merged.count(),
            }
    return create_single_row_df(
        spark,
        {"entity": entity.name}
        | {name: F.lit(n).cast("bigint") for name, n in counts.items()},
    )


def _parse(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, FractionalType):
        return parse_as(text, data_type)
    is_finite = F.abs(text.try_cast("double")) < float("inf")
    return F.when(
        fully_matches(text, TWO_DECIMALS_PATTERN) & is_finite, text.try_cast(data_type)
    )
