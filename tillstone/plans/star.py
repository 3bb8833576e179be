"""A star schema for dashboards: dimensions with one row per id, and a fact table with exactly one row per order item.

A dimension key is the id cast to a string, so it is stable across loads. Unmatched foreign keys map to the
``unknown`` member, whose attributes are all null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import line_total
from tillstone.operators.checks import require_row_count, value_counts
from tillstone.operators.frames import (
    hint_shuffle_hash,
    create_single_row_df,
    union_all,
)
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

SALES_FACT = "gold_fact_sales"
EXCLUDED_ROWS_REPORT = "report_star_left_out"
UNKNOWN_MEMBER_KEY = "unknown"

# Maps each dimension to its source entity. A dimension is stored as gold_dim_<name> with key column <name>_key.
DIMENSIONS = {
    "customer": "customers",
    "category": "categories",
    "product": "products",
    "seller": "sellers",
}
_PRODUCT_KEYS = ["product_key", "category_key", "seller_key"]


def gold_star_schema(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Publish four dimensions and a sales fact table with one row per order item; return them joined.

    Rows are deduplicated by id, keeping the first when sorted by the other columns, nulls last. Rows excluded for a
    null or duplicate id are counted in a report. Fails unless each fact row matches exactly one row in every dimension.
    """
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    tables = {f"gold_dim_{name}": _build_dimension(shop, name) for name in DIMENSIONS}
    excluded_counts = union_all(
        _count_excluded_rows(shop, entity)
        for entity in [*DIMENSIONS.values(), "orders"]
    )
    dimensions = dict(
        zip(
            DIMENSIONS,
            warehouse.overwrite_all(tables | {EXCLUDED_ROWS_REPORT: excluded_counts}),
        )
    )

    fact = warehouse.overwrite(SALES_FACT, _build_sales_fact(shop, dimensions))
    require_row_count(SALES_FACT, shop["order_items"].count(), fact.count())
    unresolved_keys = union_all(
        _find_unresolved_keys(fact, dim, f"{name}_key")
        for name, dim in dimensions.items()
    )
    require_row_count(
        f"keys of {SALES_FACT} without exactly one member", 0, unresolved_keys.count()
    )

    return _join_dimensions(fact, dimensions)


def _deduplicate_by_id(shop: Shop, entity: str) -> DataFrame:
    key, *attributes = ENTITIES[entity].columns
    min_row = F.min(
        F.struct(
            *[
                field
                for name in attributes
                for field in (F.isnull(name).alias(f"no_{name}"), name)
            ]
        )
    )
    deduplicated = (
        shop[entity].dropna(subset=[key]).groupBy(key).agg(min_row.alias("least"))
    )
    return deduplicated.select(key, *[f"least.{name}" for name in attributes])


def _build_dimension(shop: Shop, name: str) -> DataFrame:
    dim = _deduplicate_by_id(shop, DIMENSIONS[name])
    dim = dim.select(F.col(f"{name}_id").cast("string").alias(f"{name}_key"), "*")
    return dim.unionByName(
        create_single_row_df(dim.sparkSession, {f"{name}_key": UNKNOWN_MEMBER_KEY}),
        allowMissingColumns=True,
    )


def _count_excluded_rows(shop: Shop, entity: str) -> DataFrame:
    (key,) = ENTITIES[entity].key
    num_excluded = (F.col("row_count") - F.col(key).isNotNull().cast("int")).alias(
        "rows_left_out"
    )
    counts = value_counts(shop[entity], [key]).select(
        F.lit(entity).alias("entity"), F.col(key).alias("id"), num_excluded
    )
    return counts.filter(F.col("rows_left_out") > 0)


def _with_dimension_key(
    df: DataFrame, dimensions: dict[str, DataFrame], name: str
) -> DataFrame:
    return df.join(
        dimensions[name].select(f"{name}_id", f"{name}_key"), f"{name}_id", "left"
    )


def _key(name: str) -> Column:
    return F.coalesce(f"{name}_key", F.lit(UNKNOWN_MEMBER_KEY)).alias(f"{name}_key")


def _resolve_product_keys(dimensions: dict[str, DataFrame]) -> DataFrame:
    """Return the product, category and seller keys for each product, including the unknown member."""
    products = _with_dimension_key(
        _with_dimension_key(dimensions["product"], dimensions, "category"),
        dimensions,
        "seller",
    )
    return products.select("product_id", *map(_key, ["product", "category", "seller"]))


def _build_sales_fact(shop: Shop, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Build the fact table, resolving keys per order and per product first so that order items need only two joins."""
    orders = _with_dimension_key(
        _deduplicate_by_id(shop, "orders"), dimensions, "customer"
    )
    products = _resolve_product_keys(dimensions)
    items = (
        shop["order_items"]
        .join(hint_shuffle_hash(products), "product_id", "left")
        .join(hint_shuffle_hash(orders), "order_id", "left")
    )
    measures = ["quantity", "price_at_purchase", line_total().alias("line_total")]
    fact = items.select(
        "order_id", "order_date", "order_status", *map(_key, DIMENSIONS), *measures
    )
    # Order-level values repeat on every item, so they compress much better when sorted by order.
    return fact.sortWithinPartitions("order_id")


def _join_dimensions(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Join the fact table to all dimensions. Three are pre-joined per product, so the fact needs only two joins."""
    products = (
        _resolve_product_keys(dimensions)
        .join(
            dimensions["category"].select("category_key", "category_name"),
            "category_key",
        )
        .join(dimensions["seller"].select("seller_key", "seller_id"), "seller_key")
    )
    joined = fact.join(hint_shuffle_hash(dimensions["customer"]), "customer_key").join(
        hint_shuffle_hash(products), _PRODUCT_KEYS
    )
    attributes = ["customer_id", "state", "product_id", "category_name", "seller_id"]
    # Recompute the line total after the joins: the price takes a third as many bytes to shuffle.
    return joined.select(
        "order_id",
        "order_date",
        "order_status",
        *attributes,
        "quantity",
        line_total().alias("line_total"),
    )


def _find_unresolved_keys(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    unique_keys = value_counts(dim, [key]).filter(F.col("row_count") == 1)
    return fact.select(key).distinct().join(unique_keys, key, "left_anti").toDF("key")
