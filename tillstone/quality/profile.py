"""Single-table checks: nulls, duplicate keys, ranges and value domains."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.functions.text import ascii_fold
from tillstone.marketplace.refine import transform_to_silver, refined
from tillstone.marketplace.rules import (
    VALID_RANGES,
    is_out_of_range,
    build_range_violation_conditions,
)
from tillstone.operators.checks import any_of, count_nulls, repeated_keys, value_counts
from tillstone.operators.frames import explode_records, union_all
from tillstone.sources.schemas import ENTITIES, Entity, OrderStatus, PaymentStatus
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget, open_warehouse

AUDIT_REPORT = "report_quality_audit"

# Columns expected to hold one of a small set of known values.
CATEGORICAL_COLUMNS = {
    "orders": ["order_status"],
    "payments": ["payment_method", "payment_status"],
}
STATUS_COLUMNS = {
    "order_status": ("orders", OrderStatus.ALL),
    "payment_status": ("payments", PaymentStatus.ALL),
}


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and row counts for every column of the given tables, scanning each table once."""
    return union_all(
        count_nulls(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def profile_silver_nulls(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Count the nulls in every silver column, including those caused by unparseable values."""
    shop = open_shop(spark, source)
    return profile_nulls(
        {f"silver_{entity}": refined(shop, entity) for entity in ENTITIES}
    )


def quality_audit(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Run the null, key and range checks on all seven exports and store a pass/fail result for each."""
    shop = open_shop(spark, source)
    counts = union_all(
        _audit_entity(entity, shop[entity.name]) for entity in ENTITIES.values()
    )
    passed = F.greatest("null_rows", "repeated_key_rows", "out_of_range_rows") == 0
    return open_warehouse(spark, warehouse).overwrite(
        AUDIT_REPORT, counts.withColumn("passed", passed)
    )


def duplicate_keys(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find duplicate ids. ``distinct_rows`` is 1 for exact duplicates and greater for conflicting rows.

    Ids are counted first, so full rows are compared only for the few that are duplicated.
    """
    shop = open_shop(spark, source)
    key_by_entity = {
        name: entity.key[0] for name, entity in ENTITIES.items() if len(entity.key) == 1
    }
    duplicates = materialize(
        union_all(
            repeated_keys(shop[entity], [key])
            .select(F.lit(entity), "*")
            .toDF("entity", "key_value", "row_count")
            for entity, key in key_by_entity.items()
        )
    )
    distinct_rows = union_all(
        shop[entity]
        .join(
            duplicates.filter(F.col("entity") == entity),
            F.col(key).eqNullSafe(F.col("key_value")),
        )
        .distinct()
        .select(*duplicates.columns)
        for entity, key in key_by_entity.items()
    )
    return distinct_rows.groupBy(*duplicates.columns).agg(
        F.count("*").alias("distinct_rows")
    )


def find_duplicate_order_products(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Find the (order, product) pairs that appear in more than one order item."""
    return repeated_keys(
        open_shop(spark, source)["order_items"], ENTITIES["order_items"].key
    )


def range_violations(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return one row per out-of-range quantity, price, stock level, payment amount or seller rating."""
    shop = open_shop(spark, source)
    return union_all(
        _find_range_violations(ENTITIES[entity], shop[entity])
        for entity in VALID_RANGES
    )


def profile_value_domains(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return the distinct values of order status, payment method and payment status, without normalization."""
    shop = open_shop(spark, source)
    return union_all(
        shop[entity].select(
            explode_records(
                {"column_name": column, "column_value": F.col(column)}
                for column in columns
            )
        )
        for entity, columns in CATEGORICAL_COLUMNS.items()
    ).distinct()


def misspelled_statuses(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Return unrecognised order and payment statuses with their row counts and a suggested correction (``meant``).

    The suggestion is the valid status within edit distance 1, ignoring case and surrounding spaces, or null if none.
    """
    shop = open_shop(spark, source)
    return union_all(
        _find_misspelled_statuses(shop[entity], column, valid_statuses)
        for column, (entity, valid_statuses) in STATUS_COLUMNS.items()
    )


def _audit_entity(entity: Entity, df: DataFrame) -> DataFrame:
    """Run the null, key and range checks with one scan and one shuffle of a few counters per key."""
    flagged = df.withColumn(
        "has_null", any_of(F.col(column).isNull() for column in entity.columns)
    )
    per_key = (
        transform_to_silver(entity.name, flagged)
        .groupBy(*entity.key)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("has_null").alias("with_null"),
            F.count_if(is_out_of_range(entity.name)).alias("out_of_range"),
        )
    )
    return per_key.select(
        F.lit(entity.name).alias("entity"),
        null_to_zero(F.sum("rows")).alias("row_count"),
        null_to_zero(F.sum("with_null")).alias("null_rows"),
        null_to_zero(F.sum(F.when(F.col("rows") > 1, F.col("rows")))).alias(
            "repeated_key_rows"
        ),
        null_to_zero(F.sum("out_of_range")).alias("out_of_range_rows"),
    )


def _find_range_violations(entity: Entity, df: DataFrame) -> DataFrame:
    with_record_id = df.withColumn("record_id", F.col(entity.key[0]))
    invalid_df = transform_to_silver(entity.name, with_record_id).filter(
        is_out_of_range(entity.name)
    )
    product_id = (
        F.col("product_id")
        if "product_id" in entity.columns
        else F.lit(None).cast("bigint")
    )
    checks = explode_records(
        {
            "column_name": column,
            "bad_value": F.col(column).cast("double"),
            "offends": is_violation,
        }
        for column, is_violation in build_range_violation_conditions(
            entity.name
        ).items()
    )
    results = invalid_df.select(
        F.lit(entity.name).alias("entity"),
        "record_id",
        product_id.alias("product_id"),
        checks,
    )
    return results.filter("offends").drop("offends")


def _find_misspelled_statuses(
    df: DataFrame, column: str, valid_statuses: Sequence[str]
) -> DataFrame:
    status = F.col(column)
    suggestion = F.coalesce(
        *[
            F.when(F.levenshtein(ascii_fold(status), F.lit(name.lower())) <= 1, name)
            for name in valid_statuses
        ]
    )
    return value_counts(df.filter(~status.isin(*valid_statuses)), [column]).select(
        F.lit(column).alias("column_name"),
        status.alias("column_value"),
        "row_count",
        suggestion.alias("meant"),
    )
