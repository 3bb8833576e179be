"""The bronze layer: raw exports ingested without transformation."""

import os
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillstone.functions.money import null_to_zero
from tillstone.operators.frames import column_named, explode_records, union_all
from tillstone.session import run_concurrently
from tillstone.sources.csv_files import read_csv
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import (
    CommitMetadata,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)


def store_bronze(
    warehouse: Warehouse, shop: Shop, entity: str, notes: CommitMetadata | None = None
) -> DataFrame:
    """Overwrite one bronze table, including its schema, and return the written table."""
    return warehouse.overwrite(
        f"bronze_{entity}", shop[entity], replace_schema=True, notes=notes
    )


def load_bronze(
    spark: SparkSession,
    csv_folder: str | os.PathLike,
    warehouse: WarehouseTarget = None,
    *,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load the seven CSV exports into bronze and return control totals for the written tables.

    The result has one row per column, with its row count, null count and, for strings, total length. Reconcile
    these against the source system's totals to detect rows or values lost during ingestion.
    """
    warehouse, shop = open_warehouse(spark, warehouse), Shop.from_csv(
        spark, csv_folder, single_line=single_line
    )
    bronze_dfs = run_concurrently(
        spark, [partial(store_bronze, warehouse, shop, entity) for entity in ENTITIES]
    )
    return union_all(
        compute_control_totals(f"bronze_{entity}", df)
        for entity, df in zip(ENTITIES, bronze_dfs)
    )


def load_bronze_inferred(
    spark: SparkSession,
    csv_folder: str | os.PathLike,
    warehouse: WarehouseTarget = None,
    exports: Collection[str] = tuple(ENTITIES),
    *,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load CSV exports into bronze with schema inference, and return each table's ``profile_columns`` output.

    Column names come from the headers and types are inferred from all values, so new columns are typed automatically.
    The trade-off is that money becomes floating point and empty strings become null; ``load_bronze`` preserves both.
    """
    warehouse = open_warehouse(spark, warehouse)

    def load_and_profile(name: str) -> DataFrame:
        df = read_csv(
            spark, f"{csv_folder}/{name}.csv", single_line=name in single_line
        )
        return profile_columns(
            f"bronze_{name}",
            warehouse.overwrite(f"bronze_{name}", df, replace_schema=True),
        )

    return union_all(
        run_concurrently(spark, [partial(load_and_profile, name) for name in exports])
    )


def profile_columns(table: str, df: DataFrame) -> DataFrame:
    """Return each column's ``data_type``, row count, null count and numeric min/max (ignoring NaN) in a single scan."""

    def build_column_profile(field: StructField) -> dict:
        column = column_named(field.name)
        null_double = F.lit(None).cast("double")
        numeric_value = (
            F.nanvl(column.cast("double"), null_double)
            if isinstance(field.dataType, NumericType)
            else null_double
        )
        return {
            "table_name": table,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(column),
            "least_value": F.min(numeric_value),
            "greatest_value": F.max(numeric_value),
        }

    return df.select(explode_records(map(build_column_profile, df.schema)))


def compute_control_totals(table: str, df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``null_count`` and ``text_length`` for each column, computed in a single scan."""
    return df.select(
        explode_records(
            {
                "table_name": table,
                "column_name": column,
                "row_count": F.count("*"),
                "null_count": F.count("*") - F.count(column),
                "text_length": (
                    null_to_zero(F.sum(F.length(column)))
                    if dtype == "string"
                    else F.lit(None)
                ).cast("bigint"),
            }
            for column, dtype in df.dtypes
        )
    )
