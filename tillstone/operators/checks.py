"""Data quality checks for any table. Each returns its findings as a DataFrame."""

import functools
import operator
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.frames import allow_skew_join_split, union_all


class RowCountError(RuntimeError):
    """Raised when a step that must preserve the row count drops or duplicates rows."""


def require_row_count(label: str, expected: int, actual: int) -> None:
    if expected != actual:
        raise RowCountError(f"{label}: expected {expected} rows, found {actual}")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. The result is false if there are none."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, computed in a single job."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``null_count`` and ``row_count`` for each column, computed in a single scan."""
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(F.count, df.columns))
    ).cast("map<string,bigint>")
    totals = df.agg(non_null_counts.alias("filled"), F.count("*").alias("row_count"))
    column_counts = totals.select(
        F.explode("filled").alias("column_name", "filled"), "row_count"
    )
    return column_counts.select(
        "column_name",
        (F.col("row_count") - F.col("filled")).alias("null_count"),
        "row_count",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct combination of ``columns``, including nulls."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Null is treated as a regular value."""
    return value_counts(df, key_columns).filter(F.col("row_count") > 1)


def get_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def find_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the child rows whose key is null or has no matching parent row."""
    return child_df.join(
        allow_skew_join_split(get_distinct_keys(parent_df, key)), key, "left_anti"
    ).select(*child_df.columns)


def with_parent_flag(
    child_df: DataFrame, parent_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag child rows that have a matching parent. Duplicate parent keys do not cause join fan-out."""
    parent_keys = get_distinct_keys(parent_df, key).withColumn(flag_column, F.lit(True))
    return child_df.join(allow_skew_join_split(parent_keys), key, "left").select(
        *child_df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )
