"""Pre-load checks for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.functions.text import (
    NUMBER_PATTERN,
    fully_matches,
    parse_date,
    parse_integer,
)
from tillstone.marketplace.deliveries import FILE_KEY, data_lines, parse_file_headers
from tillstone.sources.schemas import ENTITIES
from tillstone.sources.shop import ShopSource, open_shop


def detect_csv_header_drift(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Compare each file's header with its entity's declared columns: match, reordered, changed or unreadable."""
    lines = open_shop(spark, source)["csv_lines"].filter(
        F.col("entity").isin(*ENTITIES)
    )
    files = (
        lines.select(*FILE_KEY)
        .distinct()
        .join(parse_file_headers(lines), FILE_KEY, "left")
    )
    columns_by_entity = F.map_from_arrays(
        F.lit(list(ENTITIES)),
        F.lit([list(entity.columns) for entity in ENTITIES.values()]),
    )
    actual = F.col("names")
    expected = F.col("declared")
    drift_status = (
        F.when(actual.isNull(), "unreadable")
        .when(actual == expected, "match")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("changed")
    )
    return files.withColumn("declared", columns_by_entity[F.col("entity")]).select(
        *FILE_KEY,
        drift_status.alias("verdict"),
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(
            F.filter(actual, lambda name: ~F.array_contains(expected, name)), ","
        ).alias("extra_columns"),
    )


def csv_schema_inference(spark: SparkSession, source: ShopSource) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each column of each file."""
    lines = open_shop(spark, source)["csv_lines"]
    headers = parse_file_headers(lines)
    rows = data_lines(lines, headers).filter(F.col("kind") == "row")
    values = rows.select(
        *FILE_KEY, F.posexplode("fields").alias("place", "value")
    ).filter(F.col("value") != "")

    # Numeric types are ordered from narrowest to widest, so the min and max type index determine a column's type.
    types = ["int", "bigint", "double", "date", "string"]
    value = F.col("value")
    type_index = (
        F.when(parse_integer(value).between(-(2**31), 2**31 - 1), types.index("int"))
        .when(parse_integer(value).isNotNull(), types.index("bigint"))
        .when(fully_matches(value, NUMBER_PATTERN), types.index("double"))
        .when(parse_date(value).isNotNull(), types.index("date"))
        .otherwise(types.index("string"))
    )
    is_compatible = (F.max("type_no") <= types.index("double")) | (
        F.min("type_no") == F.max("type_no")
    )
    inferred_type = F.when(
        is_compatible, F.get(F.lit(types), F.max("type_no"))
    ).otherwise("string")

    columns = headers.select(
        *FILE_KEY, F.posexplode("header").alias("place", "column_name")
    )
    column_stats = (
        values.withColumn("type_no", type_index)
        .groupBy(*FILE_KEY, "place")
        .agg(F.count("*").alias("value_count"), inferred_type.alias("inferred_type"))
    )
    return (
        columns.join(column_stats, [*FILE_KEY, "place"], "left")
        .fillna({"value_count": 0, "inferred_type": "string"})
        .select(
            *FILE_KEY,
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            "value_count",
            "inferred_type",
        )
    )
