"""Ingest landed CSV files line by line, so that a malformed line rejects one row instead of failing the load."""

import logging
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillstone.functions.text import empty_to_null, fully_matches, parse_as
from tillstone.marketplace.deliveries import (
    FILE_KEY,
    data_lines,
    parse_file_headers,
    get_field_by_name,
)
from tillstone.operators.checks import any_of, count_nulls
from tillstone.operators.frames import cached, allow_skew_join_split, union_all
from tillstone.operators.merge import list_partitions
from tillstone.plans.bronze import store_bronze
from tillstone.session import run_concurrently
from tillstone.sources.schemas import ENTITIES, Entity
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop
from tillstone.sources.warehouse import (
    SchemaMismatchError,
    Warehouse,
    WarehouseTarget,
    open_warehouse,
)

log = logging.getLogger(__name__)

LANDED_ROWS = "bronze_landed_rows"
LANDED_FILES = "landed_files"
MALFORMED_LINES = "quarantine_landed_lines"

# A CSV header name must match this pattern to be used as a table column.
COLUMN_NAME_PATTERN = "[a-z][a-z0-9_]*"

# Columns that distinguish a file from an earlier version with the same name.
FILE_FINGERPRINT_COLUMNS = ["line_count", "content_hash"]

# Maps each kind of data line to its count column.
LINE_KIND_COUNT_COLUMNS = {
    "blank": "blank_lines",
    "header_repeat": "header_repeats",
    "malformed": "malformed_lines",
    "row": "loaded_rows",
}


def load_landing_csv(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Load new and changed files into bronze, quarantine malformed lines, and record line counts for every file.

    Rows are partitioned by entity and stored as a map from header field to string, with file name and line number.
    Unchanged files are skipped; if a file was appended to or corrected, its rows replace the earlier ones. The file
    audit table is written last, so a rerun overwrites an interrupted load.
    """
    warehouse, lines = (
        open_warehouse(spark, warehouse),
        open_shop(spark, source)["csv_lines"],
    )
    current_load = {"load_no": warehouse.notes(LANDED_FILES).get("load_no", 0) + 1}
    partition_columns = ["entity", "load_no"]
    pending_files, stale_partitions = _compute_file_fingerprints(lines), []
    if warehouse.exists(LANDED_FILES):
        loaded_files = warehouse.read(LANDED_FILES)
        pending_files = materialize(
            pending_files.join(
                loaded_files, [*FILE_KEY, *FILE_FINGERPRINT_COLUMNS], "left_anti"
            )
        )
        stale_partitions = list_partitions(
            loaded_files.join(pending_files, FILE_KEY, "left_semi"), partition_columns
        )
        lines = allow_skew_join_split(lines.join(pending_files, FILE_KEY, "left_semi"))

    def write_partitions(table: str, df: DataFrame) -> DataFrame:
        df = df.select(F.lit(current_load["load_no"]).alias("load_no"), "*")
        if stale_partitions:
            df = df.unionByName(
                warehouse.read(table, stale_partitions).join(
                    pending_files, FILE_KEY, "left_anti"
                )
            )
        return warehouse.replace_partitions(
            table,
            df,
            [current_load, *stale_partitions],
            partition_by=partition_columns,
            notes=current_load,
        )

    headers = parse_file_headers(lines).withColumn(
        "keys", _make_header_keys_unique(F.col("header"))
    )
    parsed = data_lines(lines, headers).select(
        *FILE_KEY,
        "line_no",
        "kind",
        F.when(F.col("kind") == "row", F.map_from_arrays("keys", "fields")).alias(
            "fields"
        ),
        F.when(F.col("kind") == "malformed", F.col("line_text")).alias("line_text"),
    )
    with cached(parsed):
        payload_columns = {LANDED_ROWS: "fields", MALFORMED_LINES: "line_text"}
        outputs = {
            table: parsed.select(*FILE_KEY, "line_no", column).dropna()
            for table, column in payload_columns.items()
        }
        run_concurrently(
            spark,
            [partial(write_partitions, table, df) for table, df in outputs.items()],
        )
        count_exprs = [
            F.count_if(F.col("kind") == kind).alias(name)
            for kind, name in LINE_KIND_COUNT_COLUMNS.items()
        ]
        line_counts = parsed.groupBy(*FILE_KEY).agg(
            F.count("*").alias("data_lines"), *count_exprs
        )
        return write_partitions(
            LANDED_FILES, pending_files.join(line_counts, FILE_KEY, "left").fillna(0)
        ).drop("load_no", *FILE_FINGERPRINT_COLUMNS)


def ingest_entity(warehouse: Warehouse, lines: DataFrame, entity: Entity) -> DataFrame:
    """Write an entity's valid rows to ``bronze_landed_<entity>`` and its rejects to ``quarantine_landed_<entity>``.

    Returns every data line with either its values or a ``reject_reason``: ``header`` if the header does not contain
    each declared column exactly once, ``malformed`` for a blank or malformed line, ``type`` for an unparseable value.
    """
    lineage_columns = ["line_id", "file_name", "line_no"]
    is_rejected = F.col("reject_reason").isNotNull()
    parsed = parse_typed_lines(
        lines.filter(F.col("entity") == entity.name), entity.columns
    )
    with cached(
        parsed.select(*lineage_columns, *entity.columns, "line_text", "reject_reason")
    ) as cached_lines:
        outputs = {
            f"bronze_landed_{entity.name}": cached_lines.filter(~is_rejected).select(
                *lineage_columns, *entity.columns
            ),
            f"quarantine_landed_{entity.name}": cached_lines.filter(is_rejected).select(
                *lineage_columns, "line_text", "reject_reason"
            ),
        }
        accepted, rejected = warehouse.overwrite_all(outputs)
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "line_id", *entity.columns, "reject_reason"
    )


def ingest_order_items_csv(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Load order item files into a typed table, matching columns by name, and quarantine invalid lines."""
    lines = open_shop(spark, source)["csv_lines"]
    return ingest_entity(
        open_warehouse(spark, warehouse), lines, ENTITIES["order_items"]
    )


def load_typed_csv(
    spark: SparkSession, source: ShopSource, warehouse: WarehouseTarget = None
) -> DataFrame:
    """Load the files of all seven entities into typed tables and count accepted and rejected lines per entity.

    The tables form the ``bronze_landed`` layer, which any other job can use as a source.
    """
    warehouse, lines = (
        open_warehouse(spark, warehouse),
        open_shop(spark, source)["csv_lines"],
    )
    ingested = run_concurrently(
        spark,
        [
            partial(ingest_entity, warehouse, lines, entity)
            for entity in ENTITIES.values()
        ],
    )
    reject_reason = F.col("reject_reason")
    count_exprs = [F.count_if(reject_reason.isNull()).alias("accepted_rows")]
    count_exprs += [
        F.count_if(reject_reason == name).alias(f"{name}_rejects")
        for name in ("header", "malformed", "type")
    ]
    return union_all(
        df.select(F.lit(entity).alias("entity"), *count_exprs)
        for entity, df in zip(ENTITIES, ingested)
    )


def csv_lines_to_table(lines: DataFrame) -> DataFrame:
    """Combine CSV files into one DataFrame with a string column for every name in any valid header.

    A header is valid if its names are unique and match ``COLUMN_NAME_PATTERN``. Empty values and missing columns
    become null.
    """
    names = F.col("names")
    is_valid_header = (names == F.array_distinct(names)) & F.forall(
        names, lambda name: fully_matches(name, COLUMN_NAME_PATTERN)
    )
    headers = parse_file_headers(lines).filter(is_valid_header)
    avg_positions = (
        headers.select(F.posexplode(names).alias("place", "name"))
        .groupBy("name")
        .agg(F.avg("place").alias("at"))
    )
    columns = [row.name for row in avg_positions.orderBy("at", "name").collect()]
    data_rows = data_lines(lines, headers).filter(F.col("kind") == "row")
    return data_rows.select(
        *[empty_to_null(get_field_by_name(column)).alias(column) for column in columns]
    )


def overwrite_bronze_table(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    entity: str = "orders",
    replace_schema: bool = True,
) -> DataFrame:
    """Overwrite a bronze table with landed files whose schema may differ and return non-null counts per column.

    If ``replace_schema`` is false, a schema change raises ``SchemaMismatchError`` and leaves the table unchanged.
    """
    warehouse = open_warehouse(spark, warehouse)
    shop = open_shop(spark, source)
    table = f"bronze_{entity}"
    if not warehouse.exists(table):
        store_bronze(warehouse, shop, entity)
    incoming = csv_lines_to_table(shop["csv_lines"].filter(F.col("entity") == entity))
    try:
        bronze_df = warehouse.overwrite(table, incoming)
    except SchemaMismatchError as exc:
        if not replace_schema:
            raise
        log.info("replacing the schema of %s", exc)
        bronze_df = warehouse.overwrite(table, incoming, replace_schema=True)
    non_null_count = F.col("row_count") - F.col("null_count")
    return count_nulls(bronze_df).select(
        "column_name", "row_count", non_null_count.alias("filled_count")
    )


def parse_typed_lines(
    lines: DataFrame,
    columns: Mapping[str, DataType],
    parse: Callable[[Column, DataType], Column] = parse_as,
) -> DataFrame:
    """Parse each data line into the typed ``columns`` where possible and add its ``reject_reason``."""
    declared_names = F.sort_array(F.filter("names", lambda name: name.isin(*columns)))
    headers = parse_file_headers(lines).filter(declared_names == F.lit(sorted(columns)))
    raw_columns = {
        f"{name}_text": empty_to_null(F.trim(get_field_by_name(name)))
        for name in columns
    }
    typed_columns = {
        name: parse(F.col(f"{name}_text"), data_type)
        for name, data_type in columns.items()
    }
    reject_reason = (
        F.when(F.col("names").isNull(), "header")
        .when(F.col("kind").isin("blank", "malformed"), "malformed")
        .when(
            any_of(
                F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
                for name in columns
            ),
            "type",
        )
    )
    return (
        data_lines(lines, headers)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reject_reason", reject_reason)
    )


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute each file's line count and content hash, summing per-line hashes so large files hash in parallel."""
    content_hash = F.sum(F.xxhash64("line_no", "line_text").cast("decimal(20,0)"))
    return lines.groupBy(*FILE_KEY).agg(
        F.count("*").alias("line_count"), content_hash.alias("content_hash")
    )


def _make_header_keys_unique(header: Column) -> Column:
    """Return header fields as map keys. If any is duplicated, suffix all with their position so no value is lost."""
    suffixed_names = F.transform(
        header, lambda name, index: F.concat_ws("#", name, index + 1)
    )
    return F.when(header == F.array_distinct(header), header).otherwise(suffixed_names)
