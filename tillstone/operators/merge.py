"""Key-based merges into warehouse tables that rewrite only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.checks import any_of
from tillstone.operators.frames import allow_skew_join_split
from tillstone.operators.sieve import split_by_possible_match
from tillstone.sources.scratch import materialized
from tillstone.sources.warehouse import (
    CommitMetadata,
    Partition,
    Warehouse,
    rebalance_for_write,
)


class AmbiguousMergeError(ValueError):
    """Raised when a merge source has null or duplicate keys."""


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_columns = [column for column in df.columns if column not in key_columns]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by))
    return (
        df.groupBy(*key_columns)
        .agg(latest.alias("_latest"))
        .select(*key_columns, "_latest.*")
        .select(*df.columns)
    )


def require_unique_merge_keys(source: DataFrame, *key_columns: str) -> None:
    """Raise ``AmbiguousMergeError`` unless every row of ``source`` has a unique, non-null key."""
    has_null_key = any_of(F.col(column).isNull() for column in key_columns)
    violations = (
        source.groupBy(*key_columns).count().filter(has_null_key | (F.col("count") > 1))
    )
    # Without orderBy, first() scans a few partitions at a time, which is slow in the usual case of no violations.
    if violation := violations.orderBy(*key_columns).first():
        key_values = ", ".join(
            f"{column} = {violation[column]}" for column in key_columns
        )
        raise AmbiguousMergeError(
            f"{violation['count']} source row(s) with {key_values}"
        )


def merge_into(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    *key_columns: str,
    check_source: bool = True,
    notes: CommitMetadata | None = None,
) -> DataFrame:
    """Atomically upsert ``source`` into ``table`` and return the updated table.

    Duplicate target keys are preserved and null keys never match. Only partitions that contain a match are
    rewritten; insert-only partitions get new files appended. ``source`` is read several times, so it should be
    materialized or cheap to compute. Disable ``check_source`` only if its keys are guaranteed unique and non-null.
    """
    if check_source:
        require_unique_merge_keys(source, *key_columns)
    partition_by = warehouse.partition_columns(table)
    source = allow_skew_join_split(source)
    matched_rows = allow_skew_join_split(
        _matches(warehouse.read(table), source, key_columns)
    )
    with materialized(
        warehouse.spark, matched_rows.select(*key_columns, *partition_by).distinct()
    ) as matched_keys:
        affected_partitions = list_partitions(matched_keys, partition_by)
        # Full outer joins support neither broadcast nor skew splitting, so compute updates and inserts separately.
        updated_rows = _update_matched_rows(
            warehouse.read(table, affected_partitions), source, key_columns
        )
        new_rows = source.join(matched_keys, list(key_columns), "left_anti")
        return warehouse.replace_partitions(
            table, updated_rows.unionByName(new_rows), affected_partitions, notes=notes
        )


def replace_keys(
    warehouse: Warehouse, table: str, keys_df: DataFrame, new_rows: DataFrame, key: str
) -> DataFrame:
    """Atomically delete rows whose key is in ``keys_df`` and insert ``new_rows``; return the updated table.

    Only partitions that contain a match are rewritten. Their rows that cannot match are copied without a shuffle.
    """
    partition_by = warehouse.partition_columns(table)
    matched_rows = allow_skew_join_split(
        _matches(
            warehouse.read(table), allow_skew_join_split(keys_df.select(key)), [key]
        )
    )
    with materialized(
        warehouse.spark,
        matched_rows.select(*dict.fromkeys([key, *partition_by])).distinct(),
    ) as matched_keys:
        affected_partitions = list_partitions(matched_keys, partition_by)
        candidates, unmatched_rows = split_by_possible_match(
            warehouse.read(table, affected_partitions), matched_keys, key
        )
        false_positives = candidates.join(
            matched_keys.select(key), key, "left_anti"
        ).select(*unmatched_rows.columns)
        rebalanced_rows = rebalance_for_write(
            false_positives.unionByName(new_rows), partition_by
        )
        return warehouse.replace_partitions(
            table,
            unmatched_rows.unionByName(rebalanced_rows),
            affected_partitions,
            gather=False,
        )


def list_partitions(df: DataFrame, partition_by: Sequence[str]) -> list[Partition]:
    """Collect the distinct partition values in ``df``, one small record per partition directory.

    Values are the strings used in directory names, which also handles dates that Python cannot represent.
    """
    partition_values = [F.col(column).cast("string") for column in partition_by]
    return [
        row.asDict()
        for row in df.select(*partition_by)
        .distinct()
        .select(*partition_values)
        .collect()
    ]


def _matches(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Semi-join ``target`` to ``source``, pushing the source's key range down to the scan to skip row groups."""
    min_key, max_key = source.agg(F.min(key_columns[0]), F.max(key_columns[0])).first()
    return target.filter(
        F.col(key_columns[0]).between(F.lit(min_key), F.lit(max_key))
    ).join(source, list(key_columns), "left_semi")


def _update_matched_rows(
    target: DataFrame, source: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    updates = source.select(*key_columns, F.struct(*target.columns).alias("_new"))
    is_matched = F.col("_new").isNotNull()
    return target.join(updates, list(key_columns), "left").select(
        *[
            F.when(is_matched, F.col("_new")[name]).otherwise(F.col(name)).alias(name)
            for name in target.columns
        ]
    )
