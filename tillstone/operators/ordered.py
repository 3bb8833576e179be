"""Ranks, row numbers, running totals and consecutive runs over groups of any size.

A window function sorts each group in a single task. Here rows are range-partitioned into slices of similar size,
so a large group spans many slices. The window is evaluated per slice and then adjusted with offsets from a summary
with one row per slice and group. Only a group's summary rows, at most one per shuffle partition, go to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstone.functions.money import null_to_zero
from tillstone.sources.scratch import materialize

SLICE_COLUMN = "_slice"

SortOrder = Sequence[Column | str]


def with_running_total(
    df: DataFrame,
    name: str,
    value: Column,
    order_by: SortOrder,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value``, treating null as 0. ``order_by`` must have no ties."""
    value = null_to_zero(value)
    running_window = _within_slice_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_totals = materialize(
        _assign_range_slices(df, partition_by, order_by).withColumn(
            name, F.sum(value).over(running_window)
        )
    )
    offsets = local_totals.groupBy(SLICE_COLUMN, *partition_by).agg(
        F.sum(F.sum(value))
        .over(_preceding_slices_window(partition_by))
        .alias("_before")
    )
    global_total = F.col(name) + null_to_zero("_before")
    return _join_slice_offsets(
        local_totals, offsets.dropna(subset=["_before"]), partition_by
    ).select(*df.columns, global_total.alias(name))


def with_row_number(
    df: DataFrame, name: str, order_by: SortOrder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1. Ties are broken arbitrarily."""
    return with_running_total(df, name, F.lit(1), order_by, partition_by)


def with_rank(
    df: DataFrame,
    name: str,
    value: str,
    *,
    spread_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by ``value`` descending, with nulls last. Ties share a rank and leave a gap.

    ``spread_by`` lists columns that distinguish tied rows. They do not affect the rank; they avoid skew by
    letting a very frequent value span several slices.
    """
    sort_order = F.col(value).desc_nulls_last()
    sliced_df = _assign_range_slices(df, partition_by, [sort_order, *spread_by])
    local_ranks = materialize(
        sliced_df.withColumn(
            name, F.rank().over(_within_slice_window(partition_by, [sort_order]))
        )
    )

    slice_summaries = local_ranks.groupBy(SLICE_COLUMN, *partition_by).agg(
        null_to_zero(
            F.sum(F.count("*")).over(_preceding_slices_window(partition_by))
        ).alias("_before"),
        F.max_by(value, name).alias("_last_value"),
        F.max(name).alias("_last_rank"),
    )
    # A tie at the end of a slice may have started several slices earlier and may continue into the next one.
    tie_rank = F.min(F.col("_before") + F.col("_last_rank")).over(
        Window.partitionBy(*partition_by, "_last_value")
    )
    offsets = slice_summaries.withColumn(
        "_tie", F.struct(F.col("_last_value").alias("value"), tie_rank.alias("rank"))
    ).select(
        SLICE_COLUMN,
        *partition_by,
        "_before",
        F.lag("_tie").over(_across_slices_window(partition_by)).alias("_open_tie"),
    )

    global_rank = (
        F.when(F.col("_open_tie").isNull(), F.col(name))
        .when(
            F.col(value).eqNullSafe(F.col("_open_tie.value")), F.col("_open_tie.rank")
        )
        .otherwise(F.col("_before") + F.col(name))
    )
    return _join_slice_offsets(
        local_ranks, offsets.dropna(subset=["_open_tie"]), partition_by
    ).select(*df.columns, global_rank.alias(name))


def collapse_consecutive_values(
    df: DataFrame, key: str, value: str, time: str, tie_break: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value`` (null-safe) into one run (gaps and islands).

    Returns ``key``, ``value``, ``run_no`` (from 1), ``run_start`` and ``run_end``, which is the start of the
    key's next run or null. ``time`` must not be null, and (``time``, ``tie_break``) must be unique within a key.
    """
    within_slice = _within_slice_window([key], [time, tie_break])
    across_slices = _across_slices_window([key])
    value_struct = F.struct(value)
    local_runs = materialize(
        _assign_range_slices(df, [key], [time, tie_break])
        .withColumn(
            "_same", value_struct.eqNullSafe(F.lag(value_struct).over(within_slice))
        )
        .filter(~F.col("_same"))
        .select(
            SLICE_COLUMN,
            key,
            value,
            F.row_number().over(within_slice).alias("run_no"),
            F.col(time).alias("run_start"),
            F.lead(time).over(within_slice).alias("run_end"),
        )
    )

    # A slice's first run is a continuation if the previous slice ended with the same value.
    is_continuation = F.min_by(value_struct, "run_no").eqNullSafe(
        F.lag(F.max_by(value_struct, "run_no")).over(across_slices)
    )
    slice_summaries = local_runs.groupBy(SLICE_COLUMN, key).agg(
        is_continuation.cast("int").alias("_continued"),
        F.count("*").alias("_runs"),
        F.when(is_continuation, F.min_by("run_end", "run_no"))
        .otherwise(F.min("run_start"))
        .alias("_first_start"),
    )
    preceding_run_count = F.sum(F.col("_runs") - F.col("_continued")).over(
        _preceding_slices_window([key])
    )
    next_start = F.min("_first_start").over(
        across_slices.rowsBetween(1, Window.unboundedFollowing)
    )
    offsets = slice_summaries.select(
        SLICE_COLUMN,
        key,
        "_continued",
        (preceding_run_count - F.col("_continued")).alias("_shift"),
        next_start.alias("_next_start"),
    ).dropna(how="all", subset=["_shift", "_next_start"])

    return (
        _join_slice_offsets(local_runs, offsets, [key])
        .fillna(0, ["_continued", "_shift"])
        .filter(F.col("run_no") > F.col("_continued"))
        .select(
            key,
            value,
            (F.col("run_no") + F.col("_shift")).alias("run_no"),
            "run_start",
            F.coalesce("run_end", "_next_start").alias("run_end"),
        )
    )


def _assign_range_slices(
    df: DataFrame, partition_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a slice id to each row. Range bounds are sampled, so the result must be materialized before reuse."""
    sliced_df = df.repartitionByRange(*partition_by, *order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    # The planner cannot tell that each slice is already in one partition, so a window would hash-partition them unevenly.
    return sliced_df.repartitionById(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), SLICE_COLUMN
    )


def _within_slice_window(
    partition_by: Sequence[str], order_by: SortOrder
) -> WindowSpec:
    return Window.partitionBy(SLICE_COLUMN, *partition_by).orderBy(*order_by)


def _across_slices_window(partition_by: Sequence[str]) -> WindowSpec:
    # A dummy partition expression avoids Spark's single-partition warning; only the summaries move to one task.
    partition_exprs = partition_by or [F.col(SLICE_COLUMN) >= 0]
    return Window.partitionBy(*partition_exprs).orderBy(SLICE_COLUMN)


def _preceding_slices_window(partition_by: Sequence[str]) -> WindowSpec:
    return _across_slices_window(partition_by).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _join_slice_offsets(
    sliced_df: DataFrame, offsets: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Left-join each row to the offsets for its slice and group. The join is null-safe on group keys."""
    join_key = F.struct(SLICE_COLUMN, *partition_by)
    keyed_offsets = offsets.withColumn("_place", join_key).drop(
        SLICE_COLUMN, *partition_by
    )
    # Safe to broadcast: only groups that cross a slice boundary have offsets, at most two per shuffle partition.
    return sliced_df.withColumn("_place", join_key).join(
        F.broadcast(keyed_offsets), "_place", "left"
    )
