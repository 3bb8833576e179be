"""Tests that range-partitioned operators match standard window functions regardless of partition boundaries."""

import itertools

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import to_multiset, create_df, settings
from tillstone.operators.ordered import (
    collapse_consecutive_values,
    with_rank,
    with_row_number,
    with_running_total,
)

# Keep cardinality low so that groups, ties and runs of equal values all span partition boundaries.
pairs = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "b", None]), st.sampled_from([None, -1, 1, 1, 2])
    ),
    min_size=30,
)

TIED_ROWS = [("a", 2)] + [("a", 1)] * 40 + [("a", None)] * 20


@pytest.fixture(scope="module", autouse=True)
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def create_df_with_ids(spark, group_value_pairs):
    return create_df(
        spark,
        "id long, group string, value long",
        [(row_id, *pair) for row_id, pair in enumerate(group_value_pairs)],
    )


@pytest.mark.parametrize("partition_by", [[], ["group"]], ids=["whole", "grouped"])
@given(pairs)
@example([])
@example(TIED_ROWS)
def test_rank_matches_window_function(spark, partition_by, group_value_pairs):
    df = create_df_with_ids(spark, group_value_pairs)
    expected_rank = F.rank().over(
        Window.partitionBy(*partition_by).orderBy(F.desc_nulls_last("value"))
    )
    ranked_df = with_rank(
        df, "rank", "value", spread_by=["id"], partition_by=partition_by
    )
    assert to_multiset(ranked_df) == to_multiset(df.withColumn("rank", expected_rank))


@given(pairs)
def test_running_total_matches_window_function(spark, group_value_pairs):
    df = create_df_with_ids(spark, group_value_pairs)
    expected_total = F.sum(F.coalesce("value", F.lit(0))).over(
        Window.partitionBy("group").orderBy(F.desc("id"))
    )
    totals_df = with_running_total(
        df, "total", F.col("value"), [F.desc("id")], ["group"]
    )
    assert to_multiset(totals_df) == to_multiset(df.withColumn("total", expected_total))


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5000).repartition(13)
    assert dict(with_row_number(df, "place", ["id"]).collect()) == {
        row_id: row_id + 1 for row_id in range(5000)
    }


@given(pairs)
@example([])
@example(TIED_ROWS)
def test_collapse_consecutive_values_matches_sequential_reference(
    spark, group_value_pairs
):
    expected = []
    for key in {group for group, _ in group_value_pairs}:
        group_rows = [
            (time, value)
            for time, (group, value) in enumerate(group_value_pairs)
            if group == key
        ]
        run_starts = [
            next(run)
            for _, run in itertools.groupby(group_rows, key=lambda row: row[1])
        ]
        run_ends = [time for time, _ in run_starts[1:]] + [None]
        expected += [
            (key, value, n + 1, start, run_ends[n])
            for n, (start, value) in enumerate(run_starts)
        ]
    df = create_df_with_ids(spark, group_value_pairs).withColumn("tie", F.lit(0))
    assert to_multiset(
        collapse_consecutive_values(df, "group", "value", time="id", tie_break="tie")
    ) == to_multiset(expected)
