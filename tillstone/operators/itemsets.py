"""Level-wise frequent itemset mining with joins (Apriori).

MLlib's FP-growth cannot limit itemset size, so a few similar wholesale baskets produce exponentially many
itemsets. It also requires each basket to fit in one row. Here a basket is only checked against candidates that
survive pruning, so the work per basket is bounded by the candidate count regardless of basket size.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators.baskets import Baskets, find_frequent_pairs
from tillstone.operators.frames import allow_skew_join_split, union_all
from tillstone.sources.scratch import materialize


def find_frequent_itemsets(
    baskets: Baskets, min_baskets: int, max_size: int
) -> DataFrame:
    """Return sorted ``items`` and ``baskets`` count for itemsets of size 2 to ``max_size`` in at least ``min_baskets`` baskets."""
    levels = [
        materialize(
            _order_items_by_frequency(find_frequent_pairs(baskets, min_baskets))
        )
    ]
    supporting_baskets = None
    for size in range(3, max_size + 1):
        candidates = materialize(_generate_candidates(levels[-1], size))
        if supporting_baskets is None:
            singletons = baskets.members.withColumnRenamed("item", "item_1")
            supporting_baskets = _find_supporting_baskets(
                singletons, candidates.select(*_columns(2)).distinct(), baskets
            )
        supporting_baskets = _find_supporting_baskets(
            allow_skew_join_split(supporting_baskets), candidates, baskets
        )
        if size < max_size:
            supporting_baskets = materialize(supporting_baskets)
        support_counts = supporting_baskets.groupBy(*_columns(size)).agg(
            F.count("*").alias("baskets")
        )
        itemsets = support_counts.filter(F.col("baskets") >= min_baskets)
        levels.append(materialize(itemsets) if size < max_size else itemsets)
    return union_all(
        itemsets.select(
            F.sort_array(F.array(*_columns(size))).alias("items"), "baskets"
        )
        for size, itemsets in enumerate(levels, start=2)
    )


def _columns(size: int) -> list[str]:
    return [f"item_{position}" for position in range(1, size + 1)]


def _order_items_by_frequency(pairs: DataFrame) -> DataFrame:
    """Order each pair by ascending support. Itemsets grow by appending, so frequent items have few extensions."""
    item = F.struct(F.col("item_baskets").alias("baskets"), "item")
    other = F.struct(
        F.col("other_baskets").alias("baskets"), F.col("other").alias("item")
    )
    less_frequent = F.least(item, other)["item"]
    more_frequent = F.greatest(item, other)["item"]
    return pairs.select(
        less_frequent.alias("item_1"), more_frequent.alias("item_2"), "baskets"
    )


def _generate_candidates(previous_level: DataFrame, size: int) -> DataFrame:
    """Return the itemsets of ``size`` items whose subsets of ``size - 1`` items are all in ``previous_level``."""
    columns = _columns(size)
    itemsets = previous_level.drop("baskets")
    candidates = itemsets.join(itemsets.toDF(*columns[1:]), columns[1:-1])
    for middle_columns in itertools.combinations(columns[1:-1], size - 3):
        subset = [columns[0], *middle_columns, columns[-1]]
        candidates = candidates.join(itemsets.toDF(*subset), subset, "left_semi")
    return candidates.select(*columns)


def _find_supporting_baskets(
    prefix_baskets: DataFrame, itemsets: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return the baskets that contain each itemset, checking only those that contain all but its last item."""
    *prefix_columns, last_column = itemsets.columns
    members = baskets.members.withColumnRenamed("item", last_column)
    return prefix_baskets.join(itemsets, prefix_columns).join(
        members, ["basket", last_column], "left_semi"
    )
