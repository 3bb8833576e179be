"""Exact co-occurrence counts over baskets of any size.

Pair generation is quadratic in basket size, so all pairs are enumerated only for baskets within
``SMALL_BASKET_THRESHOLD``. Among the larger baskets, each item's largest are excluded from pair generation, and
its co-occurrences there are recovered by lookup joins. A basket far larger than the rest is therefore never
expanded into pairs. The remaining large-basket rows are paired in bounded-size tiles distributed over the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstone.operators.checks import value_counts
from tillstone.operators.frames import allow_skew_join_split, union_all
from tillstone.operators.tasks import limit_task_size
from tillstone.sources.scratch import materialize

SMALL_BASKET_THRESHOLD = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets of distinct items, split by size into two representations.

    ``small`` has one row for each ``basket``, with its sorted ``items``. ``large`` has one row for each ``item`` of
    a ``basket``, with the basket's ``size``, and is None if no basket is large. ``small_pairs`` counts the pairs
    in all small baskets.
    """

    small: DataFrame
    large: DataFrame | None
    count: int
    small_size: int
    small_pairs: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket: str,
        item: str,
        small_size: int = SMALL_BASKET_THRESHOLD,
    ) -> "Baskets":
        """Build baskets from ``df``, dropping duplicates and rows with a null basket or item id.

        Rows are counted first, so that only baskets known to be small are collected into an array.
        """
        lines = df.select(basket, item).toDF("basket", "item").dropna()
        large_basket_ids = materialize(
            value_counts(lines, ["basket"]).filter(F.col("row_count") > small_size)
        )
        large_baskets = None
        large_count = large_basket_ids.count()
        if large_count:
            basket_items = allow_skew_join_split(
                lines.join(large_basket_ids, "basket", "left_semi")
            ).distinct()
            sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
            large_baskets = materialize(
                basket_items.join(allow_skew_join_split(sizes), "basket")
            )
            lines = allow_skew_join_split(
                lines.join(large_basket_ids, "basket", "left_anti")
            )
        # Keep the files small, since a single task generates the pairs for all baskets in a file.
        with limit_task_size(df.sparkSession):
            small_baskets = materialize(
                lines.groupBy("basket").agg(
                    F.sort_array(F.collect_set("item")).alias("items")
                )
            )
        size = F.size("items").cast("bigint")
        small_count, ordered_pair_count = small_baskets.agg(
            F.count("*"), F.sum(size * (size - 1))
        ).first()
        return cls(
            small_baskets,
            large_baskets,
            small_count + large_count,
            small_size,
            (ordered_pair_count or 0) // 2,
        )

    @property
    def members(self) -> DataFrame:
        """All ``(basket, item)`` rows across small and large baskets."""
        basket_items = self.small.select("basket", F.explode("items").alias("item"))
        return (
            basket_items
            if self.large is None
            else basket_items.unionByName(self.large.drop("size"))
        )

    def item_counts(self, min_baskets: int) -> DataFrame:
        """Count ``baskets`` per ``item``, keeping items that appear in at least ``min_baskets``."""
        counts = self.members.groupBy("item").agg(F.count("*").alias("baskets"))
        return materialize(counts.filter(F.col("baskets") >= min_baskets))


def find_frequent_pairs(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the pairs ``item < other`` that co-occur in at least ``min_baskets`` baskets.

    ``baskets`` is the co-occurrence count; ``item_baskets`` and ``other_baskets`` are each item's basket count.
    """
    with limit_task_size(baskets.small.sparkSession, baskets.small_pairs):
        item_counts = baskets.item_counts(min_baskets)
        pair_counts = count_small_basket_pairs(baskets)
        if baskets.large is not None:
            large_baskets = baskets.large.join(item_counts, "item", "left_semi")
            pair_counts = _add_large_basket_counts(
                pair_counts, large_baskets, min(min_baskets - 1, 2), baskets.small_size
            )
        return materialize(
            pair_counts.filter(F.col("baskets") >= min_baskets)
            .join(item_counts.toDF("item", "item_baskets"), "item")
            .join(item_counts.toDF("other", "other_baskets"), "other")
        )


def count_small_basket_pairs(baskets: Baskets) -> DataFrame:
    """Count the small ``baskets`` that contain each pair ``item < other``."""
    return (
        baskets.small.select("items", F.posexplode("items").alias("place", "item"))
        .select(
            "item",
            F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias(
                "other"
            ),
        )
        .groupBy("item", "other")
        .agg(F.count("*").alias("baskets"))
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair as both ``(item, other)`` and ``(other, item)``."""
    swapped = F.struct(F.col("other").alias("item"), F.col("item").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("item", "other"), swapped)), "baskets"
    )


def count_neighbours(
    baskets: Baskets, small_pairs: DataFrame, small_neighbour_counts: DataFrame
) -> DataFrame:
    """Count ``neighbours`` per ``item``: the distinct items it co-occurs with in any basket.

    An item's ``neighbours`` in ``small_neighbour_counts`` must sum to the number of ``small_pairs`` containing it.
    """
    partial_counts = [small_neighbour_counts.select("item", "neighbours")]
    if baskets.large is not None:
        # Only pairs with both items in large baskets can be double-counted, so subtract and recount those.
        largest_baskets = _get_largest_baskets_per_item(baskets.large, 1)
        recount_pairs = small_pairs.join(largest_baskets, "item", "left_semi").join(
            _rename_item_to_other(largest_baskets), "other", "left_semi"
        )
        recount_edges = symmetrise_pairs(materialize(recount_pairs)).select(
            "item", "other"
        )
        # All other items in an item's largest basket are neighbours, so only enumerate those outside it.
        remaining_items = baskets.large.join(
            largest_baskets, ["basket", "item"], "left_anti"
        )
        candidate_edges = recount_edges.unionByName(
            _generate_tiled_pairs(remaining_items, baskets.large, baskets.small_size)
        ).distinct()
        outside_edges = candidate_edges.join(largest_baskets, "item", "left").join(
            _rename_item_to_other(baskets.large), ["basket", "other"], "left_anti"
        )
        partial_counts += [
            recount_edges.select("item", F.lit(-1).alias("neighbours")),
            outside_edges.select("item", F.lit(1).alias("neighbours")),
            largest_baskets.select("item", (F.col("size") - 1).alias("neighbours")),
        ]
    return (
        union_all(partial_counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _add_large_basket_counts(
    pair_counts: DataFrame, large_baskets: DataFrame, num_excluded: int, tile_size: int
) -> DataFrame:
    """Add large baskets to the pair counts. Counts are exact for pairs in more than ``num_excluded`` baskets.

    This uses prefix filtering from set similarity joins. The smallest basket containing such a pair is not among
    either item's ``num_excluded`` largest, so it yields the pair as a candidate. Only candidates need to be
    looked up in the excluded baskets.
    """
    excluded_items = _get_largest_baskets_per_item(large_baskets, num_excluded)
    prefix_items = materialize(
        large_baskets.join(excluded_items, ["basket", "item"], "left_anti")
    )
    prefix_pairs = _generate_tiled_pairs(prefix_items, prefix_items, tile_size).filter(
        F.col("item") < F.col("other")
    )
    candidates = materialize(_sum_pair_counts(pair_counts, prefix_pairs))
    item_excluded_pairs = candidates.join(excluded_items, "item").join(
        _rename_item_to_other(large_baskets), ["basket", "other"], "left_semi"
    )
    only_other_excluded_pairs = candidates.join(
        _rename_item_to_other(excluded_items), "other"
    ).join(prefix_items, ["basket", "item"], "left_semi")
    return _sum_pair_counts(candidates, item_excluded_pairs, only_other_excluded_pairs)


def _get_largest_baskets_per_item(large_baskets: DataFrame, top_n: int) -> DataFrame:
    """Return each item's rows for its ``top_n`` largest baskets. Spark applies the limit before the shuffle."""
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    return materialize(
        large_baskets.withColumn("place", size_rank)
        .filter(F.col("place") <= top_n)
        .drop("place")
    )


def _generate_tiled_pairs(
    left_items: DataFrame, right_items: DataFrame, tile_size: int
) -> DataFrame:
    """Generate one ``(item, other)`` row per shared basket, with about ``tile_size`` rows per side per join key.

    A basket's tile grid is sized by its row count on each side, so a basket on only one side produces no tiles.
    """
    # Each step outputs far more rows than it reads, so fix the partition count instead of sizing it by input bytes.
    num_partitions = int(
        left_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def count_tiles(basket_items: DataFrame, axis: str) -> DataFrame:
        return basket_items.groupBy("basket").agg(
            F.ceil(F.count("*") / tile_size).alias(axis)
        )

    def assign_tiles(
        basket_items: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        hashed_index = F.pmod(F.xxhash64("item"), F.col(hashed_axis)).alias(hashed_axis)
        replicated_indices = F.explode(
            F.sequence(F.lit(0), F.col(replicated_axis) - 1)
        ).alias(replicated_axis)
        return (
            basket_items.join(grid_sizes, "basket")
            .repartition(num_partitions)
            .select("basket", "item", hashed_index, replicated_indices)
        )

    grid_sizes = materialize(
        count_tiles(left_items, "row").join(
            count_tiles(right_items, "column"), "basket"
        )
    )
    left_df = assign_tiles(left_items, "row", "column")
    right_df = assign_tiles(right_items, "column", "row").withColumnRenamed(
        "item", "other"
    )
    join_keys = ["basket", "row", "column"]
    joined_df = left_df.repartition(num_partitions, *join_keys).join(
        right_df.hint("shuffle_hash"), join_keys
    )
    return joined_df.filter(F.col("item") != F.col("other")).select("item", "other")


def _rename_item_to_other(basket_items: DataFrame) -> DataFrame:
    return basket_items.select("basket", F.col("item").alias("other"))


def _sum_pair_counts(pair_counts: DataFrame, *occurrence_dfs: DataFrame) -> DataFrame:
    increments = [
        df.select("item", "other", F.lit(1).alias("baskets")) for df in occurrence_dfs
    ]
    return (
        union_all([pair_counts, *increments])
        .groupBy("item", "other")
        .agg(F.sum("baskets").alias("baskets"))
    )
