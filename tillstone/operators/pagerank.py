"""Weighted PageRank on the item co-occurrence graph, where an edge's weight is the number of shared baskets.

Small baskets are expanded into explicit edges. Large baskets stay as membership lists: each member receives the
basket's total contribution minus its own, which is equivalent to explicit edges but linear rather than quadratic.

Edges are partitioned once into a 2D grid of shards, by source item (block) and destination item (part). In each
iteration, a shard receives its block's scores as arrays and emits one partial sum per item in its part. Shuffle
volume per iteration therefore depends on the number of items, not the number of edges.
"""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.operators.baskets import (
    Baskets,
    symmetrise_pairs,
    count_neighbours,
    count_small_basket_pairs,
)
from tillstone.operators.frames import cached, hint_shuffle_hash, allow_skew_join_split
from tillstone.operators.ordered import with_row_number
from tillstone.operators.tasks import limit_task_size
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize

# Approximate maximum items per shard dimension. Bounds task memory and a shard's share of a high-degree item's edges.
LINKS_PER_SHARD = 2_000_000

# Approximate maximum length of an adjacency list of incoming edges.
LINKS_PER_LIST = 50_000

# Each block's scores are collected into this many arrays, which can be built in parallel.
ARRAYS_PER_BLOCK = 256
ITERATIONS_PER_CHECKPOINT = 4


@dataclass(frozen=True)
class _Grid:
    """2D shard layout. Items are indexed from 0 and assigned round-robin to blocks of at most ``block_size``."""

    blocks: int
    parts: int
    block_size: int

    @classmethod
    def of(cls, n_items: int, max_span: int, n_cores: int) -> "_Grid":
        """Return the coarsest near-square grid that uses all cores, with at most ``max_span`` items per shard side."""
        blocks = max(math.ceil(n_items / max_span), math.isqrt(n_cores))
        return cls(
            blocks,
            math.ceil(blocks**2 / n_cores) * n_cores // blocks,
            n_items // blocks + 1,
        )

    @property
    def place_bits(self) -> int:
        return self.block_size.bit_length()

    def locate(self, vertices: DataFrame) -> DataFrame:
        """Add each item's ``block`` and its index within that block (``place``)."""
        local_index = F.call_function("div", F.col("number"), F.lit(self.blocks)).cast(
            "int"
        )
        return vertices.withColumns(
            {"block": F.col("number") % self.blocks, "place": local_index}
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by a ``shard`` id derived from ``block`` and ``part``."""
        shard = (F.col("block") * self.parts + F.col("part")).cast("int")
        return (
            df.withColumn("shard", shard)
            .drop("block", "part")
            .repartitionById(self.blocks * self.parts, "shard")
        )


def basket_pagerank(
    baskets: Baskets,
    iterations: int,
    damping: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return ``item``, ``neighbours`` and ``score`` for every item with at least one edge. Scores sum to 1."""
    spark = baskets.small.sparkSession
    with limit_task_size(spark, baskets.small_pairs):
        setup_jobs = [
            partial(materialize, count_small_basket_pairs(baskets)),
            partial(_build_vertices, baskets),
        ]
        pairs, vertices = run_concurrently(spark, setup_jobs)
        n_items = vertices.count()
        grid = _Grid.of(n_items, links_per_shard, spark.sparkContext.defaultParallelism)
        adjacency_lists = materialize(
            _build_adjacency_lists(baskets, pairs, vertices, grid)
        )

    uniform_score = 1 / max(n_items, 1)
    scores = vertices.withColumn("score", F.lit(uniform_score))
    checkpoint = None
    with cached(grid.deal(adjacency_lists)) as sharded_edges:
        neighbours = materialize(count_neighbours(baskets, pairs, sharded_edges))
        for iteration in range(1, iterations + 1):
            source_scores = scores.withColumn(
                "per_weight", F.col("score") / F.col("strength")
            )
            contributions = _propagate_along_links(source_scores, sharded_edges, grid)
            if baskets.large is not None:
                contributions = contributions.unionByName(
                    _propagate_through_baskets(source_scores, baskets.large)
                )
            score = (1 - damping) * uniform_score + damping * F.sum("received")
            scores = (
                contributions.groupBy("item")
                .agg(score.alias("score"))
                .join(vertices, "item")
            )
            # With large baskets the scores are read twice, so the plan doubles each iteration unless lineage is truncated.
            if (
                baskets.large is not None
                or iteration % ITERATIONS_PER_CHECKPOINT == 0
                or iteration == iterations
            ):
                scores = checkpoint = materialize(scores, superseding=checkpoint)
    return scores.join(neighbours, "item").select("item", "neighbours", "score")


def _build_vertices(baskets: Baskets) -> DataFrame:
    """Return each connected item with its zero-based index (``number``) and weighted degree (``strength``)."""
    members = baskets.small.select(
        F.size("items").alias("size"), F.explode("items").alias("item")
    )
    if baskets.large is not None:
        members = members.unionByName(baskets.large.drop("basket"))
    weighted_degrees = (
        members.filter(F.col("size") > 1)
        .groupBy("item")
        .agg(F.sum(F.col("size") - 1).alias("strength"))
    )
    vertices = with_row_number(materialize(weighted_degrees), "number", ["item"])
    return materialize(vertices.withColumn("number", F.col("number") - 1))


def _build_adjacency_lists(
    baskets: Baskets, pairs: DataFrame, vertices: DataFrame, grid: _Grid
) -> DataFrame:
    """Group incoming edges by ``item`` and source ``block``. ``links`` packs weight (high bits) and source index (low bits)."""
    edges = symmetrise_pairs(pairs)
    if baskets.large is not None:
        # A large basket's total includes each member's own contribution; a negative self-loop cancels it out.
        self_loops = baskets.large.groupBy("item").agg((-F.count("*")).alias("baskets"))
        edges = edges.unionByName(self_loops.withColumn("other", F.col("item")))
    high_degree_items = vertices.select(
        "item", F.ceil(F.col("strength") / LINKS_PER_LIST).alias("lists")
    ).filter(F.col("lists") > 1)
    salt = F.pmod(F.xxhash64("number"), F.coalesce("lists", F.lit(1))).alias("list")
    packed_edge = (F.shiftleft("baskets", grid.place_bits) + F.col("place")).alias(
        "link"
    )
    return (
        edges.join(
            hint_shuffle_hash(grid.locate(vertices).withColumnRenamed("item", "other")),
            "other",
        )
        .join(materialize(high_degree_items), "item", "left")
        .select("item", "block", salt, packed_edge)
        .repartition("item", "block", "list")
        .groupBy("item", "block", "list")
        .agg(F.collect_list("link").alias("links"))
        .withColumn(
            "neighbours", F.size("links") - (F.array_min("links") < 0).cast("int")
        )
        .withColumn("part", F.pmod(F.xxhash64("item"), F.lit(grid.parts)))
        .drop("list")
    )


def _propagate_along_links(
    source_scores: DataFrame, sharded_edges: DataFrame, grid: _Grid
) -> DataFrame:
    def collect_sorted_by(column: str) -> Column:
        return F.sort_array(F.collect_list(F.struct(column, "per_weight")))[
            "per_weight"
        ]

    array_id = F.floor(F.col("place") * (ARRAYS_PER_BLOCK / grid.block_size)).alias(
        "array"
    )
    score_arrays = (
        grid.locate(source_scores)
        .groupBy("block", array_id)
        .agg(collect_sorted_by("place").alias("per_weight"))
    )
    replicated_arrays = grid.deal(
        score_arrays.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(grid.parts - 1)))
        )
    )
    shard_scores = replicated_arrays.groupBy("shard").agg(
        F.flatten(collect_sorted_by("array")).alias("per_weight")
    )
    weight = F.shiftright("link", grid.place_bits)
    local_index = F.col("link").bitwiseAND(2**grid.place_bits - 1).cast("int")
    return (
        sharded_edges.join(shard_scores.hint("shuffle_hash"), "shard")
        .select("item", "per_weight", F.explode("links").alias("link"))
        .groupBy("item")
        .agg(F.sum(F.get("per_weight", local_index) * weight).alias("received"))
    )


def _propagate_through_baskets(
    source_scores: DataFrame, large_baskets: DataFrame
) -> DataFrame:
    basket_totals = (
        large_baskets.join(source_scores, "item")
        .groupBy("basket")
        .agg(F.sum("per_weight").alias("received"))
    )
    return large_baskets.join(allow_skew_join_split(basket_totals), "basket").select(
        "item", "received"
    )
