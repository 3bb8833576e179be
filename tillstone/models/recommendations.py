"""Cluster-based product recommendations.

Customers are clustered by their purchases, products are ranked within each cluster by buyer count, and each
customer is recommended the top-ranked products they have not bought. Every step is linear in the number of
purchases: there are no pairwise product or customer comparisons, and no full purchase history is collected.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstone.models.holdout import get_training_cutoff, store_holdout_metrics
from tillstone.operators.checks import get_distinct_keys
from tillstone.operators.frames import union_all
from tillstone.operators.ordered import with_row_number
from tillstone.operators.tasks import limit_task_size
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop, ShopSource, open_shop
from tillstone.sources.warehouse import WarehouseTarget

NUM_CLUSTERS = 64
CLUSTERING_ITERATIONS = 3

# Pseudo-purchases added to each cluster in proportion to global popularity, to smooth small clusters' rankings.
PRIOR_PURCHASES = 200

PLACES_PER_STRETCH = 1024


def product_recommendations(
    spark: SparkSession,
    source: ShopSource,
    warehouse: WarehouseTarget = None,
    offers: int = 10,
    held_out_days: int = 90,
) -> DataFrame:
    """Recommend ranked, unpurchased products to each customer, training on orders before the holdout period.

    The stored metrics count the recommendations bought in that period, for the model and a best-seller baseline.
    """
    shop = open_shop(spark, source)
    with limit_task_size(spark, shop["order_items"].count()):
        return _recommend(
            materialize(_get_distinct_purchases(shop, held_out_days)), warehouse, offers
        )


def _recommend(
    purchases: DataFrame, warehouse: WarehouseTarget, offers: int
) -> DataFrame:
    spark = purchases.sparkSession
    train_df = purchases.filter("in_training").select("customer_id", "product_id")
    holdout_df = purchases.filter("held_out")
    customers, popularity = run_concurrently(
        spark,
        [
            partial(_count_purchases_per_customer, train_df),
            partial(_rank_products_by_popularity, train_df),
        ],
    )

    def recommend_by_cluster() -> DataFrame:
        assignments = cluster_customers(train_df, customers, popularity)
        rankings = _rank_products_per_cluster(train_df, assignments, popularity, offers)
        return materialize(
            get_top_unpurchased_products(train_df, assignments, rankings, offers)
        )

    def recommend_best_sellers() -> DataFrame:
        # The baseline is only used to count hits, so skip customers with no holdout purchases.
        returning_customers = customers.join(
            get_distinct_keys(holdout_df, "customer_id"), "customer_id"
        )
        assignments, ranking = (
            df.withColumn("group", F.lit(0))
            for df in (materialize(returning_customers), popularity)
        )
        return materialize(
            get_top_unpurchased_products(train_df, assignments, ranking, offers)
        )

    recs_by_method = dict(
        zip(
            ["model", "baseline"],
            run_concurrently(spark, [recommend_by_cluster, recommend_best_sellers]),
        )
    )
    all_recs = union_all(
        df.withColumn("method", F.lit(method)) for method, df in recs_by_method.items()
    )
    hits = all_recs.join(holdout_df, ["customer_id", "product_id"], "left_semi")
    metrics = hits.agg(
        *[
            F.count_if(F.col("method") == method).alias(f"{method}_hits")
            for method in recs_by_method
        ]
    )
    store_holdout_metrics(warehouse, "product_recommendations", metrics)
    return recs_by_method["model"]


def cluster_customers(
    purchases: DataFrame, customers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Assign each customer to a cluster (``group``) by label propagation between products and customers.

    Each cluster is seeded with the buyers of one best seller. A customer who bought several starts in the cluster
    of the least popular, since it is the most informative.
    """
    seeds = popularity.filter(F.col("position") <= NUM_CLUSTERS)
    seed_buyers = purchases.join(F.broadcast(seeds), "product_id").groupBy(
        "customer_id"
    )
    assignments = materialize(
        seed_buyers.agg((F.max("position") - 1).alias("group")).join(
            customers, "customer_id"
        )
    )
    for _ in range(CLUSTERING_ITERATIONS):
        assignments = _reassign_clusters(purchases, assignments)
    return assignments


def get_top_unpurchased_products(
    purchases: DataFrame, assignments: DataFrame, rankings: DataFrame, offers: int
) -> DataFrame:
    """Return the top-ranked products in each customer's cluster that the customer has not bought.

    These lie within the first ``bought + offers`` positions. The positions are searched in fixed-size chunks to
    avoid skew, so a customer who bought half the catalogue is spread over many tasks.
    """
    rankings = rankings.select("group", "position", "product_id")
    rank_limits = assignments.select(
        "customer_id", "group", (F.col("bought") + offers).alias("reach")
    )
    purchased_positions = (
        purchases.join(rank_limits, "customer_id")
        .join(rankings, ["group", "product_id"])
        .filter(F.col("position") <= F.col("reach"))
        .select(
            *rank_limits.columns,
            F.ceil(F.col("position") / PLACES_PER_STRETCH).alias("stretch"),
            "position",
        )
    )
    chunk_ids = F.explode(
        F.sequence(F.lit(1), F.ceil(F.col("reach") / PLACES_PER_STRETCH))
    )
    chunks = (
        purchased_positions.unionByName(
            rank_limits.withColumn("stretch", chunk_ids), allowMissingColumns=True
        )
        .groupBy(*rank_limits.columns, "stretch")
        .agg(F.collect_list("position").alias("taken"))
    )
    chunk_end = F.col("stretch") * PLACES_PER_STRETCH
    unpurchased_positions = F.array_except(
        F.sequence(
            chunk_end - PLACES_PER_STRETCH + 1, F.least(chunk_end, F.col("reach"))
        ),
        "taken",
    )
    return (
        chunks.select(
            "customer_id",
            "group",
            F.explode(F.slice(unpurchased_positions, 1, offers)).alias("position"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("position")),
        )
        .filter(F.col("place") <= offers)
        .join(rankings, ["group", "position"])
        .select("customer_id", "place", "product_id")
    )


def _get_distinct_purchases(shop: Shop, held_out_days: int) -> DataFrame:
    """Return distinct customer-product pairs, with ``in_training`` and ``held_out`` purchase period flags."""
    is_holdout = F.col("order_date") > get_training_cutoff(
        shop["orders"], held_out_days
    )
    orders = (
        shop["orders"]
        .select("order_id", "customer_id", is_holdout.alias("is_late"))
        .dropna()
        .distinct()
    )
    lines = (
        shop["order_items"]
        .filter(F.col("product_id").isNotNull())
        .join(orders, "order_id")
    )
    return lines.groupBy("customer_id", "product_id").agg(
        F.bool_or(~F.col("is_late")).alias("in_training"),
        F.bool_or("is_late").alias("held_out"),
    )


def _count_purchases_per_customer(purchases: DataFrame) -> DataFrame:
    return materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("bought"))
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    return materialize(
        with_row_number(buyer_counts, "position", [F.desc("buyers"), "product_id"])
    )


def _compute_product_votes(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each product's most over-represented cluster (``group``).

    ``vote`` is the cluster's share of the product's weighted purchases minus its share across all products.
    """
    # Down-weight high-volume customers, whose purchases are a weak signal of any one preference.
    weights = materialize(
        purchases.join(assignments, "customer_id")
        .groupBy("product_id", "group")
        .agg(F.sum(1 / F.sqrt("bought")).alias("weight"))
    )
    cluster_totals = _aggregate_per_cluster(weights, F.sum("weight"))
    expected_share = F.lit(
        [total / (sum(cluster_totals) or 1) for total in cluster_totals]
    )[F.col("group")]
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("product_id"))
    affinities = weights.withColumn("vote", share - expected_share)
    return affinities.groupBy("product_id").agg(
        F.max_by("group", "vote").alias("group"), F.max("vote").alias("vote")
    )


def _reassign_clusters(purchases: DataFrame, assignments: DataFrame) -> DataFrame:
    """Reassign each customer to the cluster with the highest total vote across their purchased products."""
    return materialize(
        purchases.join(
            materialize(_compute_product_votes(purchases, assignments)),
            "product_id",
            "left",
        )
        .fillna(0, ["group", "vote"])
        .groupBy("customer_id", "group")
        .agg(F.sum("vote").alias("votes"), F.count("*").alias("bought"))
        .groupBy("customer_id")
        .agg(F.max_by("group", "votes").alias("group"), F.sum("bought").alias("bought"))
    )


def _aggregate_per_cluster(df: DataFrame, agg_expr: Column) -> list:
    """Collect an aggregate for each of the ``NUM_CLUSTERS`` clusters, using 0 for empty ones."""
    values_by_cluster = dict(df.groupBy("group").agg(agg_expr).collect())
    return [values_by_cluster.get(cluster_id, 0) for cluster_id in range(NUM_CLUSTERS)]


def _rank_products_per_cluster(
    purchases: DataFrame, assignments: DataFrame, popularity: DataFrame, offers: int
) -> DataFrame:
    """Rank products within each cluster. Ranks are exact down to the deepest position any member can need."""
    cluster_purchases = purchases.join(assignments, "customer_id").select(
        "group", "product_id", F.lit(1).alias("fans")
    )
    # Products that no member bought rank by global popularity, so only the most popular can be within the limit.
    rank_limits = F.posexplode(
        F.lit(_aggregate_per_cluster(assignments, F.max("bought") + offers))
    )
    top_products = popularity.select("*", rank_limits.alias("group", "reach")).filter(
        F.col("position") <= F.col("reach")
    )
    candidates = (
        cluster_purchases.unionByName(
            top_products.select("group", "product_id", F.lit(0).alias("fans"))
        )
        .groupBy("group", "product_id")
        .agg(F.sum("fans").alias("fans"))
        .join(popularity.drop("position"), "product_id")
    )
    score = F.col("fans") + F.col("buyers") * (
        PRIOR_PURCHASES / max(purchases.count(), 1)
    )
    scored_df = candidates.select("group", "product_id", score.alias("score"))
    return materialize(
        with_row_number(
            scored_df,
            "position",
            [F.desc("score"), "product_id"],
            partition_by=["group"],
        )
    )
