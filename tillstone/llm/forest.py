"""A random forest trained with MLlib and scored with built-in Spark SQL functions."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstone.sources.scratch import new_scratch_location


def fit_forest_scorer(
    training_df: DataFrame, trees: int, depth: int, seed: int
) -> Column:
    """Fit a random forest on ``features`` (array of doubles) and a boolean ``label``.

    Returns an expression over a ``features`` column that gives the positive-class probability, averaged over trees.
    """
    spark = training_df.sparkSession
    vectors = training_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    model_path = new_scratch_location(spark, "forest")
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors).save(
        model_path
    )
    # Collects at most trees * 2 ** (depth + 1) nodes to the driver.
    nodes = sorted(
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    node_index = {(node.treeID, node.id): i for i, node in enumerate(nodes)}

    def array_literal(values, suffix: str = "") -> Column:
        return F.expr(
            "array({})".format(", ".join(f"{value!r}{suffix}" for value in values))
        )

    # Leaves point to themselves, so every traversal can run for the same number of steps.
    feature = array_literal(max(node.split.featureIndex, 0) for node in nodes)
    threshold = array_literal(
        (sum(node.split.leftCategoriesOrThreshold) for node in nodes), "D"
    )
    left = array_literal(
        node_index.get((node.treeID, node.leftChild), i) for i, node in enumerate(nodes)
    )
    right = array_literal(
        node_index.get((node.treeID, node.rightChild), i)
        for i, node in enumerate(nodes)
    )
    probability = array_literal(
        (
            sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)
            for node in nodes
        ),
        "D",
    )

    def descend(node: Column, _: Column) -> Column:
        return F.when(
            F.col("features")[feature[node]] <= threshold[node], left[node]
        ).otherwise(right[node])

    def add_tree_score(acc: Column, root: Column) -> Column:
        return (
            acc
            + probability[F.aggregate(F.array_repeat(F.lit(0), depth), root, descend)]
        )

    roots = [
        i for i, node in enumerate(nodes) if node.id == 0 and sum(node.impurityStats)
    ]
    return F.aggregate(array_literal(roots), F.lit(0.0), add_tree_score) / len(roots)
