"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstone.analytics.loyalty import compute_rfm_metrics
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import ShopSource, open_shop


def customer_segments(
    spark: SparkSession, source: ShopSource, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with positive spend. Segments are numbered in ascending order of centroid spend.

    Frequency and spend are log-transformed so that a few very large accounts do not dominate the clustering.
    """
    rfm_df = materialize(
        compute_rfm_metrics(open_shop(spark, source)).filter(F.col("monetary") > 0)
    )
    if rfm_df.isEmpty():
        return rfm_df.withColumn("segment", F.lit(0))

    feature_array = F.array(
        F.col("recency_days"), F.log("frequency"), F.log("monetary")
    )
    features_df = rfm_df.withColumn("measures", array_to_vector(feature_array))
    scaled_df = (
        StandardScaler(inputCol="measures", outputCol="features", withMean=True)
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(scaled_df)

    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(scaled_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )
