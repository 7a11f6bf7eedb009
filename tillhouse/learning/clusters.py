"""Behavioural customer clustering, as an alternative to threshold-based segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    struct,
)

from tillhouse.scratch import materialize

RFM_FEATURES = ("recency_days", "frequency", "monetary")


def rfm_clusters(rfm: DataFrame, num_clusters: int = 5, seed: int = 7) -> DataFrame:
    """Return each customer with a non-null recency, adding their k-means `cluster_id` and centroid `distance`.

    The three RFM features are long-tailed, so they are log-transformed and standardised before clustering.
    """
    rfm = materialize(rfm.where(F.col("recency_days").isNotNull()), "rfm-values")
    log_features = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    stats = rfm.agg(
        *[struct(avg(col), stddev_pop(col)) for col in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm.withColumns({"cluster_id": lit(0), "distance": lit(0.0)})

    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = rfm.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_id"
    )
    clustered = kmeans.fit(features_df).transform(features_df)

    # There is only one centroid per cluster, so the table is small enough to broadcast.
    centroids = clustered.groupBy("cluster_id").agg(
        array(*map(avg, z_scores)).alias("mean")
    )
    distance = sqrt(
        sum(
            (z_score - F.col("mean")[axis]) ** 2
            for axis, z_score in enumerate(z_scores)
        )
    )
    return clustered.join(broadcast(centroids), "cluster_id").select(
        *rfm.columns, "cluster_id", distance.alias("distance")
    )
