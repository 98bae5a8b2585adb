"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, when

from tallyhouse.analytics.customers import compute_rfm_metrics

_RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    facts: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each customer's RFM metrics with a zero-based segment assigned by k-means.

    The three features are log-transformed and standardized so that neither their scales nor a
    single outlier dominates the clustering.
    """
    rfm_df = compute_rfm_metrics(facts)
    features = [
        log1p(greatest(F.col(c).cast("double"), lit(0.0))) for c in _RFM_FEATURES
    ]
    has_variance = [F.min(feature) < F.max(feature) for feature in features]
    stddevs = [
        when(v, stddev_pop(col)) for v, col in zip(has_variance, features, strict=True)
    ]
    means, stddevs = rfm_df.agg(array(*map(avg, features)), array(*stddevs)).first()

    scaled = [
        (feature - mean) / stddev
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
        if stddev
    ]
    if not scaled:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
