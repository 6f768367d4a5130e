"""Clustering of suppliers by their reconciliation failure patterns."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, lit

from tieout.scratch import materialize
from tieout.suppliers.conduct import FAILURE_RATE_CONDITIONS


def assign_segments(
    failure_rates: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` by running k-means on the suppliers' unscaled failure rates.

    Suppliers with identical rates are fitted as one weighted point. K-means can converge to a poor
    local optimum, so it is run with several seeds and the lowest-cost model is kept.
    """
    features = array_to_vector(array(*FAILURE_RATE_CONDITIONS)).alias("features")
    points = materialize(
        failure_rates.groupBy(*FAILURE_RATE_CONDITIONS)
        .count()
        .orderBy(*FAILURE_RATE_CONDITIONS)
        .select(features, "count")
    )
    if points.count() < 2:
        return failure_rates.withColumn("segment", lit(0))
    k_means = KMeans(
        k=num_segments,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-4,
    )
    models = (k_means.setSeed(seed).fit(points) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(failure_rates.select("*", features)).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's number of ``suppliers`` and its centroid (mean failure rates)."""
    centroid = [avg(rate_col).alias(rate_col) for rate_col in FAILURE_RATE_CONDITIONS]
    return segmented.groupBy("segment").agg(count("*").alias("suppliers"), *centroid)
