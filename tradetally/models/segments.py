"""User segmentation by trading volume, frequency and number of projects."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradetally.operators.pricing import with_usd_values
from tradetally.operators.selection import all_not_null
from tradetally.sinks.scratch import ScratchSpace

_MEASURES = ["num_transactions", "active_days", "num_projects", "volume_usd"]


def compute_user_measures(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each user's event count, active days, distinct project count and positive USD volume."""
    events = events.filter(all_not_null("user_id"))
    activity = (
        with_usd_values(events, rates)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("num_transactions"),
            F.count_distinct("date").alias("active_days"),
            F.sum(F.greatest("usd_value", F.lit(0.0))).alias("volume_usd"),
        )
    )
    project_counts = events.groupBy("user_id").agg(
        F.count_distinct("project_id").alias("num_projects")
    )
    return activity.join(project_counts, "user_id").select("user_id", *_MEASURES)


def segment_users(
    events: DataFrame, rates: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `compute_user_measures` with a k-means `segment`, numbered from 0 in order of increasing activity.

    Measures are log1p-transformed and standardised so that extreme users do not form their own clusters.
    """
    # Cast to float so that order-dependent rounding errors in sums are not mistaken for real differences.
    log_features = {f"log_{name}": F.log1p(name).cast("float") for name in _MEASURES}
    users, max_range = ScratchSpace.until_exit(events.sparkSession).keep_measured(
        compute_user_measures(events, rates),
        F.greatest(*(F.max(col) - F.min(col) for col in log_features.values())),
    )
    if not max_range:
        return users.withColumn("segment", F.lit(0))

    assembled = VectorAssembler(
        inputCols=list(log_features), outputCol="logs"
    ).transform(users.withColumns(log_features))
    scaled = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=0.01).fit(scaled)

    centroid_sums = [float(centroid.sum()) for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_sums)), key=centroid_sums.__getitem__)
    segment = (
        F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int") - 1
    )
    return model.transform(scaled).select(
        "user_id", *_MEASURES, segment.alias("segment")
    )
