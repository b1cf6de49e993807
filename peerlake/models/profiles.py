"""Cluster reviewers into writing profiles by comment count, length and variety."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    log1p,
    stddev_pop,
)

from peerlake.functions.text import digest
from peerlake.sources.review_data import Sources
from peerlake.workspace import Workspace

WRITING_FEATURES = ("log_comments", "log_length", "variety")
# A standard deviation below this is floating-point noise in a constant column.
_ZERO_SPREAD_TOLERANCE = 1e-12
# Acceptable ratio of within-cluster to total variation, and the maximum number of k-means runs.
GOOD_FIT, MAX_STARTS = 0.5, 5


def compute_writing_features(sources: Sources) -> DataFrame:
    """Compute ``WRITING_FEATURES`` for each student with comments. Null text counts as empty."""
    text = coalesce("comment", lit(""))
    comments = sources.comments.select(
        "review_id", digest(text).alias("text"), log1p(length(text)).alias("log_length")
    )
    return (
        comments.join(sources.reviews.filter("reviewer_id IS NOT NULL"), "review_id")
        .groupBy("reviewer_id")
        .agg(
            expr("ln(count(*)) AS log_comments"),
            expr("avg(log_length) AS log_length"),
            expr("count(DISTINCT text) / count(*) AS variety"),
        )
    )


def cluster_writing_profiles(sources: Sources, num_clusters: int = 4) -> DataFrame:
    """Return the writing features with a ``profile`` from k-means on their standardised values."""
    features, stats = Workspace(sources.comments.sparkSession).stage_and_measure(
        compute_writing_features(sources),
        students=count("*"),
        **{f"{name}_mean": avg(name) for name in WRITING_FEATURES},
        **{f"{name}_spread": stddev_pop(name) for name in WRITING_FEATURES},
    )
    standardised = [
        (col(name) - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name in WRITING_FEATURES
        if (stats[f"{name}_spread"] or 0) > _ZERO_SPREAD_TOLERANCE
    ]
    if not standardised:
        return features.withColumn("profile", lit(0))
    points = features.withColumn("features", array_to_vector(array(*standardised)))
    # Each standardised feature has unit variance.
    model = _fit_kmeans(
        points, num_clusters, total_variation=stats["students"] * len(standardised)
    )
    return model.transform(points).drop("features")


def _fit_kmeans(
    points: DataFrame, num_clusters: int, total_variation: float
) -> KMeansModel:
    """Fit k-means, restarting with a new seed after a poor fit, and return the lowest-cost model.

    Restarts are needed because k-means can converge to clusters of just a few outliers.
    """
    models = []
    for seed in range(1, MAX_STARTS + 1):
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.005, predictionCol="profile"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= GOOD_FIT * total_variation:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
