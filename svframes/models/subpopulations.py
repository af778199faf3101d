"""Cluster samples by their rows of the kinship matrix."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svframes.functions.text import array_literal
from svframes.operators.relationship import build_kinship_rows
from svframes.workspace import run_concurrently, materialize

KMEANS_STARTS = 24
_CONVERGENCE_PARAMS = {"maxIter": 2**31 - 1, "tol": 1e-12}


def cluster_subpopulations(
    kinship: DataFrame, n_clusters: int = 4, n_starts: int = KMEANS_STARTS
) -> DataFrame:
    """Return each sample's k-means cluster and its distance to the centroid.

    Clusters are numbered in order of their first sample name. There are fewer than ``n_clusters`` only if there are
    fewer distinct samples.
    """
    # Round so that identical samples map to identical points regardless of floating-point summation order.
    kinship_rows = build_kinship_rows(
        kinship.withColumn("kinship", F.round("kinship", 10))
    )
    points = materialize(kinship_rows.sortWithinPartitions("sample_name")).withColumn(
        "features", array_to_vector("cells")
    )
    k = points.select("cells").distinct().limit(n_clusters).count()
    if k > 1:
        model = _fit_best_kmeans(points, k, n_starts)
        assignments = model.transform(points)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    else:
        feature_means = (
            points.select(F.posexplode("cells")).groupBy("pos").avg("col").collect()
        )
        assignments = points.withColumn("prediction", F.lit(0))
        centroids = [[mean for _, mean in sorted(feature_means)]]

    first_samples = (
        assignments.groupBy("prediction")
        .agg(F.min("sample_name").alias("first"))
        .collect()
    )
    cluster_order = array_literal(
        [row.prediction for row in sorted(first_samples, key=lambda row: row["first"])],
        "int",
    )
    assigned_centroid = F.get(array_literal(centroids, "array<double>"), "prediction")
    squared_diffs = F.zip_with("cells", assigned_centroid, lambda x, y: (x - y) ** 2)
    return assignments.select(
        "sample_name",
        F.array_position(cluster_order, F.col("prediction"))
        .cast("int")
        .alias("cluster_no"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _fit_best_kmeans(points: DataFrame, k: int, n_starts: int) -> KMeansModel:
    """Return the lowest-cost model with no empty cluster from ``n_starts`` runs, retrying with new seeds if needed."""
    for first_seed in count(step=n_starts):
        estimators = (
            KMeans(k=k, seed=seed, **_CONVERGENCE_PARAMS)
            for seed in range(first_seed, first_seed + n_starts)
        )
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, points) for estimator in estimators),
        )
        if valid_models := [
            model for model in models if sum(map(bool, model.summary.clusterSizes)) == k
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
