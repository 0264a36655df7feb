"""Cluster providers into peer groups by the prevalence of chronic conditions among their patients."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewalk.operators.joins import drop_nulls
from carewalk.sources.inputs import require_columns
from carewalk.sources.scratch import materialize
from carewalk.sources.table import publish

CONDITIONS = [
    "bene_cc_bh_anxiety_v1_pct",
    "bene_cc_bh_depress_v1_pct",
    "bene_cc_ph_ckd_v2_pct",
    "bene_cc_ph_copd_v2_pct",
    "bene_cc_ph_diabetes_v2_pct",
    "bene_cc_ph_hypertension_v2_pct",
]

Point = list[float]


def cluster_providers(
    providers: DataFrame, means_path: str, n_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each provider a k-means `peer_group` and compute their `distance` from the cluster mean.

    Both are null if any feature is missing. Clusters are never empty, and there are fewer than `n_clusters`
    only if there are too few distinct points. Cluster sizes and means are written to `means_path`.
    """
    features = require_columns(providers, ["npi", *CONDITIONS], "providers").withColumn(
        "point", F.array(*CONDITIONS)
    )
    points = materialize(drop_nulls(features, CONDITIONS).select("point"))
    centroids = _fit_centroids(points, n_clusters, seed)

    averages = [
        F.avg(F.col("point")[index]).alias(name)
        for index, name in enumerate(CONDITIONS)
    ]
    clusters = points.groupBy(_nearest_centroid(centroids).alias("peer_group")).agg(
        F.count("*").alias("n_providers"), *averages
    )
    means = [
        [cluster[name] for name in CONDITIONS]
        for cluster in sorted(publish(clusters, means_path).collect())
    ]

    is_complete = F.forall("point", lambda value: value.isNotNull())
    return features.withColumns(
        {
            "complete": is_complete,
            "peer_group": F.when(is_complete, _nearest_centroid(centroids)),
        }
    ).select(
        "npi",
        "complete",
        "peer_group",
        F.sqrt(F.get(_squared_distances(means), "peer_group")).alias("distance"),
    )


def _fit_centroids(points: DataFrame, n_clusters: int, seed: int) -> list[Point]:
    """Fit k-means centroids. K-means can leave clusters empty, so reseed those at the farthest point or drop them."""
    if points.isEmpty():
        return []
    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, tol=0.01).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        non_empty_clusters = sorted(
            index
            for (index,) in points.select(_nearest_centroid(centroids))
            .distinct()
            .collect()
        )
        centroids = [centroids[index] for index in non_empty_clusters]
        if len(centroids) == n_clusters:
            return centroids
        max_sq_dist, farthest = points.agg(
            F.max(F.struct(F.array_min(_squared_distances(centroids)), "point"))
        ).first()[0]
        if max_sq_dist == 0:
            return centroids
        centroids.append(farthest)


def _squared_distances(centroids: list[Point]) -> Column:
    exprs = [
        " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return F.array(*map(F.expr, exprs)).cast("array<double>")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1
