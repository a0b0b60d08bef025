"""Clustering of vectors around centroids, in whole numbers, with distances from lookup tables.

Components are whole numbers, so few different values occur in a dimension. For each of them the squared
difference to every centroid is worked out once, and the distance of a vector is the sum of what the tables
hold for its components. All results are exact and do not depend on how the rows are spread.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.vectors import matrix, sum_over_tasks, whole_vectors
from tripflow.session import materialize, new_run_dir, ship_package
from tripflow.sources.tables import read_table

DIMENSIONS, SCALE = 64, 64
CENTROIDS, ROUNDS = 16, 3


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid."""
    out = np.zeros((len(vectors), len(centroids)), dtype=np.int64)
    for column, places in zip(vectors.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None] - places) ** 2
        out += table[at]
    return out


def first_centroids(whole: DataFrame, count: int, seed: int = 1) -> np.ndarray:
    """The ``count`` vectors whose ids hash lowest with ``seed``; fewer if there are not as many."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(place.asc_nulls_last(), "whole").limit(count).collect()
    return np.array([r.whole for r in rows], dtype=np.int64)


def move_centroids(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    count, dimensions = centroids.shape

    def sums(vectors: np.ndarray) -> np.ndarray:
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        parts = np.zeros((count, dimensions + 1), dtype=np.int64)
        parts[:, 0] = np.bincount(nearest, minlength=count)
        for k, column in enumerate(vectors.T, start=1):
            parts[:, k] = np.bincount(nearest, column, count)
        return parts.ravel()

    found = sum_over_tasks(whole, sums, count * (dimensions + 1)).reshape(count, -1)
    sizes = found[:, :1]
    return np.where(sizes > 0, found[:, 1:] // np.maximum(sizes, 1), centroids)


def fit_centroids(whole: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """Centroids of the vectors ``whole`` after some rounds of assigning all of them and moving the centroids."""
    ship_package(whole.sparkSession)
    centroids = first_centroids(whole, count)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(whole, centroids)
    return centroids


def assign_vectors(whole: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` (the nearest centroid; of equally near ones the first) and its squared ``distance``."""
    ship_package(whole.sparkSession)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = squared_distances(matrix(batch.column("whole")), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(distances.argmin(axis=1), pa.int32()), pa.array(distances.min(axis=1))],
                    names=["vec_id", "cluster", "distance"])

    return whole.select("vec_id", "whole").mapInArrow(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, scale: int = SCALE,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vectors of ``dimensions`` components; returns each vector's cluster, and the centroids.

    Reads ``vec_id`` and ``embedding`` and ignores other columns. Vectors that ``whole_vectors`` leaves out get no row;
    repeated rows are clustered as often as they occur. An empty table gives no rows and no centroids.
    """
    work = new_run_dir(vectors.sparkSession, "centroids")
    whole = materialize(whole_vectors(vectors, scale, dimensions), f"{work}/whole")
    centroids = fit_centroids(whole, count, rounds)
    return materialize(assign_vectors(whole, centroids), f"{work}/clusters"), centroids


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of the embeddings table, with their inertia and a digest of each centroid."""
    clusters, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = dict(clusters.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]

    def of_cluster(values: list) -> F.Column:
        return F.get(F.array(*map(F.lit, values)), F.col("cluster"))

    return clusters.select(
        "vec_id", "cluster", "distance",
        of_cluster([inertia.get(k, 0) for k in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests).cast("string").alias("centroid_sha256"))
