"""Centroid clustering of embeddings in whole numbers, so that every run gives the same clusters.

The nearest centroid is found by a tournament. For each pair of centroids the plane halfway between them is
computed once as a whole normal and threshold. A vector starts with the first centroid and meets the others in turn:
the side of the plane on which it lies tells which of the two is nearer, and the loser is out. On the plane both
are equally near and the smaller number stays. With k centroids that is k - 1 products per vector and no distance; only
the winner's distance is computed.

The vectors stay where Spark has stored them. A round sends the centroids to the tasks, and each task returns one sum per
centroid and component.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

# Larger whole components are taken as this one, so that all products stay exact in 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, whole`` of the vectors that have ``width`` finite components, each turned into floor(scale * x)."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    held = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return vectors.where((F.size("embedding") == width) & finite).select(F.col("vec_id").cast("long"), held.alias("whole"))


def bisectors(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normals and thresholds of all pairs: x is nearer to j than to i if x @ normals[i, j] > thresholds[i, j]."""
    squares = (centroids**2).sum(axis=1)
    return 2 * (centroids[None, :] - centroids[:, None]), squares[None, :] - squares[:, None]


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each row of ``x`` and the squared distance to it."""
    normals, thresholds = bisectors(centroids)
    winner = np.zeros(len(x), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("nd,nd->n", x, normals[winner, rival])
        winner[side > thresholds[winner, rival]] = rival
    return winner, ((x - centroids[winner]) ** 2).sum(axis=1)


def _rows(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("whole").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    k, width = centroids.shape

    def sums(batches):
        total, n = np.zeros((k, width), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            x = _rows(batch, width)
            cluster, _ = nearest(x, centroids)
            n += np.bincount(cluster, minlength=k)
            for c in range(k):
                total[c] += x[cluster == c].sum(axis=0)
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({"cluster": some, "n": n[some], "total": total[some].tolist()})

    parts = whole.select("whole").mapInArrow(sums, "cluster long, n long, total array<long>")
    summed = (
        parts.select("cluster", "n", F.posexplode("total").alias("place", "part"))
        .groupBy("cluster", "place")
        .agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))  # may not fit a long
    )
    moved = centroids.copy()
    for row in summed.collect():  # one row per centroid and component
        moved[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, width: int = 64, scale: int = 1024) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of the rows of ``vectors``.

    ``vectors`` has ``vec_id, embedding``; other columns are not read. Rows whose vector is null, has not exactly
    ``width`` components or holds a null or non-finite one are left out. Components count as floor(``scale`` * x), those
    beyond ``LARGEST`` as ``LARGEST``. The first centroids are the ``k`` vectors whose id has the smallest hash with
    ``seed``; fewer vectors give fewer centroids, and none an empty result. Equal rows are rows of their own, and rows
    without an id take part, but begin no cluster while there are others.
    """
    spark = vectors.sparkSession
    whole = checkpointed(whole_vectors(vectors, width, scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "whole").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        texts = ", cluster_inertia long, inertia long, centroid_sha256 string"
        return spark.createDataFrame([], schema + texts)
    centroids = np.array([row["whole"] for row in first], np.int64)
    for _ in range(rounds):
        before, centroids = centroids, _moved(whole, centroids)
        if np.array_equal(before, centroids):  # nothing would move any more
            break

    def assign(batches):
        for batch in batches:
            cluster, distance = nearest(_rows(batch, width), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = checkpointed(whole.mapInArrow(assign, schema))
    inertia = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, own, sum(inertia.values()), names[c]) for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(clusters), "cluster").select(  # one row per centroid
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of 64 components in eight clusters."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))
