"""Centroid clustering of embeddings in whole numbers, so that every run gives the same clusters.

Each vector component x becomes floor(256 * x).  The centroid nearest to a vector is
found by a tournament: the best centroid so far meets the next one, and one dot
product with the normal of the plane between the two says on which side the vector
lies.  On the plane the smaller number wins.  Only the winner's distance is computed.

Vectors that are null, hold another number of components, or a null, infinite or NaN
one, belong to no cluster and are left out.  Repeated rows count each.  A vector without
an id comes last when centroids start.  With fewer vectors than centroids, each starts one.
Components beyond +-524,288 are refused, as their distances may not fit a long.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

SCALE = 256
LIMIT = 1 << 27  # 64 squares of differences up to twice this size still fit a signed 64-bit integer


def whole_vectors(batch: pa.RecordBatch, size: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer components of a batch's sound vectors."""
    vectors = batch.column("embedding")
    right_size = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    ids, vectors = batch.column("vec_id").filter(right_size), vectors.filter(right_size)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)  # nulls become NaN
    sound = np.isfinite(values).all(axis=1)
    values = np.floor(values[sound] * SCALE)
    if (np.abs(values) > LIMIT).any():
        raise ValueError(f"a vector has a component beyond {LIMIT // SCALE}")
    return ids.filter(pa.array(sound)), values.astype(np.int64)


class Tournament:
    """Planes between all pairs of centroids, ready for sign tests."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids ** 2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        best = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            beyond = np.einsum("vd,vd->v", vectors, self.normals[best, rival]) > self.thresholds[best, rival]
            best[beyond] = rival
        return best


def first_centroids(vectors: DataFrame, clusters: int, size: int, seed: int) -> np.ndarray:
    """The vectors whose seeded hash of the id is smallest, in the order of the hashes."""
    def sound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, whole = whole_vectors(batch, size)
            yield pa.RecordBatch.from_arrays([ids, pa.array(list(whole), pa.list_(pa.int64()))], ["vec_id", "whole"])

    rows = vectors.mapInArrow(sound, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whole array<bigint>")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = rows.orderBy(lot.asc_nulls_last(), "whole").limit(clusters).collect()
    return np.array([r["whole"] for r in chosen], dtype=np.int64).reshape(-1, size)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; those without vectors stay.

    A task sends one sum a centroid, so the driver gets clusters times components numbers.
    """
    size = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            _, whole = whole_vectors(batch, size)
            nearest = tournament.nearest(whole)
            np.add.at(totals, nearest, whole)
            counts += np.bincount(nearest, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts),
                                          pa.array(list(totals), pa.list_(pa.int64()))], ["cluster", "n", "totals"])

    parts = vectors.mapInArrow(sums, "cluster int, n bigint, totals array<bigint>").where("n > 0")
    moved = centroids.copy()
    means = parts.select("cluster", "n", F.posexplode("totals")).groupBy("cluster", "pos").agg(
        F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total"))
    for r in means.collect():
        moved[r["cluster"], r["pos"]] = int(r["total"]) // r["n"]
    return moved


def nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): the nearest centroid of each vector and the squared distance to it."""
    size = centroids.shape[1]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tournament = Tournament(centroids)
        for batch in batches:
            ids, whole = whole_vectors(batch, size)
            nearest = tournament.nearest(whole)
            distance = ((whole - centroids[nearest]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance bigint")


def clustered(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2) -> DataFrame:
    """Vectors (``vec_id``, ``embedding``) with their cluster, distance, inertias and a hash of the centroid."""
    vectors = vectors.select("vec_id", "embedding")
    centroids = first_centroids(vectors, clusters, size, seed)
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    found = nearest_centroids(vectors, centroids)
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(number, inertia.get(number, 0), sum(inertia.values()),
              hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest())
             for number, centroid in enumerate(centroids)]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
