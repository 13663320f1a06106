"""Clusters of vectors by exact integer arithmetic and a tournament of centroids.

Vectors lie on an integer grid. For each pair of centroids, the plane half-way
between them is a normal and a threshold, worked out beforehand. A vector meets
one plane after another: the centroid on the far side is out, so k - 1 sign tests
leave the nearest. On the plane itself, the smaller number wins. Integers make
every run give the same clusters, whatever the partitions and their order.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadrisk.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class ClusterConfig:
    """Components are multiplied by ``scale`` and rounded down. ``seed`` chooses the first centroids."""

    clusters: int = 16
    rounds: int = 3
    components: int = 64
    scale: int = 64
    seed: int = 1


#: Grid components stay below this, so that the distances of all but the most remote vectors fit into 64 bits.
LARGEST = 1 << 31
CHUNK_ROWS = 4096


def grid_vectors(batches: Iterator[pa.RecordBatch], config: ClusterConfig) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and integer components of the usable vectors of (id, vector) batches."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(at, CHUNK_ROWS)
            part = part.filter(pc.fill_null(pc.equal(pc.list_value_length(part.column(1)), config.components), False))
            values = pc.list_flatten(part.column(1)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, config.components)
            with np.errstate(over="ignore"):
                scaled = np.floor(values * config.scale)
            usable = (np.abs(scaled) < LARGEST).all(axis=1)
            yield part.column(0).filter(pa.array(usable)), scaled[usable].astype(np.int64)


class Tournament:
    """Finds the nearest of some centroids, given as rows of integers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        self._normals = 2 * (centroids[None] - centroids[:, None])
        self._thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The winner's number for each vector."""
        winner = np.zeros(len(vectors), np.int64)
        for other in range(1, len(self.centroids)):
            beyond = np.einsum("nd,nd->n", vectors, self._normals[winner, other]) > self._thresholds[winner, other]
            winner[beyond] = other
        return winner

    def distance(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        """Squared distance of each vector from its winner."""
        apart = vectors - self.centroids[winner]
        return np.einsum("nd,nd->n", apart, apart)


def _first_centroids(rows: DataFrame, config: ClusterConfig) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: list[tuple[str, list[int]]] = []
        for ids, vectors in grid_vectors(batches, config):
            hashes = [hashlib.sha256(f"{config.seed}:{'' if x is None else x}".encode()).hexdigest() for x in ids.to_pylist()]
            order = heapq.nsmallest(config.clusters, range(len(hashes)), key=hashes.__getitem__)
            least = heapq.nsmallest(config.clusters, least + [(hashes[i], vectors[i].tolist()) for i in order])
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in least], pa.string()), pa.array([x[1] for x in least], pa.list_(pa.int64()))],
                                         ["hash", "vector"])

    found = rows.mapInArrow(run, "hash string, vector array<long>").orderBy("hash", "vector").limit(config.clusters).collect()
    return np.array([x.vector for x in found], np.int64).reshape(-1, config.components)


def _moved(rows: DataFrame, centroids: np.ndarray, config: ClusterConfig) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match, totals, sizes = Tournament(centroids), np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, vectors in grid_vectors(batches, config):
            winner = match.nearest(vectors)
            for k in np.unique(winner):
                own = winner == k
                totals[k] += vectors[own].sum(axis=0)
                sizes[k] += own.sum()
        k, place = (x.ravel() for x in np.indices(centroids.shape)[:, sizes > 0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (k, place, totals[k, place], sizes[k])], ["cluster", "place", "total", "size"])

    # A task sends at most one row for each component of each centroid.
    sums = (rows.mapInArrow(run, "cluster long, place long, total long, size long").groupBy("cluster", "place")
            .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("size").alias("size")).collect())
    moved = centroids.copy()
    for x in sums:
        moved[x.cluster, x.place] = int(x.total) // x.size
    return moved


def cluster_vectors(vectors: DataFrame, config: ClusterConfig = ClusterConfig()) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to the nearest of ``clusters`` centroids after some rounds of moving them.

    vectors: vec_id (integer) and embedding (array of numbers); other columns are
    ignored. The first centroids are the vectors whose ids have the smallest hashes.
    Vectors are left out if they are null, have another number of components than
    ``components``, or a component that is null, not finite or 2**31 or more on the
    grid. Repeated rows count each. With fewer vectors than clusters, each starts one.

    Returns two tables. The first has a row for each vector: vec_id, cluster and
    distance (squared). The second has a row for each cluster that holds a vector:
    cluster, centroid, cluster_inertia (its distances added up) and inertia (those of
    all clusters; both null beyond 64 bits). No vectors give no rows.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.select("vec_id", "embedding")
    centroids = _first_centroids(rows, config)
    for _ in range(config.rounds if len(centroids) else 0):
        centroids = _moved(rows, centroids, config)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = Tournament(centroids)
        for ids, found in grid_vectors(batches, config):
            if len(ids):
                winner = match.nearest(found)
                yield pa.RecordBatch.from_arrays([ids.cast(pa.int64()), pa.array(winner.astype(np.int32)), pa.array(match.distance(found, winner))],
                                                 ["vec_id", "cluster", "distance"])

    placed = rows.mapInArrow(run, "vec_id long, cluster int, distance long").checkpoint()
    totals = {x.cluster: int(x.total) for x in placed.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertia = sum(totals.values())
    clusters = [(k, centroids[k].tolist(), *(x if x < 1 << 63 else None for x in (own, inertia))) for k, own in sorted(totals.items())]
    return placed, spark.createDataFrame(clusters, "cluster int, centroid array<long>, cluster_inertia long, inertia long")
