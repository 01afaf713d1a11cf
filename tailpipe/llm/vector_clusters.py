"""Clusters of vectors around centroids, each vector's nearest one found by the threshold algorithm.

Every dimension keeps the centroids in the order of their values.  A vector
walks outward from its own value in all these lists at once and computes the
exact distance of each centroid that it meets.  The next values in the lists
bound the distance of all centroids not met so far; the walk ends when that
bound exceeds the best distance, so the result is that of a full comparison.

All distances and means are exact whole numbers.  Only the centroids pass
through the driver: a fixed number of vectors, however large the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.session import ship_package, write_once
from tailpipe.sources.tables import read_table, spread

DIMENSIONS, SCALE = 64, 64
CENTROIDS, ROUNDS = 16, 3
SEED = 1
#: Numbers that the walk of one chunk of vectors holds in each of its arrays.
CHUNK_NUMBERS = 1 << 21


def largest_component(dimensions: int) -> int:
    """The largest component with which every squared distance fits into 64 bits."""
    return isqrt((1 << 62) // dimensions) // 2


class SortedCentroids:
    """The centroids, and for each dimension their numbers in the order of their values."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        count, width = self.centroids.shape
        step = max(1, CHUNK_NUMBERS // (width * min(width, count)))
        found = [self._walk(vectors[low : low + step]) for low in range(0, len(vectors), step)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _walk(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, width = self.centroids.shape
        column = np.arange(width)
        beyond = 2 * largest_component(width)
        exact = np.full((len(vectors), count), np.iinfo(np.int64).max)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(width)], axis=1)
        below = above - 1
        walking = np.arange(len(vectors))
        while len(walking):
            own, up, down = vectors[walking], above[walking], below[walking]
            gap_up = np.where(up < count, self.values[np.minimum(up, count - 1), column] - own, beyond)
            gap_down = np.where(down >= 0, own - self.values[np.maximum(down, 0), column], beyond)
            # No centroid that is still to be met is nearer than this.
            bound = (np.minimum(gap_up, gap_down) ** 2).sum(axis=1)
            going = (bound <= exact[walking].min(axis=1)) & (exact[walking] == np.iinfo(np.int64).max).any(axis=1)
            walking, own, up, down = walking[going], own[going], up[going], down[going]
            upward = (gap_up <= gap_down)[going]
            met = np.zeros((len(walking), count), bool)
            met[np.arange(len(walking))[:, None], self.order[np.where(upward, up, down), column]] = True
            row, number = np.nonzero(met & (exact[walking] == np.iinfo(np.int64).max))
            exact[walking[row], number] = ((own[row] - self.centroids[number]) ** 2).sum(axis=1)
            above[walking], below[walking] = up + upward, down - ~upward
        best = exact.argmin(axis=1)
        return best, exact[np.arange(len(vectors)), best]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of each one's vectors, rounded down."""
    count, width = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, width), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], width)
            number, _ = lists.nearest(vectors)
            sizes += np.bincount(number, minlength=count)
            np.add.at(sums, number, vectors)
        full = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict(
            {"cluster": pa.array(full, pa.int32()), "n": pa.array(sizes[full]), "sums": pa.array(list(sums[full]), pa.list_(pa.int64()))}
        )

    parts = rows.select("vector").mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    out = centroids.copy()
    for r in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*totals).alias("sums")).collect():
        out[r["cluster"]] = [int(s) // r["n"] for s in r["sums"]]
    return out


def cluster_vectors(
    vectors: DataFrame,
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: int = SEED,
    key: str = "vec_id",
    vector: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``count`` centroids, after ``rounds`` rounds of moving them.

    Components are scaled and rounded down to whole numbers.  The centroids
    begin as the vectors with the least SHA-256 of ``<seed>:<key>``; one that
    loses all its vectors stays where it is.  If there are fewer vectors than
    centroids, each is a centroid.

    Returns the vectors (the key, ``cluster`` and ``distance``, squared) and the
    clusters (``cluster``, ``centroid``, and ``inertia``, the sum of its
    distances, null for an empty one).  Rows take no part if their key is null
    or their vector is null, has another number of components, or has one that
    is null, not finite, or so large that a distance would not fit into 64 bits.
    Repeated rows are ordinary rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    most = largest_component(dimensions)
    values = F.col(vector).cast("array<double>")
    fits = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < most))
    rows = vectors.where(F.col(key).isNotNull() & (F.size(values) == dimensions) & fits)
    rows = spread(rows.select(F.col(key).alias("key"), F.transform(values, lambda x: F.floor(x * scale)).alias("vector")))

    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.orderBy(name, "key", "vector").limit(count).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), dimensions)
    if first:
        for _ in range(rounds):
            centroids = _means(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for batch in batches:
            number, distance = lists.nearest(_matrix(batch["vector"], dimensions))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(number, pa.int32()), pa.array(distance)], [key, "cluster", "distance"])

    kind = vectors.schema[key].dataType.simpleString()
    assigned = write_once(rows.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), "cluster_vectors")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    clusters = [(i, c, inertia.get(i)) for i, c in enumerate(centroids.tolist())]
    return assigned, spark.createDataFrame(clusters, "cluster int, centroid array<long>, inertia long")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all, and a digest of its centroid."""
    assigned, clusters = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    described = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
