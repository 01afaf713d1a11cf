"""Clusters against plain exact rounds, and the threshold walk against a full comparison."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tailpipe.llm.vector_clusters import SortedCentroids, embedding_clusters, largest_component


def plain(rows: list[tuple[int, list | None]]) -> list[tuple]:
    kept = {k: [math.floor(64 * x) for x in v] for k, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    centroids = [kept[k] for k in sorted(kept, key=lambda k: sha256(f"1:{k}".encode()).hexdigest())[:16]]

    def assign() -> dict[int, tuple[int, int]]:
        return {k: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids)) for k, v in kept.items()}

    for _ in range(3):
        members = defaultdict(list)
        for k, (_, i) in assign().items():
            members[i].append(kept[k])
        for i, own in members.items():
            centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found, inertia = assign(), defaultdict(int)
    for distance, i in found.values():
        inertia[i] += distance
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((k, i, d, inertia[i], sum(inertia.values()), digests[i]) for k, (d, i) in found.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table(spark, data_root, folder):
    folder = os.path.join(data_root, folder)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    found = embedding_clusters(spark, folder)
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_odd_vectors(spark, tmp_path):
    """Vectors that can't take part, ties, and fewer vectors than centroids."""
    good = [[0.5] * 64, [0.5] * 64, [-0.25] * 64, [1.0] + [0.0] * 63]
    odd = [None, [], [1.0] * 63, [None] + [0.0] * 63, [math.nan] * 64, [math.inf] * 64]
    rows = list(enumerate(good + odd))
    schema = "vec_id long, embedding array<double>, cluster int"
    spark.createDataFrame([(*r, 7) for r in rows], schema).write.parquet(f"{tmp_path}/all/embeddings.parquet")
    assert sorted(map(tuple, embedding_clusters(spark, f"{tmp_path}/all").collect())) == plain(rows)
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert embedding_clusters(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize(("count", "width"), [(1, 1), (5, 2), (40, 3), (200, 20)])
def test_walk_finds_the_nearest(count, width):
    rng = np.random.default_rng(count)
    far = largest_component(width)
    for spread in (3, 1000, far):
        centroids, vectors = (rng.integers(-spread + 1, spread, (n, width)) for n in (count, 500))
        full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        number, distance = SortedCentroids(centroids).nearest(vectors)
        assert (number == full.argmin(axis=1)).all()
        assert (distance == full.min(axis=1)).all()
