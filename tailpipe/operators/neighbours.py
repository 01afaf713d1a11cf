"""Exact nearest neighbours between two large tables.

A tree of cuts, made from a bounded sample, divides space into cells of about as
many points each.  A query is first compared with the points of its own cell.
The distance it finds there bounds the search: only cells within it can hold
nearer points, and those are compared next.  Cells with many queries are compared
in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailpipe.session import ship_package, write_once

#: Points aimed at in a cell, and queries that meet them at a time.
CELL_POINTS = 2_000
QUERIES_AT_ONCE = 500
#: Points that the cuts are made from; it bounds what reaches the Spark driver.
SAMPLED_POINTS = 200_000
#: Distances that differ by less than this part of them are equal.
EQUAL = 1e-9
#: Bound on the rounding error of squared distances, as a part of the squared lengths.
ROUNDING = 1e-13

FOUND = "query long, distance double, n long, total double, low double, high double"
SUMMARY = "query long, n long, max_distance double, mean double, low double, high double"


@dataclass
class Cells:
    """A tree of cuts for each kind of point.  A node without a ``cut`` is a cell."""

    roots: dict[str, int] = field(default_factory=dict)
    axis: list[int] = field(default_factory=list)
    cut: list[float] = field(default_factory=list)
    below: list[int] = field(default_factory=list)
    above: list[int] = field(default_factory=list)

    def add(self, points: np.ndarray, size: int) -> int:
        """Add the tree of some points, with cells of at most ``size`` of them where they differ; returns its root."""
        node = len(self.axis)
        for column, value in ((self.axis, 0), (self.cut, np.nan), (self.below, -1), (self.above, -1)):
            column.append(value)
        spreads = np.ptp(points, axis=0)
        axis = int(np.argmax(spreads))
        if len(points) > size and spreads[axis] > 0:
            values = points[:, axis]
            middle = np.median(values)
            cut = float(middle if middle > values.min() else values[values > middle].min())
            self.axis[node], self.cut[node] = axis, cut
            self.below[node] = self.add(points[values < cut], size)
            self.above[node] = self.add(points[values >= cut], size)
        return node

    def reached(self, kinds: list[str], x: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the cells that lie within each row's radius."""
        axis, cut, below, above = (np.array(c) for c in (self.axis, self.cut, self.below, self.above))
        node = np.array([self.roots.get(k, -1) for k in kinds], dtype=np.int64)
        row = np.flatnonzero(node >= 0)
        node, rows, cells = node[row], [], []
        # How far each node's space is from the row along each axis.
        gaps = np.zeros((len(row), x.shape[1]))
        while len(row):
            ends = np.isnan(cut[node])
            rows.append(row[ends])
            cells.append(node[ends])
            row, node, gaps = row[~ends], node[~ends], gaps[~ends]
            along = np.arange(len(row)), axis[node]
            past = x[row, axis[node]] - cut[node]
            sides = []
            # A cut at the row's own place has it above.
            for own, gap, child in ((past < 0, past, below), (past >= 0, -past, above)):
                far = gaps.copy()
                far[along] = np.maximum(far[along], gap)
                near = own | ((radius[row] > 0) & ((far * far).sum(axis=1) <= radius[row] ** 2))
                sides.append((row[near], child[node[near]], far[near]))
            row, node, gaps = (np.concatenate(both) for both in zip(*sides, strict=True))
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *rows]), np.concatenate([none, *cells])


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def make_cells(points: DataFrame) -> Cells:
    """Cells with about ``CELL_POINTS`` points each."""
    count = points.count()
    share = min(1.0, SAMPLED_POINTS / max(count, 1))
    sample = points.select("kind", "x")
    rows = (sample if share == 1 else sample.sample(share, seed=1)).toPandas()
    cells = Cells()
    for kind, own in rows.groupby("kind"):
        cells.roots[kind] = cells.add(np.stack(own["x"]), max(1, round(CELL_POINTS * share)))
    return cells


def in_cells(rows: DataFrame, cells: Cells) -> DataFrame:
    """Each row once for every ``cell`` within its ``radius``."""
    shared = rows.sparkSession.sparkContext.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                radius = batch["radius"].to_numpy(zero_copy_only=False)
                row, cell = shared.value.reached(batch["kind"].to_pylist(), _matrix(batch["x"], batch.num_rows), radius)
                yield batch.take(pa.array(row)).append_column("cell", pa.array(cell))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(place, f"{fields}, cell long")


def _candidates(a: np.ndarray, b: np.ndarray, radius: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` within the row's radius, or as near as its ``k`` nearest if these are more.

    Squared distances come from one product of matrices.  Their rounding error is
    allowed for, so no near point is missed, but one just beyond may be among them.
    """
    middle = b.mean(axis=0)
    a, b = a - middle, b - middle
    size_a, size_b = (a * a).sum(axis=1), (b * b).sum(axis=1)
    squares = a @ (-2 * b.T)
    squares += size_b
    error = ROUNDING * (size_a + size_b.max())
    limit = radius**2 * (1 + 4 * EQUAL) + error - size_a
    within = squares <= limit[:, None]
    many = np.flatnonzero(np.count_nonzero(within, axis=1) > k)
    if len(many):
        last = np.partition(squares[many], k - 1, axis=1)[:, k - 1] + size_a[many]
        limit[many] = np.minimum(limit[many], np.maximum(last, 0) * (1 + 4 * EQUAL) + 3 * error[many] - size_a[many])
        within[many] = squares[many] <= limit[many, None]
    # Places in the whole matrix are found several times faster than pairs of row and column.
    return np.divmod(np.flatnonzero(within), len(b))


def _nearest(query: np.ndarray, distance: np.ndarray, count: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's nearest points until their counts reach ``k``, and of others as near as the last."""
    order = np.lexsort((distance, query))
    query, distance, count = query[order], distance[order], count[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    sizes = np.diff(starts, append=len(query))
    before = np.cumsum(count) - count
    before -= np.repeat(before[starts], sizes)
    last = np.maximum.reduceat(np.where(before < k, distance, 0.0), starts)
    return order[distance <= np.repeat(last, sizes) * (1 + EQUAL)]


def _compared(queries: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of each query in a cell, and those as far as the last, within its ``radius``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, known = (pa.RecordBatch.from_struct_array(batch[c].slice(i, 1).flatten()) for c in ("asked", "known"))
                a, b = _matrix(asked["x"], asked.num_rows), _matrix(known["x"], known.num_rows)
                query, point = _candidates(a, b, asked["radius"].to_numpy(zero_copy_only=False), k)
                distance = np.sqrt(sum((a[query, j] - b[point, j]) ** 2 for j in range(a.shape[1])))
                kept = _nearest(query, distance, known["n"].to_numpy()[point], k)
                near = known.select(["n", "total", "low", "high"]).take(pa.array(point[kept]))
                columns = [asked["query"].take(pa.array(query[kept])), pa.array(distance[kept])]
                yield pa.RecordBatch.from_arrays([*columns, *near.columns], ["query", "distance", *near.schema.names])

    # One row per cell, of which there are at most as many as sampled points.
    slices = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).alias("slices"))
    part = F.pmod(F.xxhash64("query"), F.col("slices")).alias("part")
    packed = queries.join(F.broadcast(slices), "cell").groupBy("cell", part).agg(F.collect_list(F.struct("query", "x", "radius")).alias("asked"))
    return packed.join(blocks, "cell").select("asked", "known").mapInArrow(compare, FOUND)


def _summarised(found: DataFrame, k: int) -> DataFrame:
    """What the nearest of all points found for a query are like.  Each query has a few points from each cell here."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query = pc.list_parent_indices(batch["near"]).to_numpy()
                distance, n, total, low, high = (c.to_numpy(zero_copy_only=False) for c in batch["near"].flatten().flatten())
                kept = _nearest(query, distance, n, k)
                starts = np.flatnonzero(np.diff(query[kept], prepend=-1))
                count = np.add.reduceat(n[kept], starts)
                columns = [
                    count,
                    np.maximum.reduceat(distance[kept], starts),
                    np.add.reduceat(total[kept], starts) / count,
                    np.minimum.reduceat(low[kept], starts),
                    np.maximum.reduceat(high[kept], starts),
                ]
                yield pa.RecordBatch.from_arrays([batch["query"], *map(pa.array, columns)], ["query", "n", "max_distance", "mean", "low", "high"])

    near = F.collect_list(F.struct("distance", "n", "total", "low", "high")).alias("near")
    return found.groupBy("query").agg(near).mapInArrow(summarise, SUMMARY)


def summarise_nearest(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """What the ``k`` nearest points of the same kind are like, and all others as near as the last.

    ``queries`` has distinct ``kind`` and ``x`` (coordinates); ``points`` also how
    many equal points a row stands for (``n``), and the ``total``, ``low`` and
    ``high`` of their values.  Adds ``n``, ``max_distance``, ``mean``, ``low`` and
    ``high``; queries without points of their kind are left out.
    """
    ship_package(queries.sparkSession)
    points = write_once(points, "neighbours")
    cells = make_cells(points)
    blocks = in_cells(points.withColumn("radius", F.lit(0.0)), cells).groupBy("cell")
    blocks = write_once(blocks.agg(F.collect_list(F.struct("x", "n", "total", "low", "high")).alias("known")), "neighbours")
    # Rows of a query meet by its number, which is far cheaper to sort and compare than its coordinates.
    numbered = queries.select(F.monotonically_increasing_id().alias("query"), "kind", "x", F.lit(0.0).alias("radius"))
    own = write_once(in_cells(numbered, cells).drop("radius"), "neighbours")
    first = write_once(_compared(own.withColumn("radius", F.lit(float("inf"))), blocks, k), "neighbours")
    reach = F.when(F.sum("n") >= k, F.max("distance") * (1 + 10 * EQUAL)).otherwise(F.lit(float("inf")))
    reaching = own.withColumnRenamed("cell", "home").join(first.groupBy("query").agg(reach.alias("radius")), "query")
    others = in_cells(reaching, cells).where("cell != home")
    found = first.unionByName(_compared(write_once(others.select("query", "x", "radius", "cell"), "neighbours"), blocks, k))
    return own.select("query", "kind", "x").join(_summarised(found, k), "query").drop("query")
