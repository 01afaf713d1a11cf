"""Exact nearest vectors by inner product, with blocks of candidates pruned by bounds.

Candidates are kept in blocks of alike vectors.  The largest and smallest value
of each component in a block bound the score any of its vectors can reach with
a query.  A query takes blocks in order of their bounds and stops once the next
bound is below its k-th best score, so the result is that of a full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.session import ship_package
from tailpipe.sources.tables import read_table

SCALE = 256
QUERY_STEP = 50
BEST = 5
BLOCK_ROWS = 32
#: Candidates and queries that meet in one task.
SEGMENT_ROWS, CHUNK_QUERIES = 16_384, 4_096
#: Queries scored together, which bounds the gathered blocks.
QUERIES_AT_A_TIME = 256
EXACT = 2.0**53
FOUND = pa.schema([("query_id", pa.int64()), ("vector", pa.list_(pa.float64())), ("found", pa.int64()), ("score", pa.int64())])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers, floor(256 x), filled up with zeros."""
    rows = column.combine_chunks()
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(rows), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(SCALE * rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    return out


def _width(*columns: pa.ChunkedArray) -> int:
    return max((int(c.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0)) for c in columns), default=0)


class Blocks:
    """Forward indexes of blocks of candidates, with the bounds of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        width = vectors.shape[1]
        strongest = np.abs(vectors).argmax(axis=1) if width else np.zeros(len(ids), int)
        value = vectors[np.arange(len(ids)), strongest] if width else np.zeros(len(ids))
        order = np.lexsort((value, strongest))
        count = -(-len(ids) // BLOCK_ROWS)
        # The last block is filled up with its last vector, under an id that is never returned.
        filled = np.minimum(np.arange(count * BLOCK_ROWS), len(ids) - 1)
        self.vectors = vectors[order][filled].reshape(count, BLOCK_ROWS, width)
        self.ids = np.where(np.arange(len(filled)) < len(ids), ids[order][filled], -1).reshape(count, BLOCK_ROWS)
        self.real = (np.arange(len(filled)) < len(ids)).reshape(count, BLOCK_ROWS)
        self.high, self.low = self.vectors.max(axis=1), self.vectors.min(axis=1)

    def best(self, own: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates of each query, -inf where there are fewer."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        scores = np.full((len(queries), k), -np.inf)
        active = np.arange(len(queries))
        for step in range(len(self.ids)):
            block = order[active, step]
            going = bounds[active, block] >= scores[active, -1]
            active, block = active[going], block[going]
            if not len(active):
                break
            found = np.matmul(self.vectors[block], queries[active][:, :, None])[:, :, 0].astype(float)
            found[~self.real[block] | (self.ids[block] == own[active][:, None])] = -np.inf
            # Most blocks hold nothing better.
            better = (found >= scores[active, -1:]).any(axis=1)
            some, block, found = active[better], block[better], found[better]
            all_ids = np.concatenate([ids[some], self.ids[block]], axis=1)
            all_scores = np.concatenate([scores[some], found], axis=1)
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            ids[some] = np.take_along_axis(all_ids, top, axis=1)
            scores[some] = np.take_along_axis(all_scores, top, axis=1)
        return ids, scores


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = BEST, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest integer score for each query.

    Components are scaled by 256 and rounded down.  Every row but the query's
    own is a candidate; ties go to the smaller id.  Returns ``query_id``,
    ``rank`` from 1, the candidate's id under ``key`` and ``score``.  Rows
    with a null id, a null vector or a component that is null or not finite
    take no part.  Shorter vectors count as filled up with zeros.  Queries
    that share an id are answered together if their vectors are equal, else
    apart, and are no candidates of each other.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~odd)
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    segments = max(1, -(-counts["rows"] // SEGMENT_ROWS))
    chunks = max(1, -(-counts["queries"] // CHUNK_QUERIES))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), F.lit(count)).cast("int")

    queries = rows.where("asks").select("id", "vector").distinct()
    queries = queries.select("id", "vector", dealt(chunks).alias("chunk"), numbers(segments).alias("segment"))
    # Under new names, as both sides of the search come from the same columns.
    candidates = rows.select(F.col("id").alias("offered_id"), F.col("vector").alias("offered"), dealt(segments).alias("segment"), numbers(chunks).alias("chunk"))

    def search(asking: pa.Table, offered: pa.Table) -> pa.Table:
        if not len(asking) or not len(offered):  # an empty side has no columns
            return FOUND.empty_table()
        width = _width(asking["vector"], offered["offered"])
        own, wanted, given = asking["id"].to_numpy(), _matrix(asking["vector"], width), _matrix(offered["offered"], width)
        if np.abs(wanted).max(initial=0) * np.abs(given).max(initial=0) * width >= EXACT:
            wanted, given = wanted.astype(np.int64), given.astype(np.int64)
        blocks = Blocks(offered["offered_id"].to_numpy(), given)
        out = []
        for low in range(0, len(own), QUERIES_AT_A_TIME):
            some = slice(low, low + QUERIES_AT_A_TIME)
            ids, scores = blocks.best(own[some], wanted[some], k)
            row, place = np.nonzero(scores > -np.inf)
            vectors = asking["vector"].take(pa.array(row + low)).combine_chunks()
            out.append(pa.table([own[some][row], vectors, ids[row, place], scores[row, place].astype(np.int64)], schema=FOUND))
        return pa.concat_tables(out)

    grid = ["segment", "chunk"]
    met = queries.groupBy(*grid).cogroup(candidates.groupBy(*grid))
    found = met.applyInArrow(search, "query_id long, vector array<double>, found long, score long")
    found = found.select("query_id", F.xxhash64("vector").alias("vector"), "found", "score")
    order = Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "found")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("found").alias(key), "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest other vectors of every fiftieth embedding."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(rows, F.col("vec_id") % QUERY_STEP == 0)
