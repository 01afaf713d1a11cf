"""Positions of rows whose keys lie unevenly."""

from __future__ import annotations

from pyspark.sql import functions as F

from tailpipe.operators.positions import BUCKET, _bucketed, add_positions


def test_far_key_leaves_buckets_even(spark):
    rows = spark.range(10_000).union(spark.createDataFrame([(1 << 60,)], "id long"))
    sizes = [r["count"] for r in _bucketed(rows, "id", 500, None).groupBy(BUCKET).count().collect()]
    assert max(sizes) < 2 * 500
    placed = add_positions(rows, "id", ["id"], bucket_rows=500, sums={"total": F.col("id")}).orderBy("id").collect()
    assert [r["position"] for r in placed] == list(range(10_001))
    assert placed[-1]["total"] == sum(range(10_000))
