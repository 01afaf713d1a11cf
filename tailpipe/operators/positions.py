"""Dense 0-based positions of rows in a total order, without a global sort.

A ``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are cut into buckets that are contiguous in the order
(ranges of an integer key, under optional leading group columns), each bucket
is numbered by its own window, and a small table of per-bucket counts,
prefix-summed, supplies each bucket's starting offset.

Buckets are equal ranges of the key where keys lie close together, and are else
cut at quantiles, so that none holds far more rows than the others however
unevenly the keys lie.  A hot group is spread over many buckets instead of one
task.  The count table has one row per non-empty bucket, about
rows / ``bucket_rows``; adaptive execution broadcasts it when its measured
size is small and shuffles otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_pos_bucket"


#: Bound on the number of quantiles, which are held by every task.
MOST_QUANTILES = 100_000
#: Keys lie close together if their range is at most so many times their number.
CLOSE = 4


def _bucket_count(df: DataFrame, n: int, bucket_rows: int) -> int:
    """Buckets of about ``bucket_rows`` rows each, and at least two per core
    of the cluster so small inputs still use every core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n, max(math.ceil(n / bucket_rows), 2 * cores)))


def _bucketed(df: DataFrame, key: str, bucket_rows: int, stats: tuple[int, int, int] | None) -> DataFrame | None:
    """Add the number of each row's bucket, or return nothing if there are no rows.

    With ``stats`` the keys are taken to be spread evenly between their bounds.
    """
    even = stats is not None
    n, lo, hi = stats or df.agg(F.count(key), F.min(key), F.max(key)).first()
    if n == 0:
        return None
    buckets = _bucket_count(df, n, bucket_rows)
    reach = int(hi) - int(lo) + 1
    if even or reach <= CLOSE * n:
        width = max(1, math.ceil(reach / buckets))
        return df.withColumn(BUCKET, F.floor((F.col(key) - F.lit(int(lo))) / F.lit(width)).cast("long"))
    parts = min(buckets, MOST_QUANTILES)
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)] or [0.5], 10 * parts)).first()[0]
    chosen = sorted({float(c) for c in cuts})
    # A binary search in the JVM; keys beyond 2^53 may share a double, which keeps their order.
    search = Bucketizer(splits=[-math.inf, *chosen, math.inf], inputCol="_pos_key", outputCol="_pos_found")
    found = search.transform(df.withColumn("_pos_key", F.col(key).cast("double")))
    return found.withColumn(BUCKET, F.col("_pos_found").cast("long")).drop("_pos_key", "_pos_found")


def add_positions(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    counters: Mapping[str, Column | None] | None = None,
    bucket_rows: int = 250_000,
    stats: tuple[int, int, int] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add exclusive running counts in the order ``group..., order...``.

    ``key`` is an integer column (or expression name) that is non-decreasing
    along ``order`` within each group.  ``counters`` maps an output name to a
    0/1 column (``None`` counts every row); each output is the number of
    counted rows strictly before the row, so with ``None`` it is the row's
    0-based position.  ``sums`` maps output names to whole numbers that are
    added up instead.  ``stats`` (row count and key bounds), when already
    known, saves a pass over the input; bounds only need to contain the keys,
    which should lie evenly between them.
    """
    counters = dict(counters or {"position": None})
    sums = dict(sums or {})
    staged = _bucketed(df, key, bucket_rows, stats)
    if staged is None:
        return df.select("*", *[F.lit(None).cast("long").alias(name) for name in [*counters, *sums]]).limit(0)

    flags = {name: (F.lit(1) if c is None else F.when(c, 1).otherwise(0)).cast("long") for name, c in counters.items()}
    flags |= {name: c.cast("long") for name, c in sums.items()}
    bucket_cols = list(group) + [BUCKET]
    for name, flag in flags.items():
        staged = staged.withColumn(f"_pos_f_{name}", flag)

    counts = staged.groupBy(*bucket_cols).agg(*[F.sum(f"_pos_f_{name}").alias(f"_pos_c_{name}") for name in flags])
    before = Window.orderBy(*bucket_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *bucket_cols,
        *[F.coalesce(F.sum(f"_pos_c_{name}").over(before), F.lit(0)).cast("long").alias(f"_pos_o_{name}") for name in flags],
    )

    within = Window.partitionBy(*bucket_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select(
        "*",
        *[F.coalesce(F.sum(f"_pos_f_{name}").over(within), F.lit(0)).cast("long").alias(f"_pos_l_{name}") for name in flags],
    )
    joined = local.join(offsets, on=bucket_cols, how="inner")
    result = joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_pos_o_{name}") + F.col(f"_pos_l_{name}")).alias(name) for name in flags],
    )
    return result


def add_running_max_before(
    df: DataFrame,
    value: str,
    out: str,
    key: str,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    bucket_rows: int = 250_000,
) -> DataFrame:
    """Add the maximum of ``value`` over the rows strictly before each row in its group.

    Same bucketing as :func:`add_positions`: a per-bucket maximum table is
    scanned in order (small), and each bucket computes its own running
    maximum, so no group is pulled into a single task.
    """
    staged = _bucketed(df, key, bucket_rows, None)
    if staged is None:
        return df.withColumn(out, F.lit(None).cast(df.schema[value].dataType)).limit(0)
    bucket_cols = list(group) + [BUCKET]
    per_bucket = staged.groupBy(*bucket_cols).agg(F.max(value).alias("_rm_bucket_max"))
    before_bucket = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*bucket_cols, F.max("_rm_bucket_max").over(before_bucket).alias("_rm_carry"))
    within = Window.partitionBy(*bucket_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.select("*", F.max(value).over(within).alias("_rm_local"))
    joined = local.join(carried, on=bucket_cols, how="inner")
    return joined.select(*df.columns, F.greatest("_rm_carry", "_rm_local").alias(out))
