"""Jobs over the model table: current models, the registry, learning curves and audits.

The model table holds one row per trained batch, so it is model-sized:
windows partitioned by run are small shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions.formatting import format_fixed
from tailpipe.operators.models import first_per_run_batch, usable_versions
from tailpipe.session import job_folder
from tailpipe.sources.files import FileStore
from tailpipe.sources import tables


def latest_per_run(versions: DataFrame) -> DataFrame:
    """Each run's usable version with the highest seq; uncommitted rows never qualify."""
    w = Window.partitionBy("run_id").orderBy(F.col("seq").desc())
    return (
        usable_versions(versions)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("run_id", "seq", "batch", "weights", "intercept", "t", "eta0", "power_t", "alpha", "means", "scales")
    )


def latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training run's latest committed model."""
    return latest_per_run(tables.model_versions(spark, data_dir))


REGISTRY_COLUMNS = [
    "run_id", "batch", "seq", "weights", "intercept", "t", "n", "n_excluded", "rmse_before", "rmse", "committed_at",
]


def _snapshots(spark: SparkSession, registry_dir: str) -> list[str]:
    """Complete snapshot folders (marked by ``_SUCCESS``), oldest first."""
    fs = FileStore(spark)
    return [
        name
        for name in fs.list_names(registry_dir)
        if name.startswith("snapshot=") and fs.exists(f"{registry_dir}/{name}/_SUCCESS")
    ]


def read_registry(spark: SparkSession, registry_dir: str) -> DataFrame | None:
    """The newest complete registry snapshot, or None when nothing was merged yet."""
    snaps = _snapshots(spark, registry_dir)
    if not snaps:
        return None
    return spark.read.parquet(f"{registry_dir}/{snaps[-1]}")


def merge_into_registry(versions: DataFrame, registry_dir: str) -> DataFrame:
    """Merge usable versions into the registry: one version per (run_id, batch), lowest seq.

    Later copies of a key are replays and lose to the earlier seq, so merging
    the same input, or any part of it, again leaves the registry unchanged;
    a new snapshot is written only when some key changes.  Snapshots are
    complete folders marked by ``_SUCCESS``, so a reader never sees a
    half-written registry.
    """
    spark = versions.sparkSession
    incoming = first_per_run_batch(usable_versions(versions)).select(*REGISTRY_COLUMNS)
    current = read_registry(spark, registry_dir)
    if current is None:
        merged = incoming
        changed = True
    else:
        merged = first_per_run_batch(current.select(*REGISTRY_COLUMNS).unionByName(incoming))
        changed = merged.select("run_id", "batch", "seq").exceptAll(current.select("run_id", "batch", "seq")).limit(1).count() > 0
    if changed:
        n = len(_snapshots(spark, registry_dir))
        merged.write.mode("errorifexists").parquet(f"{registry_dir}/snapshot={n:09d}")
    return read_registry(spark, registry_dir)


def model_registry_merge(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge usable versions into the registry, one per run and batch; idempotent."""
    registry = (state_dir or job_folder(spark, "model_registry")) + "/registry"
    return merge_into_registry(tables.model_versions(spark, data_dir), registry)


def curve_of_runs(versions: DataFrame) -> DataFrame:
    """Committed versions per run in seq order with their logged errors; replays dropped."""
    kept = first_per_run_batch(versions.filter(F.col("committed")))
    w = Window.partitionBy("run_id").orderBy("seq")
    return kept.select(
        "run_id",
        (F.row_number().over(w) - 1).cast("long").alias("step"),
        "batch",
        "n",
        "rmse_before",
        "rmse",
        (F.col("rmse_before") - F.col("rmse")).alias("improvement"),
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's logged errors in commit order, replays dropped."""
    return curve_of_runs(tables.model_versions(spark, data_dir))


def summarise_runs(versions: DataFrame) -> DataFrame:
    """Per run: versions kept, batch span, rows, first/last/best error, replays, unfinished writes, final t."""
    committed_rank = Window.partitionBy("run_id", "batch", "committed").orderBy("seq")
    staged = versions.withColumn("_rn", F.row_number().over(committed_rank))
    kept = F.col("committed") & (F.col("_rn") == 1)

    def k(c):
        return F.when(kept, c)

    return staged.groupBy("run_id").agg(
        F.count_if(kept).alias("versions"),
        F.min_by(k(F.col("batch")), k(F.col("seq"))).alias("first_batch"),
        F.max_by(k(F.col("batch")), k(F.col("seq"))).alias("last_batch"),
        F.sum(k(F.col("n"))).cast("long").alias("rows_trained"),
        F.sum(k(F.col("n_excluded"))).cast("long").alias("rows_excluded"),
        F.min_by(k(F.col("rmse")), k(F.col("seq"))).alias("first_rmse"),
        F.max_by(k(F.col("rmse")), k(F.col("seq"))).alias("last_rmse"),
        F.min(F.when(kept & ~F.isnan("rmse"), F.col("rmse"))).alias("best_rmse"),
        F.count_if(F.col("committed") & (F.col("_rn") > 1)).alias("replays"),
        F.count_if(~F.col("committed")).alias("uncommitted"),
        F.max_by(k(F.col("t")), k(F.col("seq"))).alias("final_t"),
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: versions, rows, first, last and best error, replays, unfinished writes, final t."""
    return summarise_runs(tables.model_versions(spark, data_dir))


def find_batch_gaps(versions: DataFrame) -> DataFrame:
    """Batch ids missing strictly inside each run's range (over all rows).

    Gaps are generated from consecutive present ids, so the work is
    proportional to the ids present plus the ids missing.
    """
    present = versions.select("run_id", "batch").distinct()
    w = Window.partitionBy("run_id").orderBy("batch")
    paired = present.select("run_id", "batch", F.lag("batch").over(w).alias("prev"))
    gaps = paired.filter(F.col("batch") - F.col("prev") > 1)
    return gaps.select(
        "run_id", F.explode(F.sequence(F.col("prev") + 1, F.col("batch") - 1)).alias("missing_batch")
    )


def batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids missing inside each run's range."""
    return find_batch_gaps(tables.model_versions(spark, data_dir))


def weights_long(versions: DataFrame) -> DataFrame:
    """One row per version and feature position, plus the intercept at position -1."""
    v = versions.filter(F.col("weights").isNotNull())
    n = F.size("weights")
    bad = (
        (F.size("feature_names") != n)
        | (F.col("means").isNotNull() & (F.size("means") != n))
        | (F.col("scales").isNotNull() & (F.size("scales") != n))
    )
    # The check stands in a column of the result, or the optimiser would drop it.
    failure = F.raise_error(F.concat(F.lit("unequal model arrays in version "), F.col("seq").cast("string")))
    checked = v.withColumn("weights", F.when(bad, failure.cast("array<double>")).otherwise(F.col("weights")))
    per_feature = checked.select(
        "seq",
        "run_id",
        "batch",
        "committed",
        F.posexplode(
            F.arrays_zip(
                "feature_names",
                "weights",
                F.coalesce("means", F.array_repeat(F.lit(None).cast("double"), n)).alias("means"),
                F.coalesce("scales", F.array_repeat(F.lit(None).cast("double"), n)).alias("scales"),
            )
        ).alias("position", "z"),
    ).select(
        "seq",
        "run_id",
        "batch",
        "committed",
        F.col("position").cast("int").alias("position"),
        F.col("z.feature_names").alias("feature"),
        F.col("z.weights").alias("weight"),
        F.col("z.means").alias("mean"),
        F.col("z.scales").alias("scale"),
    )
    intercepts = checked.select(
        "seq",
        "run_id",
        "batch",
        "committed",
        F.lit(-1).alias("position"),
        F.lit("(intercept)").alias("feature"),
        F.col("intercept").alias("weight"),
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("scale"),
    )
    return per_feature.unionByName(intercepts)


def model_weights_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version and weight position, plus the intercept."""
    return weights_long(tables.model_versions(spark, data_dir))


def step_sizes(versions: DataFrame) -> DataFrame:
    """Euclidean distance each version moved the weights and intercept from its predecessor."""
    kept = first_per_run_batch(usable_versions(versions))
    w = Window.partitionBy("run_id").orderBy("seq")
    staged = kept.select(
        "run_id",
        "seq",
        "weights",
        "intercept",
        F.lag("seq").over(w).alias("prev_seq"),
        F.lag("weights").over(w).alias("prev_weights"),
        F.lag("intercept").over(w).alias("prev_intercept"),
    )
    sq = F.aggregate(
        F.zip_with("weights", "prev_weights", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    )
    di = F.col("intercept") - F.col("prev_intercept")
    mismatch = F.col("prev_weights").isNotNull() & (F.size("weights") != F.size("prev_weights"))
    change = F.when(
        mismatch,
        F.raise_error(F.concat(F.lit("weight count changed at version "), F.col("seq").cast("string"))).cast("double"),
    ).when(F.col("prev_seq").isNotNull(), F.sqrt(sq + di * di))
    return staged.select("run_id", "seq", "prev_seq", change.alias("change"))


def weight_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each version moved the model from its predecessor in the run."""
    return step_sizes(tables.model_versions(spark, data_dir))


def models_as_of(versions: DataFrame, at: dt.datetime | str | None = None) -> DataFrame:
    """Each run's live model at ``at``: greatest committed_at at or before it, ties to the highest seq.

    ``None`` means now.
    """
    instant = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    cand = usable_versions(versions).filter(F.col("committed_at") <= instant)
    w = Window.partitionBy("run_id").orderBy(F.col("committed_at").desc(), F.col("seq").desc())
    return (
        cand.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("run_id", "seq", "batch", "committed_at", "weights", "intercept", "t")
    )


def model_as_of(spark: SparkSession, data_dir: str, at: dt.datetime | str | None = None) -> DataFrame:
    """Each run's live model at an instant (default: now)."""
    return models_as_of(tables.model_versions(spark, data_dir), at)


def rmse_line(batch, rmse) -> "F.Column":
    """'Batch B: RMSE = R' with R to four decimals, half to even from the exact value."""
    return F.concat(F.lit("Batch "), batch.cast("string"), F.lit(": RMSE = "), format_fixed(rmse, 4))


def render_metrics(versions: DataFrame) -> DataFrame:
    """The 'Batch B: RMSE = R' line of every version."""
    return versions.select("seq", "run_id", "batch", rmse_line(F.col("batch"), F.col("rmse")).alias("rmse_text"))


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged 'Batch B: RMSE = R' line of every version, exactly rounded."""
    return render_metrics(tables.model_versions(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

LATEST_PER_RUN_SQL = """
SELECT run_id, seq, batch, weights, intercept, t, eta0, power_t, alpha, means, scales
FROM model_versions WHERE committed AND weights IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1
"""

REGISTRY_SQL = """
SELECT run_id, batch, seq, weights, intercept, t, n, n_excluded, rmse_before, rmse, committed_at
FROM model_versions WHERE committed AND weights IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, batch ORDER BY seq) = 1
"""

CURVE_OF_RUNS_SQL = """
WITH k AS (SELECT * FROM model_versions WHERE committed
           QUALIFY row_number() OVER (PARTITION BY run_id, batch ORDER BY seq) = 1)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY seq) - 1 AS step, batch, n, rmse_before, rmse,
       rmse_before - rmse AS improvement
FROM k
"""

SUMMARISE_RUNS_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY run_id, batch, committed ORDER BY seq) AS rn FROM model_versions),
k AS (SELECT * FROM r WHERE committed AND rn = 1)
SELECT a.run_id, b.versions, b.first_batch, b.last_batch, b.rows_trained, b.rows_excluded, b.first_rmse,
       b.last_rmse, b.best_rmse, a.replays, a.uncommitted, b.final_t
FROM (SELECT run_id, count(*) FILTER (WHERE committed AND rn > 1) AS replays,
             count(*) FILTER (WHERE NOT committed) AS uncommitted FROM r GROUP BY run_id) a
LEFT JOIN (SELECT run_id, count(*) AS versions, arg_min(batch, seq) AS first_batch, arg_max(batch, seq) AS last_batch,
             CAST(sum(n) AS BIGINT) AS rows_trained, CAST(sum(n_excluded) AS BIGINT) AS rows_excluded, arg_min(rmse, seq) AS first_rmse,
             arg_max(rmse, seq) AS last_rmse, min(rmse) FILTER (WHERE NOT isnan(rmse)) AS best_rmse,
             arg_max(t, seq) AS final_t
           FROM k GROUP BY run_id) b ON a.run_id = b.run_id
"""

BATCH_GAPS_SQL = """
WITH r AS (SELECT run_id, min(batch) AS lo, max(batch) AS hi FROM model_versions GROUP BY run_id),
c AS (SELECT run_id, unnest(range(lo + 1, hi)) AS missing_batch FROM r)
SELECT run_id, missing_batch FROM c
WHERE NOT EXISTS (SELECT 1 FROM model_versions v WHERE v.run_id = c.run_id AND v.batch = c.missing_batch)
"""

STEP_SIZES_SQL = """
WITH k AS (SELECT * FROM model_versions WHERE committed AND weights IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY run_id, batch ORDER BY seq) = 1),
l AS (SELECT run_id, seq, weights, intercept, lag(seq) OVER w AS prev_seq, lag(weights) OVER w AS pw,
             lag(intercept) OVER w AS pi FROM k WINDOW w AS (PARTITION BY run_id ORDER BY seq))
SELECT run_id, seq, prev_seq,
  CASE WHEN prev_seq IS NOT NULL THEN
    sqrt(list_sum(list_transform(range(1, len(weights) + 1), lambda i: (weights[i] - pw[i]) * (weights[i] - pw[i])))
         + (intercept - pi) * (intercept - pi)) END AS change
FROM l
"""

RENDER_METRICS_SQL = """
SELECT seq, run_id, batch, printf('Batch %d: RMSE = %.4f', batch, rmse) AS rmse_text FROM model_versions
"""

WEIGHTS_LONG_SQL = """
WITH v AS (SELECT * FROM model_versions WHERE weights IS NOT NULL)
SELECT seq, run_id, batch, committed, CAST(i - 1 AS INT) AS position, feature_names[i] AS feature,
       weights[i] AS weight, means[i] AS mean, scales[i] AS scale
FROM (SELECT *, unnest(range(1, len(weights) + 1)) AS i FROM v)
UNION ALL
SELECT seq, run_id, batch, committed, -1, '(intercept)', intercept, NULL, NULL FROM v
"""

MODELS_AS_OF_NOW_SQL = """
SELECT run_id, seq, batch, committed_at, weights, intercept, t
FROM model_versions WHERE committed AND weights IS NOT NULL AND committed_at <= now()
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY committed_at DESC, seq DESC) = 1
"""
