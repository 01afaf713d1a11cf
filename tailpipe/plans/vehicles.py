"""Jobs over the vehicle source table: cleaning, validation, statistics and model error."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tailpipe.functions import features as fx
from tailpipe.operators.models import LinearModel, latest_usable, usable_versions, version_by_seq
from tailpipe.operators.positions import add_positions
from tailpipe.operators.scoring import predict, predict_when_finite
from tailpipe.schema import FEATURES, FLAG_FEATURES, LABEL, MESSAGE_SIZE, NUMERIC_FEATURES, RECORD_FIELDS
from tailpipe.session import job_folder, ship_package
from tailpipe.sources import tables
from tailpipe.sources.tables import spread

# Weights and intercept of the fixed yardstick model used to measure the
# minimum learning-curve slice, in feature order.
FIXED_WEIGHTS = [1.0, 0.5, 6.0, 5.0, 10.0, 50.0, -65.0, -35.0, 10.0, 10.0]
FIXED_INTERCEPT = 5.0


def _feature_values() -> list:
    return fx.feature_columns()


# ---------------------------------------------------------------- filters


def keep_present_features(vehicles: DataFrame) -> DataFrame:
    """Rows whose ten features are non-null: the trainer's own input filter.

    NaN, infinities, negative values, a null label and odd flag combinations
    all pass, as they do in the trainer.
    """
    return vehicles.filter(fx.all_present(FEATURES)).select("row_id", *RECORD_FIELDS)


def drop_null_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose ten features are all present, as the trainer's filter keeps them."""
    return keep_present_features(tables.vehicle_rows(spark, data_dir))


def to_training_examples(vehicles: DataFrame) -> DataFrame:
    """(features, label) for rows that can be trained on; repeats stay separate."""
    return vehicles.filter(fx.trainable()).select(
        "row_id", fx.feature_array().alias("features"), F.col(LABEL).alias("label")
    )


def training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """(features, label) for every source row that can be trained on."""
    return to_training_examples(tables.vehicle_rows(spark, data_dir))


def count_exclusions(vehicles: DataFrame) -> DataFrame:
    """Rows per exclusion class (first matching reason) and their share of all rows."""
    per_class = vehicles.groupBy(fx.exclusion_class().alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select("class", "rows", (F.col("rows") / total).alias("share"))


def exclusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows per exclusion reason (first match) and the rows kept, with shares."""
    return count_exclusions(tables.vehicle_rows(spark, data_dir))


def audit_fuel_flags(vehicles: DataFrame) -> DataFrame:
    """Rows whose fuel flags are all present but do not name exactly one fuel."""
    flags_set = fx.sum_flags().cast("int")
    return (
        vehicles.filter(fx.all_present(FLAG_FEATURES))
        .select("row_id", flags_set.alias("flags_set"), fx.set_fuel_letters().alias("fuels"))
        .filter(F.col("flags_set") != 1)
    )


def fuel_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows whose fuel flags are present but do not name exactly one fuel."""
    return audit_fuel_flags(tables.vehicle_rows(spark, data_dir))


def find_duplicates(vehicles: DataFrame) -> DataFrame:
    """Groups of rows equal in model_key and all eleven fields (null = null, NaN = NaN).

    A 64-bit hash of the key first finds the candidate rows: a count per
    hash (partial aggregation over one column) keeps hashes seen twice, and
    a semi-join keeps only their rows, which adaptive execution broadcasts
    when small.  Collisions only add candidates.  The exact grouping then
    runs on the candidates alone; its keys treat null as equal to null and
    normalise NaN, which is exactly the equality wanted.
    """
    keys = ["model_key", *RECORD_FIELDS]
    # Doubles are normalised before hashing as the grouping compares them:
    # every NaN alike (kept apart from null by a flag) and -0.0 as 0.0.
    doubles = NUMERIC_FEATURES + [LABEL]
    hashed = vehicles.select(
        "row_id",
        *keys,
        F.xxhash64(
            *[F.when(~F.isnan(c), F.col(c) + F.lit(0.0)) if c in doubles else F.col(c) for c in keys],
            *[F.isnan(c) for c in doubles],
        ).alias("_h"),
    )
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (
        candidates.groupBy(*keys)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_list("row_id")).alias("row_ids"),
        )
        .filter(F.col("copies") >= 2)
        .select("first_row_id", "copies", "row_ids")
    )


def duplicate_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles listed more than once in the source table, with all their row ids."""
    return find_duplicates(tables.vehicle_rows(spark, data_dir))


def validate_vehicles(vehicles: DataFrame, out_dir: str) -> DataFrame:
    """Split the source into clean and quarantined rows in one write.

    The table is partitioned by status, so ``status=clean`` is the clean
    table and ``status=quarantined`` the quarantine (with reasons); every
    source row lands in exactly one of them.  Returns the per-row verdicts
    read back from what was written.
    """
    reasons = fx.exclusion_reasons()
    staged = vehicles.select(
        *vehicles.columns,
        reasons.alias("reasons"),
    ).withColumn("status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("quarantined")))
    staged.write.mode("errorifexists").partitionBy("status").parquet(out_dir)
    written = vehicles.sparkSession.read.parquet(out_dir)
    return written.select("row_id", "status", "reasons")


def vehicle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and the quarantine (with reasons); return each row's verdict."""
    out = job_folder(spark, "vehicle_validation") + "/validated"
    return validate_vehicles(tables.vehicle_rows(spark, data_dir), out)


def scaling_stats(vehicles: DataFrame) -> DataFrame:
    """Count, mean, population deviation, min and max of each feature and the label over trainable rows."""
    cols = list(FEATURES) + [LABEL]
    rows = vehicles.filter(fx.trainable()).select(
        *[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]
    )
    aggs = []
    for i in range(len(cols)):
        c = F.col(f"c{i}")
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(c).alias(f"mean{i}"),
            F.stddev_pop(c).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = rows.agg(*aggs)
    long = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("position"),
                        F.lit(name).alias("feature"),
                        F.col(f"n{i}").alias("n"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"sd{i}").alias("stddev"),
                        F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"),
                    )
                    for i, name in enumerate(cols)
                ]
            )
        ).alias("s")
    )
    return long.select("s.*")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature count, mean, population deviation and range over trainable rows."""
    return scaling_stats(tables.vehicle_rows(spark, data_dir))


# ------------------------------------------------------------- model error


def rank_batches(vehicles: DataFrame, batch_size: int = MESSAGE_SIZE, bucket_rows: int = 250_000) -> DataFrame:
    """Add ``rank`` (0-based position by row_id) and ``batch`` = rank div batch_size."""
    ranked = add_positions(vehicles, key="row_id", order=["row_id"], counters={"rank": None}, bucket_rows=bucket_rows)
    return ranked.withColumn("batch", F.floor(F.col("rank") / F.lit(batch_size)).cast("long"))


def rmse_per_batch(
    vehicles: DataFrame,
    weights: Sequence[float] = FIXED_WEIGHTS,
    intercept: float = FIXED_INTERCEPT,
    batch_size: int = MESSAGE_SIZE,
) -> DataFrame:
    """Fixed model's RMSE on each batch of ``batch_size`` source rows (batches cut before exclusion)."""
    model = LinearModel(tuple(weights), float(intercept))
    pruned = vehicles.select("row_id", *RECORD_FIELDS)
    ranked = rank_batches(pruned, batch_size)
    err = predict(model, _feature_values()) - F.col(LABEL)
    return (
        ranked.filter(fx.trainable())
        .groupBy("batch")
        .agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"))
    )


def batch_rmse(spark: SparkSession, data_dir: str, weights: Sequence[float] = FIXED_WEIGHTS, intercept: float = FIXED_INTERCEPT) -> DataFrame:
    """RMSE of a fixed model on each batch of 200 source rows."""
    return rmse_per_batch(tables.vehicle_rows(spark, data_dir), weights, intercept)


def predict_rows(vehicles: DataFrame, model: LinearModel) -> DataFrame:
    """Prediction and error for every source row (null prediction for unusable features)."""
    pred = predict_when_finite(model, [F.col(c) for c in NUMERIC_FEATURES], [F.col(c) for c in FLAG_FEATURES])
    return vehicles.select(
        "row_id",
        pred.alias("prediction"),
        F.col(LABEL).alias("label"),
    ).withColumn("error", F.col("prediction") - F.col("label"))


def linear_predict(spark: SparkSession, data_dir: str, seq: int | None = None) -> DataFrame:
    """Prediction, label and error for every source row with one model version."""
    versions = tables.model_versions(spark, data_dir)
    model = latest_usable(versions) if seq is None else version_by_seq(versions, seq)
    return predict_rows(tables.vehicle_rows(spark, data_dir), model)


def _scored_trainable(vehicles: DataFrame, model: LinearModel) -> DataFrame:
    err = predict(model, _feature_values()) - F.col(LABEL)
    return vehicles.filter(fx.trainable()).select("*", err.alias("err"))


def rmse_by_fuel(vehicles: DataFrame, model: LinearModel) -> DataFrame:
    """Error of a fixed model per fuel class over trainable rows."""
    scored = _scored_trainable(vehicles, model)
    return scored.groupBy(fx.fuel_class().alias("fuel")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("mean_error"),
        F.lit(model.seq).cast("long").alias("model_seq"),
    )


def rmse_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the current model per fuel type."""
    model = latest_usable(tables.model_versions(spark, data_dir))
    return rmse_by_fuel(tables.vehicle_rows(spark, data_dir), model)


def error_by_model_key(vehicles: DataFrame, model: LinearModel) -> DataFrame:
    """Error per vehicle model key.

    The grouping is heavily skewed; every aggregate is algebraic, so each
    task pre-aggregates its share of a hot key before the shuffle and the
    final merge per key is a handful of partial rows.
    """
    scored = _scored_trainable(vehicles, model)
    return scored.groupBy("model_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("mean_error"),
        F.max(F.abs("err")).alias("max_abs_error"),
    )


def error_by_vehicle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the current model per vehicle model key (a skewed grouping)."""
    model = latest_usable(tables.model_versions(spark, data_dir))
    return error_by_model_key(tables.vehicle_rows(spark, data_dir), model)


def abs_error_quantiles(vehicles: DataFrame, model: LinearModel, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of |error| per fuel class.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so it
    aggregates partially in every task; with ``accuracy`` = 10,000 each value
    is an observed error whose rank is within n / 10,000 of the target.
    """
    scored = _scored_trainable(vehicles, model)
    q = F.percentile_approx(F.abs("err"), [0.5, 0.9, 0.99], accuracy)
    return (
        scored.groupBy(fx.fuel_class().alias("fuel"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("fuel", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the current model's absolute error per fuel type."""
    model = latest_usable(tables.model_versions(spark, data_dir))
    return abs_error_quantiles(tables.vehicle_rows(spark, data_dir), model)


# ----------------------------------------------------- every version at once

_VERSION_ERRORS = T.StructType(
    [
        T.StructField("vidx", T.IntegerType()),
        T.StructField("n", T.LongType()),
        T.StructField("sse", T.DoubleType()),
        T.StructField("sae", T.DoubleType()),
    ]
)

# Versions whose model matrix is shipped to every task; a model row is a few
# hundred bytes, so this bounds the closure at a few megabytes.
MAX_VERSIONS_INLINE = 20_000


def compare_versions(vehicles: DataFrame, versions: DataFrame) -> DataFrame:
    """RMSE and MAE of every usable version over all trainable rows.

    Usable versions (model-sized rows) are taken in chunks of at most
    ``MAX_VERSIONS_INLINE``; each chunk's weight matrix is shipped with the
    task, every partition scores its rows against all versions of the chunk
    with one matrix product and emits only per-version partial sums, and a
    small aggregation combines them.  One scan per chunk.
    """
    usable = usable_versions(versions).select("seq", "run_id", "batch", "weights", "intercept", "means", "scales")
    metas = usable.orderBy("seq").collect()
    parts = [
        _compare_chunk(vehicles, metas[i : i + MAX_VERSIONS_INLINE])
        for i in range(0, max(len(metas), 1), MAX_VERSIONS_INLINE)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _compare_chunk(vehicles: DataFrame, meta: list) -> DataFrame:
    spark = vehicles.sparkSession
    ship_package(spark)
    d = len(FEATURES)
    weights = np.zeros((len(meta), d))
    intercepts = np.zeros(len(meta))
    means = np.zeros((len(meta), d))
    scales = np.ones((len(meta), d))
    for i, r in enumerate(meta):
        if len(r["weights"]) != d:
            raise ValueError(f"version {r['seq']} has {len(r['weights'])} weights, expected {d}")
        weights[i] = r["weights"]
        intercepts[i] = r["intercept"]
        if r["means"] is not None and r["scales"] is not None:
            means[i] = r["means"]
            scales[i] = r["scales"]

    rows = spread(
        vehicles.filter(fx.trainable()).select(
            *[c.alias(f"x{i}") for i, c in enumerate(_feature_values())], F.col(LABEL).alias("y")
        )
    )

    # Standardisation folded into raw-unit weights: w / s and b - sum(w * m / s).
    raw_w = weights / scales
    raw_b = intercepts - (weights * means / scales).sum(axis=1)
    chunk = 4096

    def score(batches):
        sse = np.zeros(len(meta))
        sae = np.zeros(len(meta))
        n = 0
        for pdf in batches:
            x_all = pdf[[f"x{i}" for i in range(d)]].to_numpy(dtype=float)
            y_all = pdf["y"].to_numpy(dtype=float)
            for start in range(0, len(y_all), chunk):
                x = x_all[start : start + chunk]
                y = y_all[start : start + chunk]
                err = x @ raw_w.T + raw_b[None, :] - y[:, None]
                sse += (err * err).sum(axis=0)
                sae += np.abs(err).sum(axis=0)
                n += len(y)
        yield pd.DataFrame({"vidx": np.arange(len(meta), dtype=np.int32), "n": n, "sse": sse, "sae": sae})

    partial = rows.mapInPandas(score, _VERSION_ERRORS)
    totals = partial.groupBy("vidx").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"), F.sum("sae").alias("sae"))
    meta_df = spark.createDataFrame(
        [(i, r["seq"], r["run_id"], r["batch"]) for i, r in enumerate(meta)],
        "vidx int, seq long, run_id string, batch long",
    )
    return totals.join(F.broadcast(meta_df), "vidx").select(
        "seq",
        "run_id",
        "batch",
        "n",
        F.when(F.col("n") > 0, F.sqrt(F.col("sse") / F.col("n"))).alias("rmse"),
        F.when(F.col("n") > 0, F.col("sae") / F.col("n")).alias("mae"),
    )


def version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and MAE of every usable model version over the whole source table."""
    return compare_versions(tables.vehicle_rows(spark, data_dir), tables.model_versions(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)
# Each constant states what one job returns, over the tables as views.

_FINITE_ROW = """
    isfinite(Engine_Size) AND isfinite(Cylinders) AND isfinite(Fuel_Consumption_City)
    AND isfinite(Fuel_Consumption_Hwy) AND isfinite(Fuel_Consumption_Comb) AND isfinite(CO2_Emissions)
    AND Fuel_Type_D IS NOT NULL AND Fuel_Type_E IS NOT NULL AND Fuel_Type_N IS NOT NULL
    AND Fuel_Type_X IS NOT NULL AND Fuel_Type_Z IS NOT NULL"""

_LATEST_MODEL = """
    (SELECT * FROM model_versions WHERE committed AND weights IS NOT NULL ORDER BY seq DESC LIMIT 1)"""


def _x(i: int, name: str, std: bool) -> str:
    v = f"CAST({name} AS DOUBLE)"
    return f"((({v}) - m.means[{i}]) / m.scales[{i}])" if std else v


def _prediction_sql(alias: str = "m") -> str:
    names = ["Engine_Size", "Cylinders", "Fuel_Consumption_City", "Fuel_Consumption_Hwy", "Fuel_Consumption_Comb",
             "Fuel_Type_D", "Fuel_Type_E", "Fuel_Type_N", "Fuel_Type_X", "Fuel_Type_Z"]
    raw = " + ".join(f"m.weights[{i + 1}] * {_x(i + 1, n, False)}" for i, n in enumerate(names))
    std = " + ".join(f"m.weights[{i + 1}] * {_x(i + 1, n, True)}" for i, n in enumerate(names))
    return f"(CASE WHEN m.means IS NULL OR m.scales IS NULL THEN {raw} ELSE {std} END + m.intercept)"


KEEP_PRESENT_FEATURES_SQL = """
SELECT row_id, Engine_Size, Cylinders, Fuel_Consumption_City, Fuel_Consumption_Hwy, Fuel_Consumption_Comb,
       CO2_Emissions, Fuel_Type_D, Fuel_Type_E, Fuel_Type_N, Fuel_Type_X, Fuel_Type_Z
FROM vehicle_rows
WHERE Engine_Size IS NOT NULL AND Cylinders IS NOT NULL AND Fuel_Consumption_City IS NOT NULL
  AND Fuel_Consumption_Hwy IS NOT NULL AND Fuel_Consumption_Comb IS NOT NULL AND Fuel_Type_D IS NOT NULL
  AND Fuel_Type_E IS NOT NULL AND Fuel_Type_N IS NOT NULL AND Fuel_Type_X IS NOT NULL AND Fuel_Type_Z IS NOT NULL
"""

EXCLUSION_COUNTS_SQL = """
WITH c AS (
  SELECT CASE
    WHEN Engine_Size IS NULL OR Cylinders IS NULL OR Fuel_Consumption_City IS NULL OR Fuel_Consumption_Hwy IS NULL
      OR Fuel_Consumption_Comb IS NULL OR Fuel_Type_D IS NULL OR Fuel_Type_E IS NULL OR Fuel_Type_N IS NULL
      OR Fuel_Type_X IS NULL OR Fuel_Type_Z IS NULL THEN 'null_feature'
    WHEN NOT (isfinite(Engine_Size) AND isfinite(Cylinders) AND isfinite(Fuel_Consumption_City)
      AND isfinite(Fuel_Consumption_Hwy) AND isfinite(Fuel_Consumption_Comb)) THEN 'nonfinite_feature'
    WHEN CO2_Emissions IS NULL THEN 'null_label'
    WHEN NOT isfinite(CO2_Emissions) THEN 'nonfinite_label'
    ELSE 'trainable' END AS class
  FROM vehicle_rows)
SELECT class, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM c GROUP BY class
"""

FUEL_FLAG_AUDIT_SQL = """
SELECT row_id,
       CAST(Fuel_Type_D AS INT) + CAST(Fuel_Type_E AS INT) + CAST(Fuel_Type_N AS INT)
         + CAST(Fuel_Type_X AS INT) + CAST(Fuel_Type_Z AS INT) AS flags_set,
       concat(CASE WHEN Fuel_Type_D THEN 'D' ELSE '' END, CASE WHEN Fuel_Type_E THEN 'E' ELSE '' END,
              CASE WHEN Fuel_Type_N THEN 'N' ELSE '' END, CASE WHEN Fuel_Type_X THEN 'X' ELSE '' END,
              CASE WHEN Fuel_Type_Z THEN 'Z' ELSE '' END) AS fuels
FROM vehicle_rows
WHERE Fuel_Type_D IS NOT NULL AND Fuel_Type_E IS NOT NULL AND Fuel_Type_N IS NOT NULL
  AND Fuel_Type_X IS NOT NULL AND Fuel_Type_Z IS NOT NULL
  AND CAST(Fuel_Type_D AS INT) + CAST(Fuel_Type_E AS INT) + CAST(Fuel_Type_N AS INT)
      + CAST(Fuel_Type_X AS INT) + CAST(Fuel_Type_Z AS INT) <> 1
"""

DUPLICATE_VEHICLES_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, list(row_id ORDER BY row_id) AS row_ids
FROM vehicle_rows
GROUP BY model_key, Engine_Size, Cylinders, Fuel_Consumption_City, Fuel_Consumption_Hwy, Fuel_Consumption_Comb,
         CO2_Emissions, Fuel_Type_D, Fuel_Type_E, Fuel_Type_N, Fuel_Type_X, Fuel_Type_Z
HAVING count(*) >= 2
"""

RMSE_PER_BATCH_SQL = f"""
WITH r AS (SELECT *, (row_number() OVER (ORDER BY row_id) - 1) // 200 AS batch FROM vehicle_rows)
SELECT batch, count(*) AS n,
  sqrt(avg(power(5 + Engine_Size + 0.5 * Cylinders + 6 * Fuel_Consumption_City + 5 * Fuel_Consumption_Hwy
      + 10 * Fuel_Consumption_Comb + 50 * CAST(Fuel_Type_D AS DOUBLE) - 65 * CAST(Fuel_Type_E AS DOUBLE)
      - 35 * CAST(Fuel_Type_N AS DOUBLE) + 10 * CAST(Fuel_Type_X AS DOUBLE) + 10 * CAST(Fuel_Type_Z AS DOUBLE)
      - CO2_Emissions, 2))) AS rmse
FROM r WHERE {_FINITE_ROW}
GROUP BY batch
"""

SCALING_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT {i} AS position, '{name}' AS feature, count(*) AS n, avg(CAST({name} AS DOUBLE)) AS mean,
       stddev_pop(CAST({name} AS DOUBLE)) AS stddev, min(CAST({name} AS DOUBLE)) AS min, max(CAST({name} AS DOUBLE)) AS max
FROM vehicle_rows WHERE {_FINITE_ROW}"""
    for i, name in enumerate(FEATURES + [LABEL])
)

LINEAR_PREDICT_SQL = f"""
SELECT v.row_id,
  CASE WHEN isfinite(Engine_Size) AND isfinite(Cylinders) AND isfinite(Fuel_Consumption_City)
        AND isfinite(Fuel_Consumption_Hwy) AND isfinite(Fuel_Consumption_Comb) AND Fuel_Type_D IS NOT NULL
        AND Fuel_Type_E IS NOT NULL AND Fuel_Type_N IS NOT NULL AND Fuel_Type_X IS NOT NULL
        AND Fuel_Type_Z IS NOT NULL THEN {_prediction_sql()} END AS prediction,
  CO2_Emissions AS label,
  CASE WHEN isfinite(Engine_Size) AND isfinite(Cylinders) AND isfinite(Fuel_Consumption_City)
        AND isfinite(Fuel_Consumption_Hwy) AND isfinite(Fuel_Consumption_Comb) AND Fuel_Type_D IS NOT NULL
        AND Fuel_Type_E IS NOT NULL AND Fuel_Type_N IS NOT NULL AND Fuel_Type_X IS NOT NULL
        AND Fuel_Type_Z IS NOT NULL THEN {_prediction_sql()} END - CO2_Emissions AS error
FROM vehicle_rows v, {_LATEST_MODEL} m
"""

_FUEL_SQL = """CASE CAST(Fuel_Type_D AS INT) + CAST(Fuel_Type_E AS INT) + CAST(Fuel_Type_N AS INT)
       + CAST(Fuel_Type_X AS INT) + CAST(Fuel_Type_Z AS INT)
     WHEN 0 THEN 'none'
     WHEN 1 THEN CASE WHEN Fuel_Type_D THEN 'D' WHEN Fuel_Type_E THEN 'E' WHEN Fuel_Type_N THEN 'N'
                      WHEN Fuel_Type_X THEN 'X' ELSE 'Z' END
     ELSE 'multi' END"""

RMSE_BY_FUEL_SQL = f"""
WITH s AS (SELECT {_FUEL_SQL} AS fuel, {_prediction_sql()} - CO2_Emissions AS err, m.seq AS model_seq
           FROM vehicle_rows v, {_LATEST_MODEL} m WHERE {_FINITE_ROW})
SELECT fuel, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(err) AS mean_error, any_value(model_seq) AS model_seq
FROM s GROUP BY fuel
"""

ERROR_BY_MODEL_KEY_SQL = f"""
WITH s AS (SELECT model_key, {_prediction_sql()} - CO2_Emissions AS err
           FROM vehicle_rows v, {_LATEST_MODEL} m WHERE {_FINITE_ROW})
SELECT model_key, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(err) AS mean_error, max(abs(err)) AS max_abs_error
FROM s GROUP BY model_key
"""

COMPARE_VERSIONS_SQL = f"""
WITH m AS (SELECT * FROM model_versions WHERE committed AND weights IS NOT NULL),
s AS (SELECT m.seq, m.run_id, m.batch, {_prediction_sql()} - CO2_Emissions AS err
      FROM vehicle_rows v, m WHERE {_FINITE_ROW})
SELECT seq, run_id, batch, count(*) AS n, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae
FROM s GROUP BY seq, run_id, batch
"""

VALIDATE_VEHICLES_SQL = """
WITH r AS (
  SELECT row_id, list_filter([
    CASE WHEN Engine_Size IS NULL OR Cylinders IS NULL OR Fuel_Consumption_City IS NULL OR Fuel_Consumption_Hwy IS NULL
      OR Fuel_Consumption_Comb IS NULL OR Fuel_Type_D IS NULL OR Fuel_Type_E IS NULL OR Fuel_Type_N IS NULL
      OR Fuel_Type_X IS NULL OR Fuel_Type_Z IS NULL THEN 'null_feature' END,
    CASE WHEN NOT isfinite(Engine_Size) OR NOT isfinite(Cylinders) OR NOT isfinite(Fuel_Consumption_City)
      OR NOT isfinite(Fuel_Consumption_Hwy) OR NOT isfinite(Fuel_Consumption_Comb) THEN 'nonfinite_feature' END,
    CASE WHEN CO2_Emissions IS NULL THEN 'null_label' END,
    CASE WHEN NOT isfinite(CO2_Emissions) THEN 'nonfinite_label' END], lambda x: x IS NOT NULL) AS reasons
  FROM vehicle_rows)
SELECT row_id, CASE WHEN len(reasons) = 0 THEN 'clean' ELSE 'quarantined' END AS status, reasons FROM r
"""

TRAINING_EXAMPLES_SQL = f"""
SELECT row_id,
       [Engine_Size, Cylinders, Fuel_Consumption_City, Fuel_Consumption_Hwy, Fuel_Consumption_Comb,
        CAST(Fuel_Type_D AS DOUBLE), CAST(Fuel_Type_E AS DOUBLE), CAST(Fuel_Type_N AS DOUBLE),
        CAST(Fuel_Type_X AS DOUBLE), CAST(Fuel_Type_Z AS DOUBLE)] AS features,
       CO2_Emissions AS label
FROM vehicle_rows WHERE {_FINITE_ROW}
"""
