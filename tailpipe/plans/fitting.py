"""The best models for the source table, linear or with a line per fuel, and the best settings to learn one online."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.operators.sgd import Settings, StartModel, trial_errors
from tailpipe.plans.training import X_COLS, ordered_rows
from tailpipe.schema import FEATURES, FUEL_LETTERS, LABEL, NUMERIC_FEATURES
from tailpipe.session import job_folder, passing_tables, ship_package, write_once
from tailpipe.sources import tables
from tailpipe.sources.files import FileStore

#: Triangular factors that one task or the Spark driver merges.
MERGED_AT_ONCE = 1_000
FACTOR = "part long, n long, low double, high double, factor array<double>"

ETA0S, POWERS, ALPHAS = (0.01, 0.003, 0.001, 0.0003), (0.25, 0.5), (1e-4,)


def _triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor R of a QR decomposition, whose products with itself equal those of the rows."""
    width = rows.shape[1]
    return np.linalg.qr(np.concatenate([rows, np.zeros((max(0, width - len(rows)), width))]), mode="r")


def _merged(parts: Iterator[tuple[int, float, float, list[float]]], width: int) -> tuple[int, float, float, np.ndarray]:
    n, low, high, factors = 0, math.inf, -math.inf, [np.zeros((0, width))]
    for count, least, most, factor in parts:
        n, low, high = n + count, min(low, least), max(high, most)
        factors.append(np.reshape(factor, (width, width)))
    return n, low, high, _triangle(np.concatenate(factors))


def triangular_factors(rows: DataFrame, width: int) -> DataFrame:
    """One triangular factor for each partition of rows with ``values`` (an array of ``width`` numbers)."""
    ship_package(rows.sparkSession)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, low, high, factor = 0, math.inf, -math.inf, np.zeros((0, width))
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch["values"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            n, low, high = n + len(values), min(low, values[:, -1].min()), max(high, values[:, -1].max())
            factor = _triangle(np.concatenate([factor, values]))
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "low": [low], "high": [high], "factor": [factor.ravel().tolist()]})

    found = rows.select("values").mapInArrow(reduce, FACTOR.removeprefix("part long, "))
    return found.select(F.monotonically_increasing_id().alias("part"), "*")


def merge_factors(factors: DataFrame, width: int) -> tuple[int, float, float, np.ndarray]:
    """Number of rows, least and largest last value, and the one triangular factor of all rows.

    Factors are merged in groups until few enough are left for the driver.
    """

    def merge(table: pa.Table) -> pa.Table:
        parts = zip(*(table[c].to_pylist() for c in ("n", "low", "high", "factor")), strict=True)
        n, low, high, factor = _merged(parts, width)
        return pa.table({"part": table["part"][:1], "n": [n], "low": [low], "high": [high], "factor": [factor.ravel().tolist()]})

    factors = factors.checkpoint()
    count = factors.count()
    while count > MERGED_AT_ONCE:
        groups = -(-count // MERGED_AT_ONCE)
        grouped = factors.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(groups)))
        factors = grouped.groupBy("part").applyInArrow(merge, FACTOR).checkpoint()
        count = factors.count()
    return _merged(((r["n"], r["low"], r["high"], r["factor"]) for r in factors.collect()), width)


def _least_squares(factor: np.ndarray, cost: np.ndarray | float = 1.0) -> np.ndarray:
    """Weights of all columns but the last, which they are to give.

    Of several best solutions it is the smallest, by weights that are scaled and times their ``cost``.
    """
    known = factor[:, :-1]
    scale = np.linalg.norm(known, axis=0) * cost
    scale[scale == 0] = 1
    return np.linalg.lstsq(known / scale, factor[:, -1], rcond=1e-12)[0] / scale


def fit_least_squares(vehicles: DataFrame) -> DataFrame:
    """Weights and intercept with the least mean squared error over all trainable rows.

    Every partition reduces its rows to a triangular factor, which is exact to
    rounding and keeps the precision that sums of products would lose.  Of
    several best solutions, as when flags depend on each other, the one with
    the smallest scaled weights is returned.  One row: ``n``, ``weights``,
    ``intercept``, ``rmse`` and ``r2``; without rows all but ``n`` are null.
    """
    columns = [F.lit(1.0), *fx.feature_columns(), F.col(LABEL)]
    width = len(columns)
    rows = vehicles.filter(fx.trainable()).select(F.array(*columns).alias("values"))
    n, low, high, factor = merge_factors(triangular_factors(rows, width), width)
    schema = "n long, weights array<double>, intercept double, rmse double, r2 double"
    if not n:
        return vehicles.sparkSession.createDataFrame([(0, None, None, None, None)], schema)
    known, label = factor[:, :-1], factor[:, -1]
    solution = _least_squares(factor)
    rmse = float(np.linalg.norm(known @ solution - label) / math.sqrt(n))
    # The first column is constant, so the label's other components are its deviations from the mean.
    variance = float(label[1:] @ label[1:]) / n
    r2 = 1 - rmse**2 / variance if high > low else None
    return vehicles.sparkSession.createDataFrame([(n, solution[1:].tolist(), float(solution[0]), rmse, r2)], schema)


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best possible linear model over the source table, a yardstick for models trained online."""
    return fit_least_squares(tables.vehicle_rows(spark, data_dir))


def compare_settings(vehicles: DataFrame, trials: Sequence[Settings]) -> DataFrame:
    """Error of online models trained from zero with different settings, each row predicted before its batch is learned.

    The rows are put in order and read once.  Every batch becomes one affine map
    per setting, and the maps of each setting are chained apart from the
    others; so one that diverges has a null ``rmse`` and leaves the rest alone.
    """
    trials = sorted(set(trials), key=lambda s: (s.eta0, s.power_t, s.alpha))
    spark = vehicles.sparkSession
    with passing_tables(spark, "compare_settings") as write:
        found = trial_errors(ordered_rows(vehicles), X_COLS, "y", StartModel.zeros(len(FEATURES)), trials, write)
        errors = found.groupBy("series").agg(
            F.sum("n").alias("n"), F.sqrt(F.sum("sse") / F.sum("n")).alias("error"), F.min("finite").alias("finite")
        )
        errors = write_once(errors, "compare_settings")
    names = spark.createDataFrame([(i, s.eta0, s.power_t, s.alpha) for i, s in enumerate(trials)], "series long, eta0 double, power_t double, alpha double")
    rmse = F.when(F.col("finite") & fx.is_finite("error"), F.col("error"))
    found = names.join(F.broadcast(errors), "series", "left").select("*", rmse.alias("rmse"))
    # One row per setting, so this window is small.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("rmse").asc_nulls_last(), "eta0", "power_t", "alpha")
    best = (F.row_number().over(order) == 1) & F.col("rmse").isNotNull()
    return found.select("eta0", "power_t", "alpha", F.coalesce("n", F.lit(0)).alias("n"), "rmse", best.alias("best"))


def tune_learning_settings(
    spark: SparkSession,
    data_dir: str,
    eta0: Sequence[float] = ETA0S,
    power_t: Sequence[float] = POWERS,
    alpha: Sequence[float] = ALPHAS,
) -> DataFrame:
    """Train under every combination of learning settings over the source table, and mark the best one."""
    return compare_settings(tables.vehicle_rows(spark, data_dir), [Settings(*s) for s in product(eta0, power_t, alpha)])


# ------------------------------------------------------- one line for each fuel

#: Leading hex digits of a model key's MD5 digest whose vehicles are held out.
HELD_OUT_DIGITS = ["0", "1", "2"]
FUEL_CLASSES = [*FUEL_LETTERS, "none", "multi"]
#: What a weight of one fuel's own part counts against one that all fuels share.
OWN_PART_COST = 1_000.0
FUEL_MODEL = "fuel string, weights array<double>, intercept double"


def held_out() -> Column:
    """Whether a row's vehicle model is kept for testing; rows without a model key train."""
    return F.coalesce(F.substring(F.md5(F.col("model_key")), 1, 1).isin(HELD_OUT_DIGITS), F.lit(False))


def fit_by_fuel(vehicles: DataFrame) -> DataFrame:
    """A line of its own for each fuel, by least squares over all trainable rows.

    Measurements weigh differently for each fuel, which one linear model cannot
    learn.  Every row enters a part that all fuels share and the part of its own
    fuel.  Of all best solutions the one with the smallest own parts is taken, so
    a fuel with few rows or none follows the others.  One row per fuel, and for
    rows with no fuel flag or several; none if there is nothing to train on.
    """
    measured = [F.lit(1.0), *(F.col(c) for c in NUMERIC_FEATURES)]
    of_fuel = [F.when(fx.fuel_class() == fuel, v).otherwise(0.0) for fuel in FUEL_CLASSES for v in measured]
    size, width = len(measured), len(measured) * (len(FUEL_CLASSES) + 1) + 1
    rows = vehicles.filter(fx.trainable()).select(F.array(*measured, *of_fuel, F.col(LABEL)).alias("values"))
    n, _, _, factor = merge_factors(triangular_factors(rows, width), width)
    if not n:
        return vehicles.sparkSession.createDataFrame([], FUEL_MODEL)
    cost = np.where(np.arange(width - 1) < size, 1.0, OWN_PART_COST)
    parts = _least_squares(factor, cost).reshape(-1, size)
    lines = [(fuel, parts[0] + own) for fuel, own in zip(FUEL_CLASSES, parts[1:], strict=True)]
    return vehicles.sparkSession.createDataFrame([(fuel, w[1:].tolist(), float(w[0])) for fuel, w in lines], FUEL_MODEL)


def predict_by_fuel(vehicles: DataFrame, model: DataFrame) -> DataFrame:
    """The rows with the ``prediction`` of their fuel's line; null without a model."""
    terms = [F.get("weights", F.lit(i)) * F.col(c) for i, c in enumerate(NUMERIC_FEATURES)]
    # The model has one row per fuel.
    joined = vehicles.withColumn("fuel", fx.fuel_class()).join(F.broadcast(model), "fuel", "left")
    return joined.withColumn("prediction", sum(terms, F.col("intercept"))).drop("fuel", "weights", "intercept")


def train_nonlinear_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Learn a line per fuel, save it, and predict the vehicle models that it has not seen.

    With a ``model_dir`` that holds a saved model, that one predicts and nothing is trained.
    """
    path = f"{model_dir or job_folder(spark, 'train_nonlinear_model')}/model"
    vehicles = tables.vehicle_rows(spark, data_dir)
    if not FileStore(spark).exists(f"{path}/_SUCCESS"):
        fit_by_fuel(vehicles.filter(~held_out())).coalesce(1).write.parquet(path)
    unseen = vehicles.filter(fx.trainable() & held_out())
    found = predict_by_fuel(unseen, spark.read.schema(FUEL_MODEL).parquet(path))
    return found.select("row_id", F.col(LABEL).alias("label"), "prediction")
