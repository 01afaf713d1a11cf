"""Retraining from zero, and the choice whether the new model takes over."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes
from tailpipe.operators.models import LinearModel, usable_versions
from tailpipe.operators.positions import add_positions
from tailpipe.operators.scoring import predict
from tailpipe.operators.sgd import Settings, StartModel, prefix_scan, unit_maps
from tailpipe.plans.messages import POSITION
from tailpipe.schema import FEATURES, LABEL, MODEL_VERSION_SCHEMA
from tailpipe.session import job_folder, write_once
from tailpipe.sources import tables
from tailpipe.sources.files import FileStore
from tailpipe.streaming.trainer import decoded_units


def _statistics(units: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each feature over all examples; a deviation of 0 becomes 1."""
    width = len(FEATURES) + 1
    starts = F.sequence(F.lit(0), F.col("n_trained") - 1)
    rows = units.filter("n_trained > 0").select(F.explode(F.transform(starts, lambda i: F.slice("examples", (i * width + 1).cast("int"), width))).alias("x"))
    values = [F.get("x", F.lit(i)) for i in range(len(FEATURES))]
    found = rows.agg(*[F.avg(v) for v in values], *[F.stddev_pop(v) for v in values]).first()
    return list(found[: len(FEATURES)]), [s or 1.0 for s in found[len(FEATURES) :]]


def train_on_feed(messages: DataFrame, settings: Settings = Settings()) -> tuple[LinearModel | None, int, int]:
    """One pass from zero over all messages in order, on features standardised over the whole feed.

    Returns the model and the numbers of records trained on and left out.  There
    is no model without trainable records, or if its weights do not stay finite.
    """
    width = len(FEATURES)
    units = write_once(decoded_units(messages, POSITION, decode_bytes("value")), "retraining")
    n, excluded = units.agg(F.sum("n_trained"), F.sum("n_excluded")).first()
    if not n:
        return None, 0, excluded or 0
    means, scales = _statistics(units)
    start = StartModel.zeros(width)
    numbered = add_positions(
        units, key="offset", order=POSITION, group=POSITION[:2], counters={"batch": None}, sums={"tau": F.col("n_trained")}
    )
    maps = unit_maps(numbered, width, start, settings, means, scales).filter("n > 0").withColumnRenamed("batch", "idx").checkpoint()
    theta = prefix_scan(maps, start.theta(), width + 2).agg(F.max_by("theta_out", "idx")).first()[0]
    if not all(map(math.isfinite, theta)):
        return None, n, excluded
    return LinearModel(tuple(theta[:width]), theta[width], t=n + 1, means=tuple(means), scales=tuple(scales)), n, excluded


def _rmse(model: LinearModel | None) -> Column:
    if model is None:
        return F.lit(None).cast("double")
    error = predict(model, fx.feature_columns()) - F.col(LABEL)
    found = F.sqrt(F.avg(error * error))
    return F.when(fx.is_finite(found), found)


def release_if_better(messages: DataFrame, versions: DataFrame, vehicles: DataFrame, released_dir: str) -> DataFrame:
    """Train a new model on the whole feed and put it in service if it predicts the vehicles better.

    In service is the usable version with the highest seq, of the model table or
    of those in ``released_dir``, where a model that takes over is appended.  One
    row: ``serving_seq``, the number of vehicles predicted ``n``, both errors
    (null without a finite one), and whether the new model was ``released``.
    """
    spark = messages.sparkSession
    columns = MODEL_VERSION_SCHEMA.fieldNames()
    known = versions.select(*columns)
    if FileStore(spark).exists(f"{released_dir}/_SUCCESS"):
        known = known.unionByName(spark.read.schema(MODEL_VERSION_SCHEMA).parquet(released_dir))
    top = usable_versions(known).orderBy(F.desc("seq")).first()
    serving = LinearModel.from_row(top) if top else None
    settings = Settings()
    candidate, trained, excluded = train_on_feed(messages, settings)
    n, before, after = vehicles.filter(fx.trainable()).agg(F.count("*"), _rmse(serving), _rmse(candidate)).first()
    released = after is not None and (before is None or after < before)
    if released:
        seq = known.agg(F.coalesce(F.max("seq"), F.lit(-1))).first()[0] + 1
        model = [list(candidate.weights), candidate.intercept, candidate.t, settings.eta0, settings.power_t, settings.alpha]
        row = [seq, str(uuid.uuid4()), 0, FEATURES, *model, list(candidate.means), list(candidate.scales), trained, excluded, before, after, True, None]
        saved = spark.createDataFrame([tuple(row)], MODEL_VERSION_SCHEMA).withColumn("committed_at", F.current_timestamp())
        saved.coalesce(1).write.mode("append").parquet(released_dir)
    result = (serving.seq if serving else None, n, before, after, released)
    return spark.createDataFrame([result], "serving_seq long, n long, serving_rmse double, candidate_rmse double, released boolean")


def retrain_and_release(spark: SparkSession, data_dir: str, released_dir: str | None = None) -> DataFrame:
    """Retrain from zero on the whole retained feed; the model takes over only if it predicts the source table better."""
    out = released_dir or f"{job_folder(spark, 'retrain_and_release')}/model_versions"
    feed, versions = tables.feed_messages(spark, data_dir), tables.model_versions(spark, data_dir)
    return release_if_better(feed, versions, tables.vehicle_rows(spark, data_dir), out)
