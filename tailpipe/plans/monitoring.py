"""Drift monitoring over the broker feed: how inputs and model error move day by day.

Both jobs read every message, decode its records and aggregate by the UTC
day of the producer timestamp; all aggregates are partial, so a busy day or
partition is pre-aggregated in each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes
from tailpipe.operators.models import LinearModel, latest_usable
from tailpipe.operators.scoring import predict
from tailpipe.plans.messages import explode_records
from tailpipe.schema import FEATURES, LABEL
from tailpipe.sources import tables


def dated_records(messages: DataFrame) -> DataFrame:
    """Decoded records with the UTC day of their message's producer timestamp."""
    return explode_records(
        messages.withColumn("day", F.to_date("timestamp")), ["day", "topic", "partition", "offset"], decode_bytes("value")
    )


def daily_feature_stats(messages: DataFrame) -> DataFrame:
    """Per day and feature (and the label): trainable records, mean, population deviation, min and max."""
    cols = list(FEATURES) + [LABEL]
    rows = dated_records(messages).filter(fx.trainable())
    long = rows.select(
        "day",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)])
        ).alias("f"),
    ).select("day", "f.*")
    return long.groupBy("day", "position", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def feature_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feature statistics of trainable feed records."""
    return daily_feature_stats(tables.feed_messages(spark, data_dir))


def daily_model_error(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per day: trainable records, RMSE, mean error and mean absolute error of a fixed model."""
    rows = dated_records(messages).filter(fx.trainable())
    err = predict(model, fx.feature_columns()) - F.col(LABEL)
    return rows.select("day", err.alias("err")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"),
        F.avg("err").alias("mean_error"),
        F.avg(F.abs("err")).alias("mae"),
        F.lit(model.seq).cast("long").alias("model_seq"),
    )


def feed_error_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily error of the current model on trainable feed records."""
    model = latest_usable(tables.model_versions(spark, data_dir))
    return daily_model_error(tables.feed_messages(spark, data_dir), model)


def drift_against_model(messages: DataFrame, versions: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per day and feature: how far the day's mean sits from the training mean, in training deviations.

    The reference is the latest committed version that stores means and
    scales (a standardised model).  z = (day mean - model mean) / model
    scale; ``alert`` marks |z| above ``threshold``.  No standardised version
    gives no rows.
    """
    std = versions.filter(F.col("committed") & F.col("means").isNotNull() & F.col("scales").isNotNull())
    top = std.orderBy(F.col("seq").desc()).select("seq", "means", "scales").limit(1).collect()
    if not top:
        return daily_feature_stats(messages).limit(0).select(
            "day", "feature", "mean",
            F.lit(None).cast("double").alias("model_mean"),
            F.lit(None).cast("double").alias("model_scale"),
            F.lit(None).cast("double").alias("z"),
            F.lit(None).cast("boolean").alias("alert"),
            F.lit(None).cast("long").alias("model_seq"),
        )
    ref = top[0]
    stats = daily_feature_stats(messages).filter(F.col("position") < len(FEATURES))
    model_mean = F.array(*[F.lit(float(m)) for m in ref["means"]])[F.col("position")]
    model_scale = F.array(*[F.lit(float(s)) for s in ref["scales"]])[F.col("position")]
    z = (F.col("mean") - model_mean) / model_scale
    return stats.select(
        "day",
        "feature",
        "mean",
        model_mean.alias("model_mean"),
        model_scale.alias("model_scale"),
        z.alias("z"),
        (F.abs(z) > F.lit(threshold)).alias("alert"),
        F.lit(ref["seq"]).cast("long").alias("model_seq"),
    )


def drift_alerts(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Daily feed feature means against a standardised model's stored statistics."""
    return drift_against_model(tables.feed_messages(spark, data_dir), tables.model_versions(spark, data_dir), threshold)
