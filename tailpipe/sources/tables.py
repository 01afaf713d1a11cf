"""Named parquet tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailpipe.session import ensure_utc


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def vehicle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle_rows table of a data folder."""
    return read_table(spark, data_dir, "vehicle_rows")


def feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed_messages table of a data folder."""
    return read_table(spark, data_dir, "feed_messages")


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed_lines table of a data folder."""
    return read_table(spark, data_dir, "feed_lines")


def prediction_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction_requests table of a data folder."""
    return read_table(spark, data_dir, "prediction_requests")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model_versions table of a data folder."""
    return read_table(spark, data_dir, "model_versions")


def metric_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric_snapshots table of a data folder."""
    return read_table(spark, data_dir, "metric_snapshots")


def spread(df: DataFrame) -> DataFrame:
    """Spread a thin input over every core before CPU-heavy per-row work.

    When a scan yields fewer partitions than the cluster has cores (a
    small table in one file), a round-robin repartition lets decoding and
    scoring use all of them.  Large inputs already have enough partitions
    and pass through unchanged.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
