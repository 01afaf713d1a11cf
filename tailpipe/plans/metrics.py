"""Jobs over metric-history snapshots stored as parallel lists (batch ids and RMSE values).

A snapshot is one read of a metric file; its lists are bounded by that file,
so unzipping happens inside the row with array functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.session import job_folder
from tailpipe.sources import tables

UNREADABLE = "unreadable"
LENGTH_MISMATCH = "length_mismatch"


def readable(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose two lists are present and of equal length."""
    return snapshots.filter(
        F.col("batch").isNotNull() & F.col("rmse").isNotNull() & (F.size("batch") == F.size("rmse"))
    )


def unzip_series(snapshots: DataFrame, keep: tuple[str, ...] = ("snapshot_id", "file_path")) -> DataFrame:
    """One (seq, batch, rmse) row per element of each readable snapshot, order and repeats kept."""
    return readable(snapshots).select(
        *keep, F.posexplode(F.arrays_zip("batch", "rmse")).alias("seq", "z")
    ).select(*keep, F.col("seq").cast("int").alias("seq"), F.col("z.batch").alias("batch"), F.col("z.rmse").alias("rmse"))


def metrics_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable metric snapshots unzipped into ordered (batch, rmse) rows."""
    return unzip_series(tables.metric_snapshots(spark, data_dir))


def unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots that cannot be unzipped, with the reason and both lengths."""
    reason = F.when(F.col("batch").isNull() | F.col("rmse").isNull(), F.lit(UNREADABLE)).when(
        F.size("batch") != F.size("rmse"), F.lit(LENGTH_MISMATCH)
    )
    return snapshots.select(
        "snapshot_id",
        "file_path",
        reason.alias("reason"),
        F.when(F.col("batch").isNotNull(), F.size("batch")).alias("batch_len"),
        F.when(F.col("rmse").isNotNull(), F.size("rmse")).alias("rmse_len"),
    ).filter(F.col("reason").isNotNull())


def quarantine_snapshots(snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write unreadable snapshots, with the reason, to their own table."""
    unreadable_snapshots(snapshots).write.mode("errorifexists").parquet(out_dir)
    return snapshots.sparkSession.read.parquet(out_dir)


def metric_snapshot_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write unreadable metric snapshots, with the reason, to a quarantine."""
    out = job_folder(spark, "metric_snapshot_quarantine") + "/quarantine"
    return quarantine_snapshots(tables.metric_snapshots(spark, data_dir), out)


def newest_readable(snapshots: DataFrame) -> DataFrame:
    """Per file (case-sensitive path), the readable snapshot read last, ties to the highest id."""
    w = Window.partitionBy("file_path").orderBy(F.col("read_at").desc(), F.col("snapshot_id").desc())
    return readable(snapshots).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_curves(snapshots: DataFrame) -> DataFrame:
    """The newest readable snapshot of each file, unzipped."""
    return unzip_series(newest_readable(snapshots), keep=("file_path", "snapshot_id"))


def learning_curve_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest readable snapshot of each metric file as an ordered series."""
    return current_curves(tables.metric_snapshots(spark, data_dir))


def find_restarts(snapshots: DataFrame) -> DataFrame:
    """Positions of the current snapshot where the batch id does not increase."""
    chosen = newest_readable(snapshots)
    positions = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("batch") - 1, F.lit(1))),
        lambda i: (i < F.size("batch")) & (F.col("batch")[i] <= F.col("batch")[i - 1]),
    )
    return chosen.select("file_path", "batch", F.explode(positions).alias("seq")).select(
        "file_path",
        F.col("seq").cast("int").alias("seq"),
        F.col("batch")[F.col("seq") - 1].alias("previous_batch"),
        F.col("batch")[F.col("seq")].alias("batch"),
    )


def metric_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions where a metric history's batch id fails to increase."""
    return find_restarts(tables.metric_snapshots(spark, data_dir))


# ------------------------------------------------------- reference SQL (DuckDB)

UNZIP_SERIES_SQL = """
SELECT snapshot_id, file_path, CAST(i - 1 AS INT) AS seq, batch[i] AS batch, rmse[i] AS rmse
FROM (SELECT *, unnest(range(1, len(batch) + 1)) AS i FROM metric_snapshots
      WHERE batch IS NOT NULL AND rmse IS NOT NULL AND len(batch) = len(rmse))
"""

UNREADABLE_SNAPSHOTS_SQL = """
SELECT snapshot_id, file_path,
       CASE WHEN batch IS NULL OR rmse IS NULL THEN 'unreadable' ELSE 'length_mismatch' END AS reason,
       CAST(len(batch) AS INT) AS batch_len, CAST(len(rmse) AS INT) AS rmse_len
FROM metric_snapshots
WHERE batch IS NULL OR rmse IS NULL OR len(batch) <> len(rmse)
"""

CURRENT_CURVES_SQL = """
WITH c AS (SELECT * FROM metric_snapshots
           WHERE batch IS NOT NULL AND rmse IS NOT NULL AND len(batch) = len(rmse)
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY read_at DESC, snapshot_id DESC) = 1)
SELECT file_path, snapshot_id, CAST(i - 1 AS INT) AS seq, batch[i] AS batch, rmse[i] AS rmse
FROM (SELECT *, unnest(range(1, len(batch) + 1)) AS i FROM c)
"""

FIND_RESTARTS_SQL = """
WITH c AS (SELECT * FROM metric_snapshots
           WHERE batch IS NOT NULL AND rmse IS NOT NULL AND len(batch) = len(rmse)
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY read_at DESC, snapshot_id DESC) = 1)
SELECT file_path, CAST(i - 1 AS INT) AS seq, batch[i - 1] AS previous_batch, batch[i] AS batch
FROM (SELECT *, unnest(range(2, len(batch) + 1)) AS i FROM c)
WHERE batch[i] <= batch[i - 1]
"""
