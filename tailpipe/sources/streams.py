"""Streaming readers for landed tables and the broker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tailpipe.session import ensure_utc
from tailpipe.sources.tables import table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed parquet table as a file stream.

    The folder is watched for files named ``<name>.parquet`` (a table
    written as one file) or placed inside ``<name>.parquet/``; each new file
    is read once, and the checkpoint of the consuming query records which
    files were processed.
    """
    ensure_utc(spark)
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    from tailpipe.sources.files import FileStore

    if FileStore(spark).is_dir(table_path(data_dir, name)):
        return reader.parquet(table_path(data_dir, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def stream_folder(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every parquet file arriving in ``folder`` as a stream."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a broker topic (needs the Kafka connector on the classpath).

    The frames have the same shape as the landed ``feed_messages`` table, so
    every streaming job accepts either source.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load()


def write_kafka(frames: DataFrame, bootstrap_servers: str) -> None:
    """Publish broker-shaped frames (key, value, topic, partition); a failed send fails the job."""
    frames.selectExpr("CAST(key AS BINARY) AS key", "value", "topic", "partition").write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()
