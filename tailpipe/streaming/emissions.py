"""A daily emissions report for each fleet feed, kept current while messages stream in.

Spark's state store remembers the first message of every payload, so one that a
producer sends again counts once, however late.  Its size grows with the number
of messages; on large feeds choose the RocksDB state store, which keeps it on disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes
from tailpipe.schema import LABEL
from tailpipe.session import job_folder
from tailpipe.sources.files import FileStore
from tailpipe.sources.streams import stream_table

REPORT = "key binary, day date, records long, total double, max_co2 double"


def message_emissions(messages: DataFrame) -> DataFrame:
    """Number, sum and maximum of the finite emissions in each message that has any."""
    finite = F.filter(decode_bytes("value"), lambda r: r.isNotNull() & fx.is_finite(r[LABEL]))
    labels = messages.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.to_date("timestamp").alias("day"),
        F.sha2("value", 256).alias("digest"),
        F.transform(finite, lambda r: r[LABEL]).alias("labels"),
    )
    total = F.aggregate("labels", F.lit(0.0), lambda a, x: a + x)
    return labels.filter(F.size("labels") > 0).select(
        "*", F.size("labels").cast("long").alias("records"), total.alias("total"), F.array_max("labels").alias("max_co2")
    ).drop("labels")


def new_messages(messages: DataFrame) -> DataFrame:
    """Of a message stream, the first message of each payload, key and partition, with its emissions.

    Every micro-batch has one time.  A payload whose first and latest time are
    the same has not been seen before it.
    """
    found = message_emissions(messages).withColumn("seen", F.current_timestamp())
    first = F.min_by(F.struct("day", "records", "total", "max_co2"), "offset")
    grouped = found.groupBy("topic", "partition", "key", "digest").agg(first.alias("first"), F.min("seen").alias("begun"), F.max("seen").alias("latest"))
    return grouped.filter("begun = latest").select("key", "first.*")


def add_up(parts: DataFrame) -> DataFrame:
    """One row per key and day; keys are compared as bytes."""
    return parts.groupBy("key", "day").agg(F.sum("records").alias("records"), F.sum("total").alias("total"), F.max("max_co2").alias("max_co2"))


def _reports(spark: SparkSession, state_dir: str) -> list[tuple[int, str]]:
    """Micro-batch and folder of each complete report, in order."""
    store, folder = FileStore(spark), f"{state_dir}/reports"
    done = [name for name in store.list_names(folder) if store.exists(f"{folder}/{name}/_SUCCESS")]
    return [(int(name.split("-")[1]), f"{folder}/{name}") for name in done]


def current_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report as of the last finished micro-batch; other sessions can read it while messages arrive."""
    done = _reports(spark, state_dir)
    report = spark.read.schema(REPORT).parquet(done[-1][1]) if done else spark.createDataFrame([], REPORT)
    mean = F.col("total") / F.col("records")
    return report.select(F.col("key").cast("string").alias("key"), "day", "records", mean.alias("mean_co2"), "max_co2")


def report_emissions(messages: DataFrame, state_dir: str, follow: bool = False) -> DataFrame:
    """Keep the report in ``state_dir`` up to date from a message stream, each partition in offset order.

    With ``follow`` it waits for more messages until the query is stopped.  A
    restart goes on where it was; a micro-batch that is run again adds nothing.
    """
    spark = messages.sparkSession
    made: list[str] = []

    def update(new: DataFrame, batch: int) -> None:
        done = _reports(spark, state_dir)
        if done and done[-1][0] >= batch:
            return
        parts = new.unionByName(spark.read.schema(REPORT).parquet(done[-1][1])) if done else new
        made.append(f"{state_dir}/reports/report-{batch:012d}-{uuid.uuid4().hex}")
        add_up(parts).write.parquet(made[-1])
        # The one before stays for those who are reading it.
        if len(made) > 2:
            FileStore(spark).remove_folder(made.pop(0))

    writer = new_messages(messages).writeStream.outputMode("update").foreachBatch(update)
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoint")
    (writer if follow else writer.trigger(availableNow=True)).start().awaitTermination()
    return current_report(spark, state_dir)


def stream_fleet_emissions(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Emissions per fleet feed and day: late messages count on their own day, re-sent ones once."""
    return report_emissions(stream_table(spark, data_dir, "feed_messages"), state_dir or job_folder(spark, "stream_fleet_emissions"))
