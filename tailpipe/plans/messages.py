"""Jobs over broker messages and landed feed lines: decoding, auditing and packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes, decode_text, encode_records, object_count, record_count
from tailpipe.operators.positions import add_positions, add_running_max_before
from tailpipe.schema import (
    DEFAULT_KEY,
    DEFAULT_PARTITION,
    DEFAULT_TOPIC,
    LABEL,
    MESSAGE_SIZE,
    RECORD_FIELDS,
)
from tailpipe.session import job_folder
from tailpipe.sources import tables
from tailpipe.sources.tables import spread

POSITION = ["topic", "partition", "offset"]

# Why a message carries no usable record array.
NULL_VALUE = "null_value"
UNDECODABLE = "undecodable"
NO_RECORDS = "no_records"


def explode_records(df: DataFrame, keep: list[str], records: Column) -> DataFrame:
    """One flat row per non-null record, with ``pos`` its index in the array."""
    return (
        df.select(*keep, F.posexplode(records).alias("pos", "rec"))
        .filter(F.col("rec").isNotNull())
        .select(*keep, "pos", *[F.col(f"rec.{c}").alias(c) for c in RECORD_FIELDS])
    )


def decode_message_records(messages: DataFrame) -> DataFrame:
    """Records of broker messages: (topic, partition, offset, pos, eleven fields)."""
    return explode_records(spread(messages), POSITION, decode_bytes("value"))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker messages decoded into flat vehicle records with their position."""
    return decode_message_records(tables.feed_messages(spark, data_dir))


def decode_line_records(lines: DataFrame) -> DataFrame:
    """Records of landed lines: (file_name, line_no, pos, eleven fields); copies stay."""
    return explode_records(spread(lines), ["file_name", "line_no"], decode_text("line"))


def decode_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines decoded into flat vehicle records with their file position."""
    return decode_line_records(tables.feed_lines(spark, data_dir))


def sizes_of_messages(messages: DataFrame) -> DataFrame:
    """Elements per message (null elements counted), null when undecodable."""
    records = decode_bytes("value")
    return spread(messages).select(
        *POSITION,
        F.col("key").cast("string").alias("key"),
        record_count(records).alias("n_records"),
        F.octet_length("value").alias("value_bytes"),
    )


def message_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records carried by each broker message, and its payload size."""
    return sizes_of_messages(tables.feed_messages(spark, data_dir))


def malformed_reason(value: Column, records: Column) -> Column:
    """Why a message carries no usable record array, or null when it does."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(records.isNull(), F.lit(UNDECODABLE))
        .when(object_count(records) == 0, F.lit(NO_RECORDS))
    )


def find_malformed(messages: DataFrame) -> DataFrame:
    """Messages with no usable record array and the reason."""
    reason = malformed_reason(F.col("value"), decode_bytes("value"))
    return spread(messages).select(
        *POSITION,
        F.col("key").cast("string").alias("key"),
        reason.alias("reason"),
        F.col("value").cast("string").alias("value_text"),
    ).filter(F.col("reason").isNotNull())


def quarantine_malformed(messages: DataFrame, out_dir: str) -> DataFrame:
    """Write malformed messages to their own table and return it."""
    find_malformed(messages).write.mode("errorifexists").parquet(out_dir)
    return messages.sparkSession.read.parquet(out_dir)


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write broker messages without a usable record array, with the reason, to a quarantine."""
    out = job_folder(spark, "malformed_messages") + "/quarantine"
    return quarantine_malformed(tables.feed_messages(spark, data_dir), out)


def to_feed_examples(records: DataFrame) -> DataFrame:
    """Trainable decoded records as (features, label) with their stream position."""
    return records.filter(fx.trainable()).select(
        *POSITION, "pos", fx.feature_array().alias("features"), F.col(LABEL).alias("label")
    )


def feed_training_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable decoded feed records as (features, label) with their stream position."""
    return to_feed_examples(decode_message_records(tables.feed_messages(spark, data_dir)))


def summarise_partitions(messages: DataFrame) -> DataFrame:
    """Per topic partition: count, offset range and holes, null payloads and keys, time range."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        (F.max("offset") - F.min("offset") + 1 - F.count_distinct("offset")).alias("missing_offsets"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def partition_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, offset range and holes, null payloads and keys, time range."""
    return summarise_partitions(tables.feed_messages(spark, data_dir))


def key_skew(messages: DataFrame) -> DataFrame:
    """Messages, decoded records and partitions per key, with each key's share.

    Grouping by the raw key bytes keeps keys exact; all aggregates are
    partial, so a hot key is pre-aggregated in each task.
    """
    per_key = spread(messages).groupBy("key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(object_count(decode_bytes("value"))), F.lit(0)).cast("long").alias("records"),
        F.count_distinct("partition").alias("partitions"),
    )
    total = F.sum("messages").over(Window.partitionBy())
    return per_key.select(
        F.col("key").cast("string").alias("key"),
        "messages",
        "records",
        "partitions",
        (F.col("messages") / total).alias("share"),
    )


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, decoded records and partitions per producer key, with each key's share."""
    return key_skew(tables.feed_messages(spark, data_dir))


def find_late(messages: DataFrame) -> DataFrame:
    """Messages older than some earlier-offset message of their partition, with the lag."""
    base = messages.select(*POSITION, "timestamp")
    with_high = add_running_max_before(
        base, value="timestamp", out="high_ts", key="offset", order=["offset"], group=["topic", "partition"]
    )
    lag = (F.unix_micros("high_ts") - F.unix_micros("timestamp")) / F.lit(1e6)
    return with_high.filter(F.col("timestamp") < F.col("high_ts")).select(
        *POSITION, "timestamp", "high_ts", lag.alias("lag_seconds")
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages older than an earlier-offset message of their partition, with the lag."""
    return find_late(tables.feed_messages(spark, data_dir))


def find_resent(messages: DataFrame) -> DataFrame:
    """Messages repeating the key and value of a lower offset in the same partition.

    Payloads are compared by SHA-256 digest.  The first offset of each
    payload is found by an aggregation (partial per task, so a large group of
    copies is never gathered in one place) and joined back; adaptive
    execution splits a skewed join partition.  Records are counted before the
    join, so that it moves no payloads.
    """
    m = spread(messages).filter(F.col("value").isNotNull()).select(
        *POSITION, "key", F.sha2("value", 256).alias("digest"), object_count(decode_bytes("value")).alias("n_records")
    )
    firsts = (
        m.groupBy("topic", "partition", "key", "digest")
        .agg(F.min("offset").alias("original_offset"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.col("topic").alias("f_topic"),
            F.col("partition").alias("f_partition"),
            F.col("key").alias("f_key"),
            F.col("digest").alias("f_digest"),
            "original_offset",
        )
    )
    cond = (
        (m["topic"] == firsts["f_topic"])
        & (m["partition"] == firsts["f_partition"])
        & m["key"].eqNullSafe(firsts["f_key"])
        & (m["digest"] == firsts["f_digest"])
    )
    joined = m.join(firsts, cond, "inner").filter(F.col("offset") > F.col("original_offset"))
    return joined.select(*POSITION, "original_offset", "n_records")


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages repeating the key and value of an earlier offset in their partition."""
    return find_resent(tables.feed_messages(spark, data_dir))


def record_quality(messages: DataFrame) -> DataFrame:
    """Decoded records per (topic, partition, class of what the trainer does with them)."""
    records = decode_message_records(messages)
    return records.groupBy("topic", "partition", fx.exclusion_class().alias("class")).agg(
        F.count(F.lit(1)).alias("records")
    )


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded feed records per partition and what the trainer does with them."""
    return record_quality(tables.feed_messages(spark, data_dir))


def audit_landed_files(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct lines, empty and undecodable lines, records, landings."""
    blank = F.col("line").rlike("\\A[ \\t]*\\z")
    records = decode_text("line")
    staged = spread(lines).select(
        "file_name",
        "line_no",
        "landed_at",
        blank.alias("blank"),
        (~blank & records.isNull()).alias("undecodable"),
        F.coalesce(object_count(records), F.lit(0)).alias("n_rec"),
    )
    per_file = staged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.count_if("blank").alias("empty_lines"),
        F.count_if("undecodable").alias("undecodable_lines"),
        F.sum("n_rec").cast("long").alias("records"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    landings = F.when(
        (F.col("distinct_lines") > 0) & (F.col("lines") % F.col("distinct_lines") == 0),
        (F.col("lines") / F.col("distinct_lines")).cast("long"),
    )
    return per_file.select(
        "file_name",
        "lines",
        "distinct_lines",
        "empty_lines",
        "undecodable_lines",
        "records",
        landings.alias("landings"),
        "first_landed_at",
        "last_landed_at",
    )


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, empty and undecodable lines, records and landings."""
    return audit_landed_files(tables.feed_lines(spark, data_dir))


def relay_lines(lines: DataFrame, key: str = DEFAULT_KEY, topic: str = DEFAULT_TOPIC, partition: int = DEFAULT_PARTITION) -> DataFrame:
    """Broker-shaped records for every landed line of non-zero length, unchanged.

    Blank, malformed and non-array lines are relayed too (they decode to no
    records later); nothing stops the relay.  Works on batch and streaming
    input alike.
    """
    return lines.filter(F.length("line") > 0).select(
        "file_name",
        "line_no",
        F.lit(key).alias("key"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        F.encode("line", "UTF-8").alias("value"),
    )


def pack_messages(
    vehicles: DataFrame,
    key: str = DEFAULT_KEY,
    topic: str = DEFAULT_TOPIC,
    partition: int = DEFAULT_PARTITION,
    message_size: int = MESSAGE_SIZE,
) -> DataFrame:
    """Pack source rows, in row_id order, into messages of ``message_size`` records.

    Every group is bounded by ``message_size`` rows, so collecting a message's
    records is safe however large the table.
    """
    ranked = add_positions(vehicles.select("row_id", *RECORD_FIELDS), key="row_id", order=["row_id"], counters={"rank": None})
    staged = ranked.select(
        F.floor(F.col("rank") / F.lit(message_size)).cast("long").alias("message_id"),
        "rank",
        "row_id",
        F.struct(*[F.col(c) for c in RECORD_FIELDS]).alias("record"),
    )
    grouped = staged.groupBy("message_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "row_id", "record"))).alias("items"),
    )
    return grouped.select(
        "message_id",
        F.size("items").cast("int").alias("n_records"),
        F.col("items")[0]["row_id"].alias("first_row_id"),
        F.element_at("items", -1)["row_id"].alias("last_row_id"),
        F.lit(key).alias("key"),
        F.lit(topic).alias("topic"),
        F.lit(partition).cast("int").alias("partition"),
        encode_records(F.transform("items", lambda it: it["record"])).alias("value"),
    )


def write_frames(frames: DataFrame, out_dir: str) -> DataFrame:
    """Write broker-shaped frames to a folder; a failed write raises and fails the job."""
    frames.write.mode("errorifexists").parquet(out_dir)
    return frames.sparkSession.read.parquet(out_dir)


def feed_ingest(spark: SparkSession, data_dir: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Pack the source table into broker frames of up to 200 JSON records and write them.

    The frames are written to a folder of broker-shaped rows; with
    ``bootstrap_servers`` they are also published to the broker (a failed
    send fails the job).
    """
    out = job_folder(spark, "feed_ingest") + "/frames"
    frames = write_frames(pack_messages(tables.vehicle_rows(spark, data_dir)), out)
    if bootstrap_servers:
        from tailpipe.sources.streams import write_kafka

        write_kafka(frames, bootstrap_servers)
    return frames


# ------------------------------------------------------- reference SQL (DuckDB)

SUMMARISE_PARTITIONS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM feed_messages GROUP BY topic, "partition"
"""

FIND_LATE_SQL = """
WITH h AS (SELECT topic, "partition", "offset", "timestamp",
                  max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts
           FROM feed_messages)
SELECT topic, "partition", "offset", "timestamp", high_ts,
       (epoch_us(high_ts) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM h WHERE "timestamp" < high_ts
"""
