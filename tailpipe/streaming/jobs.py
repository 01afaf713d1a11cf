"""Streaming jobs over the landed tables, run to the end of the available input unless told to follow it.

Every job reads its table as a file stream with a checkpoint, so a stopped
job resumes where it left off; outputs go to exactly-once file sinks or to
commits keyed by the stream's epoch.  A job that uses saved models keeps its
choice in its state folder, so a restart goes on with the same ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.functions.jsoncodec import decode_bytes, object_count
from tailpipe.operators.models import LinearModel, latest_usable, usable_versions
from tailpipe.operators.positions import add_positions
from tailpipe.operators.scoring import predict, predict_when_finite
from tailpipe.plans.messages import decode_message_records, find_malformed, relay_lines
from tailpipe.plans.requests import score, score_with_model
from tailpipe.schema import FLAG_FEATURES, LABEL, NUMERIC_FEATURES
from tailpipe.session import job_folder
from tailpipe.sources import tables
from tailpipe.sources.files import FileStore
from tailpipe.sources.streams import kafka_stream, stream_table
from tailpipe.streaming.trainer import Beginning, committed_versions, line_trainer, message_trainer, run_trainer

TRAIN_COLUMNS = ["batch", "n", "n_excluded", "weights", "intercept", "t", "rmse_before", "rmse"]


def sink_to_folder(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append a stream to a parquet folder, exactly once, and wait for the available input."""
    query = (
        stream.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ------------------------------------------------------------------ training


def feed_stream(spark: SparkSession, data_dir: str, broker: str | None = None, topic: str | None = None) -> DataFrame:
    """The message feed: a topic of a broker if one is named (``host:port``), else the landed frames."""
    if broker is None:
        return stream_table(spark, data_dir, "feed_messages")
    if topic is None:
        raise ValueError("a broker needs a topic")
    return kafka_stream(spark, broker, topic)


def train_from_messages(
    spark: SparkSession,
    messages: DataFrame,
    state_dir: str,
    units_per_batch: int = 1,
    beginning: Beginning = Beginning(),
    follow: bool = False,
) -> DataFrame:
    """Run the online trainer over a message stream and return its committed versions.

    With ``follow`` it waits for more messages until the query is stopped.
    """
    trainer = message_trainer(spark, state_dir, units_per_batch, beginning)
    query = run_trainer(messages, trainer, f"{state_dir}/checkpoint", available_now=not follow)
    query.awaitTermination()
    return trainer.versions().select(*TRAIN_COLUMNS)


def stream_train(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Online training from the broker stream, one update per message."""
    state = state_dir or job_folder(spark, "stream_train")
    return train_from_messages(spark, stream_table(spark, data_dir, "feed_messages"), state)


def continued_run(
    spark: SparkSession, messages: DataFrame, versions: DataFrame, state_dir: str, run_id: str | None = None, follow: bool = False
) -> tuple[Beginning, DataFrame]:
    """Continue the latest saved model, or that of one run, on a message stream.

    Returns what the run began with and the model table it has committed, which
    is empty if no message had anything to train on.
    """
    trainer = message_trainer(spark, state_dir, beginning=Beginning.saved(versions, run_id))
    run_trainer(messages, trainer, f"{state_dir}/checkpoint", available_now=not follow).awaitTermination()
    return trainer.beginning, committed_versions(spark, state_dir)


def resume_training(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    state_dir: str | None = None,
    broker: str | None = None,
    topic: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Continue the latest saved model on the feed, one update per message; from zero if there is none.

    Batches and versions are numbered on from the saved ones, and the saved
    learning settings, means and scales stay in use.  Run again with the same
    ``state_dir``, the job goes on from its own last version.
    """
    state = state_dir or job_folder(spark, "resume_training")
    messages = feed_stream(spark, data_dir, broker, topic)
    begun, versions = continued_run(spark, messages, tables.model_versions(spark, data_dir), state, run_id, follow)
    return versions.select(F.lit(begun.seq).cast("long").alias("start_seq"), *TRAIN_COLUMNS)


def train_and_score(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the latest saved model up to date on the whole feed, then score all requests with it.

    The scores are written beside the trained versions.  Pinned versions are
    ignored.  Without a saved model or anything to train on, the job fails.
    """
    state = state_dir or job_folder(spark, "train_and_score")
    saved = tables.model_versions(spark, data_dir)
    begun, versions = continued_run(spark, stream_table(spark, data_dir, "feed_messages"), saved, state)
    newest = versions.orderBy(F.desc("seq")).first()
    if newest is not None:
        model, batch = LinearModel.from_row(newest), newest["batch"]
    elif begun.seq is not None:
        means, scales = (tuple(begun.means), tuple(begun.scales)) if begun.means else (None, None)
        model, batch = LinearModel(begun.model.weights, begun.model.intercept, begun.seq, begun.model.t, means, scales), begun.batch
    else:
        raise ValueError("there is no saved model, and the feed has nothing to train on")
    scores = score_with_model(tables.prediction_requests(spark, data_dir), model)
    out = f"{state}/scores/{uuid.uuid4().hex}"
    scores.select("request_id", F.lit(batch).cast("long").alias("batch"), "valid", "prediction").write.parquet(out)
    return spark.read.parquet(out)


def training_curve(spark: SparkSession, state_dir: str) -> DataFrame:
    """The learning curve of a trainer from its own commits, also while it runs.

    ``step`` numbers the batches from 0.  A later read has all rows of an
    earlier one; before the first commit there are none.
    """
    versions = committed_versions(spark, state_dir).select("run_id", "batch", "n", "rmse_before", "rmse")
    numbered = add_positions(versions, key="batch", order=["batch"], counters={"step": None})
    return numbered.select("run_id", "step", "batch", "n", "rmse_before", "rmse")


def stream_train_metrics(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Train on the feed and read the learning curve from the trainer's commits.

    Another session can follow the run: ``training_curve`` reads the same
    ``state_dir`` at any moment.
    """
    state = state_dir or job_folder(spark, "stream_train_metrics")
    trainer = message_trainer(spark, state)
    run_trainer(stream_table(spark, data_dir, "feed_messages"), trainer, f"{state}/checkpoint")
    return training_curve(spark, state)


def stream_train_grouped(spark: SparkSession, data_dir: str, messages_per_batch: int = 2, state_dir: str | None = None) -> DataFrame:
    """Online training with ``messages_per_batch`` consecutive messages per update."""
    state = state_dir or job_folder(spark, "stream_train_grouped")
    return train_from_messages(spark, stream_table(spark, data_dir, "feed_messages"), state, messages_per_batch)


def train_from_lines(spark: SparkSession, lines: DataFrame, state_dir: str) -> DataFrame:
    """Run the online trainer over a stream of landed lines and return its committed versions."""
    trainer = line_trainer(spark, state_dir)
    run_trainer(lines.filter(F.length("line") > 0), trainer, f"{state_dir}/checkpoint")
    return trainer.versions().select(*TRAIN_COLUMNS)


def stream_train_lines(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Online training from landed feed lines, one update per non-empty line."""
    state = state_dir or job_folder(spark, "stream_train_lines")
    return train_from_lines(spark, stream_table(spark, data_dir, "feed_lines"), state)


# ------------------------------------------------------------------ landing


def land_records(messages: DataFrame, out_dir: str) -> DataFrame:
    """Decode a message stream into a record table and a quarantine of malformed messages.

    Two exactly-once file sinks with their own checkpoints; a restart
    resumes each from its last committed files.
    """
    spark = messages.sparkSession
    sink_to_folder(decode_message_records(messages), f"{out_dir}/records", f"{out_dir}/_ckpt_records")
    sink_to_folder(find_malformed(messages), f"{out_dir}/quarantine", f"{out_dir}/_ckpt_quarantine")
    return spark.read.parquet(f"{out_dir}/records")


def land_decoded_records(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Continuously decode the broker stream into a record table and a quarantine."""
    out = state_dir or job_folder(spark, "land_decoded_records")
    return land_records(stream_table(spark, data_dir, "feed_messages"), out)


def relay_stream(lines: DataFrame, out_dir: str) -> DataFrame:
    """Relay landed lines to broker-shaped records as files arrive."""
    sink_to_folder(relay_lines(lines), f"{out_dir}/frames", f"{out_dir}/_ckpt")
    return lines.sparkSession.read.parquet(f"{out_dir}/frames")


def ndjson_relay(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Relay landed feed lines to broker-shaped records as files arrive."""
    out = state_dir or job_folder(spark, "ndjson_relay")
    return relay_stream(stream_table(spark, data_dir, "feed_lines"), out)


# ---------------------------------------------------------------- monitoring


def monitor_counts(messages: DataFrame, out_dir: str) -> DataFrame:
    """Running per-partition counts, kept in the checkpointed state store.

    Each epoch writes the updated counts under its epoch id; the table's
    current content is the newest complete epoch.
    """
    records = decode_bytes("value")
    trainable_records = F.when(
        records.isNotNull(),
        F.size(
            F.filter(
                records,
                lambda r: r.isNotNull()
                & fx.is_finite(r[LABEL])
                & F.greatest(*[r[c].isNull() for c in FLAG_FEATURES]).__invert__()
                & _all_finite(r),
            )
        ),
    )
    malformed = find_malformed_flag(messages)
    per_msg = messages.select(
        "topic",
        "partition",
        "offset",
        malformed.alias("malformed"),
        F.coalesce(object_count(records), F.lit(0)).alias("records"),
        F.coalesce(trainable_records, F.lit(0)).alias("trainable"),
    )
    counts = per_msg.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("malformed").cast("long")).alias("malformed"),
        F.sum("records").cast("long").alias("records"),
        F.sum("trainable").cast("long").alias("trainable"),
        F.max("offset").alias("last_offset"),
    )

    def write_epoch(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out_dir}/counts/epoch={epoch_id:012d}")

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_epoch)
        .option("checkpointLocation", f"{out_dir}/_ckpt")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    fs = FileStore(messages.sparkSession)
    epochs = [n for n in fs.list_names(f"{out_dir}/counts") if fs.exists(f"{out_dir}/counts/{n}/_SUCCESS")]
    return messages.sparkSession.read.parquet(f"{out_dir}/counts/{epochs[-1]}")


def _all_finite(r) -> F.Column:
    cond = None
    for c in NUMERIC_FEATURES:
        term = fx.is_finite(r[c])
        cond = term if cond is None else cond & term
    return cond


def find_malformed_flag(messages: DataFrame) -> F.Column:
    """True for messages the quarantine would list."""
    from tailpipe.plans.messages import malformed_reason

    return malformed_reason(F.col("value"), decode_bytes("value")).isNotNull()


def stream_feed_monitor(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Running per-partition message, record and quality counts over the broker stream."""
    out = state_dir or job_folder(spark, "stream_feed_monitor")
    return monitor_counts(stream_table(spark, data_dir, "feed_messages"), out).select(
        "topic", "partition", "messages", "malformed", "records", "trainable", "last_offset"
    )


def kept_versions(versions: DataFrame, state_dir: str) -> DataFrame:
    """The usable versions as they were when the job with this state folder first started."""
    spark, kept = versions.sparkSession, f"{state_dir}/models"
    fs = FileStore(spark)
    # A copy that was not finished is left aside.
    complete = [name for name in fs.list_names(kept) if fs.exists(f"{kept}/{name}/_SUCCESS")]
    if not complete:
        complete = [f"copy-{uuid.uuid4().hex}"]
        usable_versions(versions).write.parquet(f"{kept}/{complete[0]}")
    return spark.read.schema(versions.schema).parquet(f"{kept}/{complete[0]}")


def message_errors(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per message: counted records and RMSE of a fixed model, computed inside the row."""
    records = decode_bytes("value")

    def counted(r):
        return r.isNotNull() & fx.is_finite(r[LABEL]) & _all_finite(r) & ~F.greatest(*[r[c].isNull() for c in FLAG_FEATURES])

    def sq_err(r):
        values = [r[c].cast("double") for c in NUMERIC_FEATURES] + [r[c].cast("double") for c in FLAG_FEATURES]
        e = predict(model, values) - r[LABEL]
        return e * e

    good = F.filter(records, counted)
    n = F.size(good)
    sse = F.aggregate(F.transform(good, sq_err), F.lit(0.0), lambda acc, x: acc + x)
    return (
        messages.select("topic", "partition", "offset", F.when(records.isNotNull(), n).alias("n"), sse.alias("sse"))
        .filter(F.col("n") > 0)
        .select(
            "topic",
            "partition",
            "offset",
            F.lit(model.seq).cast("long").alias("model_seq"),
            F.col("n").cast("long").alias("n"),
            F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        )
    )


def stream_batch_rmse(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-message error of the model current at start, over the live feed."""
    out = state_dir or job_folder(spark, "stream_batch_rmse")
    model = latest_usable(kept_versions(tables.model_versions(spark, data_dir), out))
    sink_to_folder(message_errors(stream_table(spark, data_dir, "feed_messages"), model), f"{out}/errors", f"{out}/_ckpt")
    return spark.read.parquet(f"{out}/errors")


# ------------------------------------------------------------------- scoring


def score_records(messages: DataFrame, model: LinearModel) -> DataFrame:
    """Per decoded record: position, model seq, prediction of a fixed model and the label."""
    records = decode_message_records(messages)
    pred = predict_when_finite(model, [F.col(c) for c in NUMERIC_FEATURES], [F.col(c) for c in FLAG_FEATURES])
    return records.select(
        "topic", "partition", "offset", "pos", F.lit(model.seq).cast("long").alias("model_seq"), pred.alias("prediction"), F.col(LABEL).alias("label")
    )


def score_feed_records(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Predict every arriving record with the model current at start."""
    out = state_dir or job_folder(spark, "score_feed_records")
    model = latest_usable(kept_versions(tables.model_versions(spark, data_dir), out))
    sink_to_folder(score_records(stream_table(spark, data_dir, "feed_messages"), model), f"{out}/predictions", f"{out}/_ckpt")
    return spark.read.parquet(f"{out}/predictions")


def score_request_stream(requests: DataFrame, versions: DataFrame, out_dir: str) -> DataFrame:
    """Score arriving requests against the model table as read at the first start (exactly-once sink)."""
    sink_to_folder(score(requests, kept_versions(versions, out_dir)), f"{out_dir}/scores", f"{out_dir}/_ckpt")
    return requests.sparkSession.read.parquet(f"{out_dir}/scores")


def score_requests_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Score prediction requests as they arrive, like the bulk scoring."""
    out = state_dir or job_folder(spark, "score_requests_stream")
    return score_request_stream(stream_table(spark, data_dir, "prediction_requests"), tables.model_versions(spark, data_dir), out)
