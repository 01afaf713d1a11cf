"""Runs that continue a saved model, their curve while they run, and scores with the model they end with."""

from __future__ import annotations

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.operators.models import usable_versions
from tailpipe.plans.messages import decode_message_records
from tailpipe.plans.requests import checked_requests, feature_vector
from tailpipe.schema import FEATURES, LABEL, MODEL_VERSION_SCHEMA
from tailpipe.sources import tables
from tailpipe.sources.streams import stream_folder
from tailpipe.streaming import jobs
from tailpipe.streaming.trainer import Beginning, committed_versions, message_trainer, run_trainer
from tests.test_streaming import drop_file, land_in_parts


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return tables.feed_messages(spark, sf001)


def plain_run(feed, saved) -> dict[int, tuple[list[float], int, int]]:
    """Weights, t and n after each batch, by the row-by-row rule from a saved version."""
    keys = sorted((r.topic, r.partition, r.offset) for r in feed.select("topic", "partition", "offset").collect())
    by_key: dict = {}
    for r in decode_message_records(feed).collect():
        by_key.setdefault((r.topic, r.partition, r.offset), []).append(r)
    w, b, t = np.array(saved["weights"]), saved["intercept"], saved["t"]
    means, scales = (saved["means"], saved["scales"]) if saved["means"] and saved["scales"] else ([0] * 10, [1] * 10)
    out = {}
    for i, key in enumerate(keys):
        n = 0
        for r in sorted(by_key.get(key, []), key=lambda r: r.pos):
            values = [None if r[c] is None else float(r[c]) for c in [*FEATURES, LABEL]]
            if None in values or not np.isfinite(values).all():
                continue
            x = (np.array(values[:10]) - means) / scales
            eta = saved["eta0"] / t ** saved["power_t"]
            g = w @ x + b - values[10]
            w, b, t, n = (1 - eta * saved["alpha"]) * w - eta * g * x, b - eta * g, t + 1, n + 1
        if n:
            out[saved["batch"] + 1 + i] = ([*w, b], t, n)
    return out


@pytest.fixture(scope="module")
def runs(spark, sf001):
    """The latest usable version of every run."""
    rows = usable_versions(tables.model_versions(spark, sf001)).orderBy("seq").collect()
    return {r["run_id"]: r for r in rows}


def test_every_run_can_be_continued(spark, sf001, feed, runs):
    """Standardised ones too."""
    assert any(r["means"] for r in runs.values())
    for run_id, saved in list(runs.items())[-3:]:
        want = plain_run(feed, saved)
        got = {r["batch"]: r for r in jobs.resume_training(spark, sf001, run_id=run_id).collect()}
        assert sorted(got) == sorted(want)
        for batch, (theta, t, n) in want.items():
            r = got[batch]
            assert (r["start_seq"], r["t"], r["n"]) == (saved["seq"], t, n)
            assert np.allclose([*r["weights"], r["intercept"]], theta, rtol=1e-8, atol=1e-8)


def test_stopped_run_goes_on_with_its_own_model(spark, feed, sf001, tmp_path):
    """Also if other models were saved in the meantime."""
    versions = tables.model_versions(spark, sf001)
    latest = usable_versions(versions).agg(F.max("seq")).first()[0]
    folder, chunks = land_in_parts(spark, feed, 3)
    drop_file(spark, folder, chunks[0], feed.schema, 0)
    begun, first = jobs.continued_run(spark, stream_folder(spark, folder, feed.schema), versions, f"{tmp_path}/a")
    assert begun.seq == latest
    before = first.count()
    for i, chunk in enumerate(chunks[1:], start=1):
        drop_file(spark, folder, chunk, feed.schema, i)
    older = versions.where(F.col("seq") < latest - 5)
    begun, stopped = jobs.continued_run(spark, stream_folder(spark, folder, feed.schema), older, f"{tmp_path}/a")
    _, unbroken = jobs.continued_run(spark, stream_folder(spark, folder, feed.schema), versions, f"{tmp_path}/b")
    assert begun.seq == latest
    stopped, unbroken = stopped.orderBy("batch").collect(), unbroken.orderBy("batch").collect()
    assert before < len(stopped) == len(unbroken)
    assert [(r.run_id, r.seq, r.batch, r.t) for r in stopped] == [(r.run_id, r.seq, r.batch, r.t) for r in unbroken]
    assert np.allclose([r.weights for r in stopped], [r.weights for r in unbroken], rtol=1e-9)


def test_nothing_saved(spark, feed, sf001, tmp_path):
    none = tables.model_versions(spark, sf001).where("false")
    folder, chunks = land_in_parts(spark, feed, 1)
    drop_file(spark, folder, chunks[0], feed.schema, 0)
    begun, versions = jobs.continued_run(spark, stream_folder(spark, folder, feed.schema), none, f"{tmp_path}/a")
    assert begun.seq is None
    from_zero = jobs.stream_train(spark, sf001).orderBy("batch").collect()
    assert [r.batch for r in versions.orderBy("batch").collect()] == [r.batch for r in from_zero]


def write_tables(spark, folder, **frames) -> str:
    for name, frame in frames.items():
        frame.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_scores_with_the_newest_model(spark, sf001):
    scores = {r["request_id"]: r for r in jobs.train_and_score(spark, sf001).collect()}
    trained = jobs.resume_training(spark, sf001).orderBy(F.desc("batch")).first()
    run = usable_versions(tables.model_versions(spark, sf001)).orderBy(F.desc("seq")).first()
    requests = checked_requests(tables.prediction_requests(spark, sf001)).withColumn("features", feature_vector()).collect()
    assert len(scores) == len(requests)
    for r in requests:
        got = scores[r["request_id"]]
        assert (got["batch"], got["valid"]) == (trained["batch"], r["valid"])
        assert (got["prediction"] is None) == (not r["valid"])
        if r["valid"]:
            x = np.array(r["features"])
            if run["means"] and run["scales"]:
                x = (x - run["means"]) / run["scales"]
            assert np.isclose(got["prediction"], x @ np.array(trained["weights"]) + trained["intercept"], rtol=1e-9)


def test_scores_without_anything_to_train_on(spark, sf001, feed, tmp_path):
    """The saved model serves as it is; without one the job fails."""
    versions, requests = tables.model_versions(spark, sf001), tables.prediction_requests(spark, sf001)
    silent = feed.limit(2).withColumn("value", F.lit(None).cast("binary"))
    folder = write_tables(spark, tmp_path / "a", feed_messages=silent, model_versions=versions, prediction_requests=requests)
    saved = usable_versions(versions).orderBy(F.desc("seq")).first()
    assert {r["batch"] for r in jobs.train_and_score(spark, folder).collect()} == {saved["batch"]}
    folder = write_tables(spark, tmp_path / "b", feed_messages=silent, model_versions=versions.where("false"), prediction_requests=requests)
    with pytest.raises(ValueError, match="no saved model"):
        jobs.train_and_score(spark, folder)


def test_curve_grows_while_the_trainer_runs(spark, feed, tmp_path):
    """Every read during the run shows the first steps of the final curve, and never fewer than before."""
    folder, chunks = land_in_parts(spark, feed, 5)
    for i, chunk in enumerate(chunks):
        drop_file(spark, folder, chunk, feed.schema, i)
    state = f"{tmp_path}/state"
    assert jobs.training_curve(spark, state).collect() == []
    trainer = message_trainer(spark, state)
    running = threading.Thread(target=run_trainer, args=(stream_folder(spark, folder, feed.schema, 1), trainer, f"{state}/checkpoint"))
    running.start()
    reads = []
    while running.is_alive():
        reads.append(jobs.training_curve(spark, state).orderBy("step").collect())
    running.join()
    final = jobs.training_curve(spark, state).orderBy("step").collect()
    assert [r["step"] for r in final] == list(range(len(final)))
    assert len({r["run_id"] for r in final}) == 1
    assert all(read == final[: len(read)] for read in reads)
    sizes = [len(read) for read in reads]
    assert sizes == sorted(sizes)
    assert len(set(sizes)) > 2


def test_unfinished_commit_does_not_show(spark, feed, tmp_path):
    trainer = message_trainer(spark, f"{tmp_path}")
    trainer.process(feed.limit(2), 0)
    shown = committed_versions(spark, f"{tmp_path}").count()
    committed_versions(spark, f"{tmp_path}").write.parquet(f"{tmp_path}/commits/commit=000000000001/attempt=x/versions")
    assert committed_versions(spark, f"{tmp_path}").count() == shown


def test_beginning_survives_as_text(spark, runs):
    for row in runs.values():
        begun = Beginning.saved(spark.createDataFrame([row], MODEL_VERSION_SCHEMA))
        assert Beginning.from_json(begun.to_json()) == begun


def test_payloads_are_parsed_once(spark, feed, tmp_path):
    plan = message_trainer(spark, f"{tmp_path}")._decoded(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_broker_needs_a_topic(spark, sf001):
    with pytest.raises(ValueError, match="topic"):
        jobs.resume_training(spark, sf001, broker="localhost:9092")


def test_models_stay_fixed_over_a_restart(spark, sf001, tmp_path):
    versions = tables.model_versions(spark, sf001)
    first = jobs.kept_versions(versions.where("seq < 300"), f"{tmp_path}").count()
    assert jobs.kept_versions(versions, f"{tmp_path}").count() == first
