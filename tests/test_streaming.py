"""Streaming jobs: restarts, replays and agreement with the batch definitions."""

from __future__ import annotations

import os
import tempfile
import time

import numpy as np
import pytest

from tailpipe.plans.messages import decode_message_records, find_malformed
from tailpipe.schema import FEATURES, LABEL
from tailpipe.sources import tables
from tailpipe.sources.streams import stream_folder
from tailpipe.streaming.jobs import land_records, train_from_messages
from tailpipe.streaming.trainer import message_trainer


def land_in_parts(spark, messages, parts: int) -> tuple[str, list]:
    """Split messages, in (topic, partition, offset) order, into files landed one after another."""
    folder = tempfile.mkdtemp(prefix="tailpipe-landing-")
    rows = messages.orderBy("topic", "partition", "offset").collect()
    size = -(-len(rows) // parts)
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    return folder, chunks


def drop_file(spark, folder, chunk, schema, i):
    staging = tempfile.mkdtemp(prefix="tailpipe-part-")
    spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{staging}/p")
    src = [f for f in os.listdir(f"{staging}/p") if f.endswith(".parquet")][0]
    dst = os.path.join(folder, f"part-{i:05d}.parquet")
    os.link(os.path.join(staging, "p", src), dst)
    stamp = time.time() - 1000 + i
    os.utime(dst, (stamp, stamp))


def plain_training(message_keys, records):
    """Row-by-row recurrence over decoded records, one batch per message (every message numbered)."""
    w, b, t = np.zeros(10), 0.0, 1
    out = {}
    by_msg = {}
    for r in records:
        by_msg.setdefault((r.topic, r.partition, r.offset), []).append(r)
    for idx, key in enumerate(sorted(message_keys)):
        recs = sorted(by_msg.get(key, []), key=lambda r: r.pos)
        xs, ys = [], []
        for r in recs:
            x = [r[c] for c in FEATURES]
            y = r[LABEL]
            if None in x or y is None:
                continue
            x = np.array([float(v) for v in x])
            if not (np.isfinite(x).all() and np.isfinite(y)):
                continue
            xs.append(x)
            ys.append(y)
        if not xs:
            continue
        for x, y in zip(xs, ys):
            eta = 0.01 / t**0.25
            g = w @ x + b - y
            w = (1 - eta * 1e-4) * w - eta * g * x
            b = b - eta * g
            t += 1
        out[idx] = (np.append(w, b), t, len(xs))
    return out


@pytest.fixture(scope="module")
def small_feed(spark, sf001):
    return tables.feed_messages(spark, sf001)


def test_stream_train_restart_equals_unbroken_run_and_plain_loop(spark, small_feed):
    schema = small_feed.schema
    folder, chunks = land_in_parts(spark, small_feed, 4)
    for i, c in enumerate(chunks[:2]):
        drop_file(spark, folder, c, schema, i)
    state = tempfile.mkdtemp(prefix="tailpipe-train-")
    first = train_from_messages(spark, stream_folder(spark, folder, schema, 1), state).count()
    assert first > 0
    for i, c in enumerate(chunks[2:], start=2):
        drop_file(spark, folder, c, schema, i)
    resumed = {r.batch: r for r in train_from_messages(spark, stream_folder(spark, folder, schema, 1), state).collect()}

    whole = tempfile.mkdtemp(prefix="tailpipe-whole-")
    unbroken = {r.batch: r for r in train_from_messages(spark, stream_folder(spark, folder, schema, None), whole).collect()}
    assert sorted(resumed) == sorted(unbroken)
    for b, r in unbroken.items():
        assert np.allclose(resumed[b].weights, r.weights, rtol=1e-9)
        assert resumed[b].t == r.t

    keys = [(r.topic, r.partition, r.offset) for r in small_feed.select("topic", "partition", "offset").collect()]
    want = plain_training(keys, decode_message_records(small_feed).collect())
    assert sorted(want) == sorted(unbroken)
    for b, (theta, t, n) in want.items():
        got = unbroken[b]
        assert (got.t, got.n) == (t, n)
        assert np.allclose(list(got.weights) + [got.intercept], theta, rtol=1e-8, atol=1e-8)


def test_replayed_epoch_adds_nothing(spark, small_feed):
    state = tempfile.mkdtemp(prefix="tailpipe-replay-")
    trainer = message_trainer(spark, state)
    batch = small_feed.orderBy("topic", "partition", "offset").limit(3)
    trainer.process(batch, 0)
    before = trainer.versions().count()
    trainer.process(batch, 0)
    assert trainer.versions().count() == before


def test_grouped_training_laws(spark, small_feed):
    folder = tempfile.mkdtemp(prefix="tailpipe-grouped-")
    schema = small_feed.schema
    _, chunks = land_in_parts(spark, small_feed, 1)
    drop_file(spark, folder, chunks[0], schema, 0)
    single = train_from_messages(spark, stream_folder(spark, folder, schema), tempfile.mkdtemp(), 1).orderBy("batch").collect()
    pairs = train_from_messages(spark, stream_folder(spark, folder, schema), tempfile.mkdtemp(), 2).orderBy("batch").collect()
    assert np.allclose(single[-1].weights, pairs[-1].weights, rtol=1e-9)
    assert single[-1].t == pairs[-1].t
    assert all(r.n >= 1 for r in pairs)


def test_landing_survives_restart(spark, small_feed):
    schema = small_feed.schema
    folder, chunks = land_in_parts(spark, small_feed, 3)
    out = tempfile.mkdtemp(prefix="tailpipe-land-")
    drop_file(spark, folder, chunks[0], schema, 0)
    land_records(stream_folder(spark, folder, schema), out)
    for i, c in enumerate(chunks[1:], start=1):
        drop_file(spark, folder, c, schema, i)
    landed = land_records(stream_folder(spark, folder, schema), out)
    expected = decode_message_records(small_feed)
    assert landed.count() == expected.count()
    assert landed.exceptAll(expected).count() == 0
    assert expected.exceptAll(landed).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == find_malformed(small_feed).count()


def test_line_training_matches_plain_loop_with_copies(spark, data_root):
    from tailpipe.streaming.jobs import stream_train_lines
    from tests.test_decode_bruteforce import decode

    odd = os.path.join(data_root, "odd")
    lines = sorted(
        ((r.file_name, r.line_no, r.line) for r in tables.feed_lines(spark, odd).collect() if len(r.line) > 0),
        key=lambda r: (r[0], r[1]),
    )
    w, b, t = np.zeros(10), 0.0, 1
    want = {}
    for idx, (_, _, text) in enumerate(lines):
        xs = []
        for _, row in decode(text) or []:
            x, y = row[:5] + row[6:], row[5]
            if None in x or y is None:
                continue
            x = np.array([float(v) for v in x])
            if np.isfinite(x).all() and np.isfinite(y):
                xs.append((x, y))
        if not xs:
            continue
        for x, y in xs:
            eta = 0.01 / t**0.25
            g = w @ x + b - y
            w = (1 - eta * 1e-4) * w - eta * g * x
            b -= eta * g
            t += 1
        want[idx] = (np.append(w, b), t, len(xs))
    got = {r.batch: r for r in stream_train_lines(spark, odd).collect()}
    assert sorted(got) == sorted(want)
    for idx, (theta, tt, n) in want.items():
        assert (got[idx].t, got[idx].n) == (tt, n)
        assert np.allclose(list(got[idx].weights) + [got[idx].intercept], theta, rtol=1e-8, atol=1e-8)


def test_grouped_training_flushes_a_short_last_group(spark, small_feed):
    folder = tempfile.mkdtemp(prefix="tailpipe-odd-count-")
    schema = small_feed.schema
    seven = small_feed.orderBy("topic", "partition", "offset").limit(7).collect()
    drop_file(spark, folder, seven[:3], schema, 0)
    drop_file(spark, folder, seven[3:], schema, 1)
    state = tempfile.mkdtemp()
    pairs = train_from_messages(spark, stream_folder(spark, folder, schema, 1), state, 2).orderBy("batch").collect()
    single = train_from_messages(spark, stream_folder(spark, folder, schema), tempfile.mkdtemp(), 1).orderBy("batch").collect()
    assert max(r.batch for r in pairs) == 3
    assert single[-1].t == pairs[-1].t
    assert np.allclose(single[-1].weights, pairs[-1].weights, rtol=1e-9)


def test_grouped_training_continues_a_short_last_group(spark, small_feed):
    schema = small_feed.schema
    ten = small_feed.orderBy("topic", "partition", "offset").limit(10).collect()
    folder, state = tempfile.mkdtemp(prefix="tailpipe-resumed-"), tempfile.mkdtemp()
    drop_file(spark, folder, ten[:5], schema, 0)
    train_from_messages(spark, stream_folder(spark, folder, schema), state, 2)
    drop_file(spark, folder, ten[5:], schema, 1)
    train_from_messages(spark, stream_folder(spark, folder, schema), state, 2)
    resumed = message_trainer(spark, state, 2).versions().orderBy("batch").collect()
    whole, other = tempfile.mkdtemp(prefix="tailpipe-whole-"), tempfile.mkdtemp()
    drop_file(spark, whole, ten, schema, 0)
    train_from_messages(spark, stream_folder(spark, whole, schema), other, 2)
    unbroken = message_trainer(spark, other, 2).versions().orderBy("batch").collect()
    assert [(r.batch, r.seq, r.t, r.n) for r in resumed] == [(r.batch, r.seq, r.t, r.n) for r in unbroken]
    assert np.allclose([r.weights for r in resumed], [r.weights for r in unbroken], rtol=1e-9)
