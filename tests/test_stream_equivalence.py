"""Streaming jobs end with the same content as their batch definitions; quantiles within tolerance."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.operators.models import latest_usable
from tailpipe.operators.scoring import predict
from tailpipe.plans import messages, requests, vehicles
from tailpipe.sources import tables
from tailpipe.streaming import jobs


def as_set(df):
    return {tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()}


def test_score_feed_records_equals_batch(spark, sf001):
    model = latest_usable(tables.model_versions(spark, sf001))
    streamed = jobs.score_feed_records(spark, sf001)
    batch = jobs.score_records(tables.feed_messages(spark, sf001), model)
    assert as_set(streamed) == as_set(batch)
    assert streamed.count() == messages.decode_messages(spark, sf001).count()


def test_stream_batch_rmse_equals_records(spark, sf001):
    model = latest_usable(tables.model_versions(spark, sf001))
    streamed = {(r.partition, r.offset): (r.n, r.rmse) for r in jobs.stream_batch_rmse(spark, sf001).collect()}
    recs = messages.decode_messages(spark, sf001).filter(fx.trainable())
    pred = predict(model, fx.feature_columns()) - F.col("CO2_Emissions")
    want = recs.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(pred * pred)).alias("rmse"))
    want = {(r.partition, r.offset): (r.n, r.rmse) for r in want.collect()}
    assert streamed.keys() == want.keys()
    for k, (n, rmse) in want.items():
        assert streamed[k][0] == n and math.isclose(streamed[k][1], rmse, rel_tol=1e-12)


def test_feed_monitor_equals_counts_at_rest(spark, sf001):
    got = {(r.topic, r.partition): r[2:] for r in jobs.stream_feed_monitor(spark, sf001).collect()}
    feed = tables.feed_messages(spark, sf001)
    recs = messages.decode_messages(spark, sf001)
    msgs = feed.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("last_offset"))
    bad = messages.find_malformed(feed).groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("malformed"))
    rc = recs.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("records"), F.count_if(fx.trainable()).alias("trainable"))
    want = msgs.join(bad, ["topic", "partition"], "left").join(rc, ["topic", "partition"], "left").fillna(0)
    want = {(r.topic, r.partition): (r.messages, r.malformed, r.records, r.trainable, r.last_offset) for r in want.collect()}
    assert got == want


def test_score_requests_stream_equals_bulk(spark, sf001):
    streamed = jobs.score_requests_stream(spark, sf001)
    bulk = requests.score(tables.prediction_requests(spark, sf001), tables.model_versions(spark, sf001))
    assert as_set(streamed) == as_set(bulk)


def test_relay_stream_equals_batch(spark, sf001):
    streamed = jobs.ndjson_relay(spark, sf001)
    batch = messages.relay_lines(tables.feed_lines(spark, sf001))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


def test_residual_quantiles_rank_tolerance(spark, sf01):
    model = latest_usable(tables.model_versions(spark, sf01))
    got = {r.fuel: r for r in vehicles.abs_error_quantiles(tables.vehicle_rows(spark, sf01), model).collect()}
    rows = tables.vehicle_rows(spark, sf01).filter(fx.trainable())
    err = F.abs(predict(model, fx.feature_columns()) - F.col("CO2_Emissions"))
    per_fuel = {}
    for r in rows.select(fx.fuel_class().alias("fuel"), err.alias("a")).collect():
        per_fuel.setdefault(r.fuel, []).append(r.a)
    assert set(got) == set(per_fuel)
    for fuel, values in per_fuel.items():
        a = np.sort(np.array(values))
        n = len(a)
        assert got[fuel].n == n
        for q, v in ((0.5, got[fuel].p50), (0.9, got[fuel].p90), (0.99, got[fuel].p99)):
            ranks = np.flatnonzero(a == v) + 1
            assert len(ranks) > 0, (fuel, q)
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1, (fuel, q)
