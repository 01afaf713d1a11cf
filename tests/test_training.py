"""Training jobs on the small tables against plain loops; positions; registry idempotency."""

from __future__ import annotations

import hashlib
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tailpipe.operators.positions import add_positions, add_running_max_before
from tailpipe.plans import registry
from tailpipe.schema import FEATURES, LABEL
from tailpipe.sources import tables


def source_arrays(spark, data_dir, order):
    pdf = tables.vehicle_rows(spark, data_dir).toPandas()
    pdf = pdf.iloc[order(pdf)].reset_index(drop=True)
    x = pdf[FEATURES].astype(float).to_numpy()
    y = pdf[LABEL].astype(float).to_numpy()
    ok = np.isfinite(x).all(axis=1) & np.isfinite(y)
    return x, y, ok


def plain_replay(x, y, ok, means=None, scales=None, w=None, b=0.0, t=1, size=200, eta0=0.01, power_t=0.25, alpha=1e-4):
    w = np.zeros(x.shape[1]) if w is None else np.array(w, float)
    if means is not None:
        x = (x - means) / scales
    out = {}
    for bt in range(-(-len(y) // size)):
        sel = np.arange(bt * size, min((bt + 1) * size, len(y)))
        sel = sel[ok[sel]]
        if len(sel) == 0:
            continue
        for i in sel:
            eta = eta0 / t**power_t
            g = w @ x[i] + b - y[i]
            w = (1 - eta * alpha) * w - eta * g * x[i]
            b -= eta * g
            t += 1
        out[bt] = (np.append(w, b), t)
    return out


def check(result, want):
    got = {r.batch: r for r in result.collect()}
    assert sorted(got) == sorted(want)
    for bt, (theta, t) in want.items():
        assert got[bt].t == t
        assert np.allclose(list(got[bt].weights) + [got[bt].intercept], theta, rtol=1e-8, atol=1e-9)


def test_positions_match_row_number(spark):
    rows = [("a" if i % 3 else "b", i * 7 % 1000, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    got = add_positions(df, key="k", order=["k", "v"], group=["g"], counters={"pos": None, "odd": F.col("v") % 2 == 1}, bucket_rows=37)
    w = Window.orderBy("g", "k", "v")
    want = df.select("v", (F.row_number().over(w) - 1).alias("pos"), (F.sum((F.col("v") % 2 == 1).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, -1))).alias("odd"))
    a = {r.v: (r.pos, r.odd) for r in got.collect()}
    b = {r.v: (r.pos, r.odd or 0) for r in want.collect()}
    assert a == b


def test_running_max_before(spark):
    rows = [("t", i % 2, i // 2, (i * 37) % 101) for i in range(400)]
    df = spark.createDataFrame(rows, "topic string, p int, off long, ts long")
    got = add_running_max_before(df, "ts", "high", key="off", order=["off"], group=["topic", "p"], bucket_rows=13)
    w = Window.partitionBy("topic", "p").orderBy("off").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("p", "off", F.max("ts").over(w).alias("high"))
    assert {(r.p, r.off): r.high for r in got.collect()} == {(r.p, r.off): r.high for r in want.collect()}


def test_registry_merge_is_idempotent(spark, sf001):
    versions = tables.model_versions(spark, sf001)
    folder = tempfile.mkdtemp(prefix="tailpipe-registry-") + "/registry"
    first = registry.merge_into_registry(versions, folder).collect()
    again = registry.merge_into_registry(versions, folder).collect()
    part = registry.merge_into_registry(versions.filter(F.col("seq") % 2 == 0), folder).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again)) == sorted(map(tuple, part))
    assert len(registry._snapshots(spark, folder)) == 1
