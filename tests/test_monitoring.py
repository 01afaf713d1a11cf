"""Drift jobs against a pandas computation over the decoded records."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.operators.models import latest_usable
from tailpipe.plans import messages, monitoring
from tailpipe.schema import FEATURES, LABEL
from tailpipe.sources import tables


@pytest.fixture(scope="module")
def decoded(spark, sf01):
    days = tables.feed_messages(spark, sf01).select("topic", "partition", "offset", F.to_date("timestamp").alias("day"))
    recs = messages.decode_messages(spark, sf01).filter(fx.trainable())
    return recs.join(days, ["topic", "partition", "offset"]).toPandas()


def test_feature_drift_daily(spark, sf01, decoded):
    got = {(r.day, r.feature): r for r in monitoring.feature_drift_daily(spark, sf01).collect()}
    for (day, ), part in decoded.groupby(["day"]):
        for c in FEATURES + [LABEL]:
            x = part[c].astype(float).to_numpy()
            r = got[(day, c)]
            assert r.n == len(x)
            assert r.mean == pytest.approx(x.mean(), rel=1e-9)
            assert r.stddev == pytest.approx(x.std(), rel=1e-7, abs=1e-9)
            assert (r.min, r.max) == (x.min(), x.max())
    assert len(got) == decoded["day"].nunique() * 11


def test_feed_error_daily(spark, sf01, decoded):
    model = latest_usable(tables.model_versions(spark, sf01))
    got = {r.day: r for r in monitoring.feed_error_daily(spark, sf01).collect()}
    x = decoded[FEATURES].astype(float).to_numpy()
    err = x @ np.array(model.weights) + model.intercept - decoded[LABEL].to_numpy()
    decoded = decoded.assign(err=err)
    assert set(got) == set(decoded["day"])
    for day, part in decoded.groupby("day"):
        r = got[day]
        assert r.n == len(part) and r.model_seq == model.seq
        assert r.rmse == pytest.approx(np.sqrt(np.mean(part.err**2)), rel=1e-9)
        assert r.mae == pytest.approx(np.mean(np.abs(part.err)), rel=1e-9)


def test_drift_alerts(spark, sf01):
    versions = tables.model_versions(spark, sf01)
    ref = versions.filter("committed AND means IS NOT NULL AND scales IS NOT NULL").orderBy(F.col("seq").desc()).first()
    stats = {(r.day, r.feature): r.mean for r in monitoring.feature_drift_daily(spark, sf01).collect()}
    got = monitoring.drift_alerts(spark, sf01).collect()
    assert len(got) == sum(1 for (_, f) in stats if f != LABEL)
    for r in got:
        i = FEATURES.index(r.feature)
        z = (stats[(r.day, r.feature)] - ref.means[i]) / ref.scales[i]
        assert r.model_seq == ref.seq and r.z == pytest.approx(z, rel=1e-12) and r.alert == (abs(z) > 3.0)
