"""Retraining on the whole feed against the row-by-row rule, and who is in service afterwards."""

from __future__ import annotations

import numpy as np

from tailpipe.operators.models import usable_versions
from tailpipe.plans import release
from tailpipe.plans.messages import POSITION, decode_message_records
from tailpipe.schema import FEATURES, LABEL, MODEL_VERSION_SCHEMA
from tailpipe.sources import tables


def numbers(rows) -> np.ndarray:
    """Features and label of the rows in which all of them are present and finite."""
    values = [[None if r[c] is None else float(r[c]) for c in [*FEATURES, LABEL]] for r in rows]
    return np.array([v for v in values if None not in v and np.isfinite(v).all()])


def test_better_model_takes_over_once(spark, sf001, tmp_path):
    records = numbers(decode_message_records(tables.feed_messages(spark, sf001)).orderBy(*POSITION, "pos").collect())
    means, scales = records[:, :10].mean(axis=0), records[:, :10].std(axis=0)
    scales[scales == 0] = 1
    w, b = np.zeros(10), 0.0
    for t, row in enumerate(records, start=1):
        x, eta = (row[:10] - means) / scales, 0.01 / t**0.25
        g = w @ x + b - row[10]
        w, b = (1 - eta * 1e-4) * w - eta * g * x, b - eta * g
    vehicles = numbers(tables.vehicle_rows(spark, sf001).collect())
    error = np.sqrt(np.mean(((vehicles[:, :10] - means) / scales @ w + b - vehicles[:, 10]) ** 2))

    feed, source = tables.feed_messages(spark, sf001), tables.vehicle_rows(spark, sf001)
    nothing = spark.createDataFrame([], MODEL_VERSION_SCHEMA)
    first = release.release_if_better(feed, nothing, source, f"{tmp_path}/m").first()
    assert (first.serving_seq, first.n, first.serving_rmse, first.released) == (None, len(vehicles), None, True)
    assert np.isclose(first.candidate_rmse, error, rtol=1e-8)
    saved = spark.read.parquet(f"{tmp_path}/m").first()
    assert np.allclose(saved.weights, w, rtol=1e-7) and np.allclose(saved.means, means) and np.allclose(saved.scales, scales)
    # The same model again is no better than itself.
    second = release.release_if_better(feed, nothing, source, f"{tmp_path}/m").first()
    assert (second.serving_seq, second.released) == (saved.seq, False)
    assert spark.read.parquet(f"{tmp_path}/m").count() == 1


def test_saved_model_is_compared(spark, sf001):
    saved = usable_versions(tables.model_versions(spark, sf001)).agg({"seq": "max"}).first()[0]
    found = release.retrain_and_release(spark, sf001).first()
    assert found.serving_seq == saved
    assert found.released == (found.candidate_rmse < found.serving_rmse)


def test_feed_without_records(spark, sf001, tmp_path):
    empty = tables.feed_messages(spark, sf001).limit(0)
    found = release.release_if_better(empty, tables.model_versions(spark, sf001), tables.vehicle_rows(spark, sf001), f"{tmp_path}/m").first()
    assert found.candidate_rmse is None and not found.released
