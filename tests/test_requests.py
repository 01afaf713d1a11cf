"""Scoring requests: recorded emissions beside predictions, and times without a model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tailpipe.plans.requests import compare_with_recorded, request_features, score_as_of, score_requests, with_defaults
from tailpipe.schema import FEATURES, LABEL, NUMERIC_FEATURES
from tailpipe.sources import tables


def test_recorded_emissions(spark, sf001):
    """Served predictions against a plain loop, with repeated vehicles and both zeros."""
    requests, versions = tables.prediction_requests(spark, sf001), tables.model_versions(spark, sf001)
    asked = {r["request_id"]: tuple(r["features"]) for r in request_features(spark, sf001).collect()}
    some = with_defaults(requests).where("fuel_type = 'D'").limit(30)
    flags = [F.lit(c == "Fuel_Type_D").alias(c) for c in FEATURES[5:]]
    inputs = ["engine_size", "cylinders", "fuel_city", "fuel_hwy", "fuel_comb"]
    alike = some.select(*[(F.col(a).cast("double")).alias(b) for a, b in zip(inputs, NUMERIC_FEATURES, strict=True)], (F.rand(1) * 100).alias(LABEL), *flags)
    zero = requests.limit(1).withColumn("request_id", F.lit(-1).cast("long")).withColumn("engine_size", F.lit(0.0)).withColumn("fuel_type", F.lit("D"))
    zero = zero.fillna(4).withColumn("cylinders", F.lit(4)).withColumn("pinned_seq", F.lit(None).cast("long"))
    zero = zero.withColumns({c: F.lit(5.0) for c in inputs[2:]})
    twin = [(-0.0, 4.0, 5.0, 5.0, 5.0, 111.0, True, False, False, False, False)]
    twin = spark.createDataFrame(twin, "a double, b double, c double, d double, e double, y double, f boolean, g boolean, h boolean, i boolean, j boolean")
    vehicles = alike.union(alike).select(*NUMERIC_FEATURES, LABEL, *FEATURES[5:]).union(twin).checkpoint()
    plain: dict = {}
    for r in vehicles.collect():
        values = [None if r[c] is None else float(r[c]) for c in FEATURES]
        if None not in values and np.isfinite(values).all():
            plain.setdefault(tuple(values), []).append(r[LABEL])
    served = {r["request_id"]: r for r in score_requests(spark, sf001).where("valid").collect()}
    found = {r["request_id"]: r for r in compare_with_recorded(requests.union(zero), versions, vehicles).collect()}
    assert found[-1]["vehicles"] == 1
    assert found.pop(-1)["recorded"] == 111.0
    assert sorted(found) == sorted(served)
    for i, r in found.items():
        labels = plain.get(asked[i], [])
        assert (r["vehicles"], r["model_seq"], r["prediction"]) == (len(labels), served[i]["model_seq"], served[i]["prediction"])
        assert r["recorded"] is None if not labels else np.isclose(r["recorded"], np.mean(labels))
        assert r["error"] is None if not labels else np.isclose(r["error"], r["prediction"] - np.mean(labels))
    assert sum(r["vehicles"] > 0 for r in found.values()) >= 20


def test_live_models_without_a_usable_one(spark, sf001):
    requests = tables.prediction_requests(spark, sf001)
    found = score_as_of(requests, tables.model_versions(spark, sf001).where("not committed"))
    assert found.count() == requests.count()
    assert found.where("model_seq is not null or prediction is not null").count() == 0
