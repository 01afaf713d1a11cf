"""Least squares and learning settings against plain numpy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from tailpipe.plans import fitting
from tailpipe.plans.vehicles import compare_versions
from tailpipe.schema import FLAG_FEATURES, NUMERIC_FEATURES, RECORD_FIELDS, VEHICLE_TABLE_SCHEMA
from tailpipe.sources import tables


def plain_rows(vehicles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, features and label of the trainable rows in source order."""
    places, xs, ys = [], [], []
    for i, r in enumerate(vehicles.orderBy("row_id").collect()):
        values = [None if r[c] is None else float(r[c]) for c in RECORD_FIELDS]
        if None not in values and np.isfinite(values).all():
            places.append(i)
            xs.append(values[:5] + values[6:])
            ys.append(values[5])
    return np.array(places), np.array(xs), np.array(ys)


def test_least_squares(spark, sf001):
    vehicles = tables.vehicle_rows(spark, sf001)
    _, x, y = plain_rows(vehicles)
    full = np.column_stack([x, np.ones(len(x))])
    best = np.sqrt(np.mean((full @ np.linalg.lstsq(full, y, rcond=None)[0] - y) ** 2))
    fit = fitting.least_squares_fit(spark, sf001).first()
    assert fit["n"] == len(y)
    assert np.isclose(fit["rmse"], best, rtol=1e-9)
    assert np.isclose(np.sqrt(np.mean((x @ np.array(fit["weights"]) + fit["intercept"] - y) ** 2)), fit["rmse"], rtol=1e-9)
    assert np.isclose(fit["r2"], 1 - best**2 / y.var(), rtol=1e-9)
    versions = compare_versions(vehicles, tables.model_versions(spark, sf001))
    assert versions.agg({"rmse": "min"}).first()[0] >= fit["rmse"] * (1 - 1e-12)


def test_factors_merge_in_several_rounds(spark, sf001, monkeypatch):
    monkeypatch.setattr(fitting, "MERGED_AT_ONCE", 3)
    vehicles = tables.vehicle_rows(spark, sf001)
    many, one = (fitting.fit_least_squares(vehicles.repartition(n)).first() for n in (40, 1))
    assert many["n"] == one["n"]
    assert np.isclose(many["rmse"], one["rmse"], rtol=1e-9)


def test_least_squares_of_odd_tables(spark, sf001):
    """No rows, one row, and a label that never changes."""
    none = spark.createDataFrame([], VEHICLE_TABLE_SCHEMA)
    assert tuple(fitting.fit_least_squares(none).first()) == (0, None, None, None, None)
    row = (1, "a", 2.0, 4.0, 8.0, 6.0, 7.0, 210.0, True, False, False, False, False)
    for count in (1, 5):
        fit = fitting.fit_least_squares(spark.createDataFrame([row] * count, vehicle_order())).first()
        assert fit["n"] == count
        assert abs(fit["rmse"]) < 1e-9
        assert fit["r2"] is None


def vehicle_order() -> str:
    kinds = ["long", "string"] + ["double"] * 6 + ["boolean"] * 5
    return ", ".join(f"{c} {k}" for c, k in zip(["row_id", "model_key", *RECORD_FIELDS], kinds, strict=True))


def test_a_line_per_fuel_predicts_unseen_models(spark, sf01, tmp_path):
    """As well as separate fits, and the same again from the saved model."""
    rows = [r for r in tables.vehicle_rows(spark, sf01).collect() if all(r[c] is not None and np.isfinite(r[c]) for c in RECORD_FIELDS)]
    unseen = [r for r in rows if r.model_key is not None and hashlib.md5(r.model_key.encode()).hexdigest()[0] in "012"]
    seen = sorted(set(rows) - set(unseen), key=lambda r: r.row_id)
    found = {r.row_id: r for r in fitting.train_nonlinear_model(spark, sf01, f"{tmp_path}/m").collect()}
    assert {r.row_id: r.CO2_Emissions for r in unseen} == {k: r.label for k, r in found.items()}
    assert all(np.isfinite(r.prediction) for r in found.values())
    ours, plain = [], []
    for fuel in FLAG_FEATURES:
        train, test = ([r for r in part if [c for c in FLAG_FEATURES if r[c]] == [fuel]] for part in (seen, unseen))
        x, held = (np.array([[1, *(r[c] for c in NUMERIC_FEATURES)] for r in part]) for part in (train, test))
        w = np.linalg.lstsq(x, np.array([r.CO2_Emissions for r in train]), rcond=None)[0]
        plain += [p - r.CO2_Emissions for p, r in zip(held @ w, test, strict=True)]
        ours += [found[r.row_id].prediction - r.CO2_Emissions for r in test]
    assert np.sqrt(np.mean(np.square(ours))) <= 1.01 * np.sqrt(np.mean(np.square(plain)))
    again = {r.row_id: r for r in fitting.train_nonlinear_model(spark, sf01, f"{tmp_path}/m").collect()}
    assert again == found


def test_a_fuel_without_rows_follows_the_others(spark):
    rows = [(i, "a", 1.0 + i, 4.0, 8.0 + i % 3, 6.0, 7.0, 100.0 + 20 * i, i % 2 == 0, i % 2 == 1, False, False, False) for i in range(20)]
    vehicles = spark.createDataFrame(rows, vehicle_order())
    model = fitting.fit_by_fuel(vehicles)
    gas = vehicles.selectExpr("* except(Fuel_Type_D, Fuel_Type_E, Fuel_Type_Z)", "false Fuel_Type_D", "false Fuel_Type_E", "true Fuel_Type_Z")
    for r in fitting.predict_by_fuel(gas, model).collect():
        assert abs(r.prediction - r.CO2_Emissions) < 0.01
    nothing = fitting.fit_by_fuel(vehicles.limit(0))
    assert {r.prediction for r in fitting.predict_by_fuel(vehicles, nothing).collect()} == {None}
