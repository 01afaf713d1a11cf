"""Linear prediction as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tailpipe.functions.features import is_finite
from tailpipe.operators.models import LinearModel


def standardised(values: Sequence[Column], means: Sequence[float] | None, scales: Sequence[float] | None) -> list[Column]:
    """Feature expressions standardised by fixed means and scales, if given."""
    if means is None or scales is None:
        return list(values)
    return [(v - F.lit(float(m))) / F.lit(float(s)) for v, m, s in zip(values, means, scales)]


def dot_literal(weights: Sequence[float], values: Sequence[Column], intercept: float) -> Column:
    """w . x + b summed left to right, with the weights inlined as literals."""
    if len(weights) != len(values):
        raise ValueError(f"model has {len(weights)} weights for {len(values)} features")
    total = None
    for w, v in zip(weights, values):
        term = F.lit(float(w)) * v
        total = term if total is None else total + term
    return total + F.lit(float(intercept))


def predict(model: LinearModel, values: Sequence[Column]) -> Column:
    """Unclamped prediction of a fixed model, standardising when it stores statistics."""
    return dot_literal(model.weights, standardised(values, model.means, model.scales), model.intercept)


def predict_when_finite(model: LinearModel, numeric: Sequence[Column], flags: Sequence[Column]) -> Column:
    """Prediction, or null when a feature is null or not finite."""
    values = [c.cast("double") for c in numeric] + [c.cast("double") for c in flags]
    ok = None
    for c in numeric:
        term = is_finite(c)
        ok = term if ok is None else ok & term
    for c in flags:
        ok = ok & c.isNotNull()
    return F.when(ok, predict(model, values))


def predict_from_arrays(weights: Column, intercept: Column, features: Column, means: Column, scales: Column, d: int = 10) -> Column:
    """Prediction with the model in columns (after a join), standardising when means and scales are set.

    The dot product is unrolled over the ``d`` positions so it stays inside
    generated code; summation runs left to right like the literal form.
    """
    std = means.isNotNull() & scales.isNotNull()
    total = None
    for i in range(d):
        x = features[i]
        term = weights[i] * F.when(std, (x - means[i]) / scales[i]).otherwise(x)
        total = term if total is None else total + term
    return F.when(F.size(weights) == d, total + intercept).otherwise(
        F.raise_error(F.lit("model width differs from the feature vector")).cast("double")
    )
