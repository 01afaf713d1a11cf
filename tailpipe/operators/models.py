"""Choosing model versions from the model table.

The model table is written by training runs: one row per trained batch.  A
version is usable when its write committed and it carries weights.  Model
rows are model-sized (ten weights each), so a chosen version may be brought
to the driver and inlined into expressions as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """A linear model in the units it was trained in."""

    weights: tuple[float, ...]
    intercept: float
    seq: int | None = None
    t: int = 1
    means: tuple[float, ...] | None = None
    scales: tuple[float, ...] | None = None

    @classmethod
    def from_row(cls, row) -> "LinearModel":
        means = row["means"] if "means" in row.__fields__ else None
        scales = row["scales"] if "scales" in row.__fields__ else None
        standardised = means is not None and scales is not None
        return cls(
            weights=tuple(float(w) for w in row["weights"]),
            intercept=float(row["intercept"]),
            seq=row["seq"] if "seq" in row.__fields__ else None,
            t=int(row["t"]) if "t" in row.__fields__ and row["t"] is not None else 1,
            means=tuple(float(m) for m in means) if standardised else None,
            scales=tuple(float(s) for s in scales) if standardised else None,
        )


def usable_versions(versions: DataFrame) -> DataFrame:
    """Committed versions that carry weights."""
    return versions.filter(F.col("committed") & F.col("weights").isNotNull())


def first_per_run_batch(versions: DataFrame) -> DataFrame:
    """Keep the lowest seq of each (run_id, batch): later copies are replays.

    The model table is model-sized (one row per trained batch), so the
    window's shuffle by run is small.
    """
    w = Window.partitionBy("run_id", "batch").orderBy("seq")
    return versions.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_usable(versions: DataFrame) -> LinearModel:
    """The committed version with weights and the highest seq."""
    row = usable_versions(versions).orderBy(F.col("seq").desc()).limit(1).collect()
    if not row:
        raise ValueError("the model table holds no committed version with weights")
    return LinearModel.from_row(row[0])


def version_by_seq(versions: DataFrame, seq: int) -> LinearModel:
    """The version with this seq (committed or not) that carries weights."""
    rows = versions.filter((F.col("seq") == F.lit(seq)) & F.col("weights").isNotNull()).limit(1).collect()
    if not rows:
        raise ValueError(f"no model version with seq {seq} and weights")
    return LinearModel.from_row(rows[0])


def latest_of_run(versions: DataFrame, run_id: str) -> tuple[LinearModel, "Row"]:
    """A run's latest usable version, as a model and its row."""
    rows = (
        usable_versions(versions)
        .filter(F.col("run_id") == F.lit(run_id))
        .orderBy(F.col("seq").desc())
        .limit(1)
        .collect()
    )
    if not rows:
        raise ValueError(f"run {run_id!r} has no committed version with weights")
    return LinearModel.from_row(rows[0]), rows[0]
