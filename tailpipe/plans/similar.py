"""Recorded vehicles that are most like a requested one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailpipe.functions import features as fx
from tailpipe.operators.neighbours import summarise_nearest
from tailpipe.plans.requests import encode_requests
from tailpipe.schema import FUEL_LETTERS, LABEL, NUMERIC_FEATURES
from tailpipe.sources import tables


def find_similar(requests: DataFrame, vehicles: DataFrame, k: int = 10) -> DataFrame:
    """Emissions of the ``k`` vehicles of the same fuel that are nearest to each valid request.

    Nearness is measured over the five measurements, each in deviations of all
    usable vehicles.  Vehicles as near as the last one count too.  Equal vehicles
    and equal requests are brought together first, so each comparison is made once.
    Without a vehicle of that fuel, ``vehicles`` is 0 and the rest null.
    """
    usable = vehicles.filter(fx.trainable())
    found = usable.agg(*[F.stddev_pop(c) for c in NUMERIC_FEATURES]).first()
    scales = [s or 1.0 for s in found]

    def place(values: list) -> F.Column:
        # Adding 0.0 makes -0.0 and 0.0 the same.
        return F.array(*[(v + F.lit(0.0)) / F.lit(s) for v, s in zip(values, scales, strict=True)])

    known = usable.select(fx.fuel_class().alias("kind"), place([F.col(c) for c in NUMERIC_FEATURES]).alias("x"), LABEL)
    points = known.filter(F.col("kind").isin(FUEL_LETTERS)).groupBy("kind", "x").agg(
        F.count("*").alias("n"), F.sum(LABEL).alias("total"), F.min(LABEL).alias("low"), F.max(LABEL).alias("high")
    )
    count = len(NUMERIC_FEATURES)
    flags = F.slice("features", count + 1, len(FUEL_LETTERS))
    kind = F.element_at(F.array(*map(F.lit, FUEL_LETTERS)), F.array_position(flags, F.lit(1.0)).cast("int"))
    asked = encode_requests(requests).select("request_id", kind.alias("kind"), place([F.get("features", F.lit(i)) for i in range(count)]).alias("x"))
    nearest = summarise_nearest(asked.select("kind", "x").distinct(), points, k)
    return asked.join(nearest, ["kind", "x"], "left").select(
        "request_id",
        F.coalesce("n", F.lit(0)).alias("vehicles"),
        "max_distance",
        F.col("mean").alias("mean_co2"),
        F.col("low").alias("min_co2"),
        F.col("high").alias("max_co2"),
    )


def similar_vehicles(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """What the recorded vehicles most like each requested one emit, as evidence for or against a prediction."""
    return find_similar(tables.prediction_requests(spark, data_dir), tables.vehicle_rows(spark, data_dir), k)
