"""Checks on the model table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tailpipe.plans.registry import weights_long
from tailpipe.sources import tables


def test_unequal_model_arrays_fail_the_job(spark, sf001):
    versions = tables.model_versions(spark, sf001).where(F.col("weights").isNotNull()).limit(1)
    assert weights_long(versions).count() == 11
    short = versions.withColumn("feature_names", F.slice("feature_names", 1, 7))
    with pytest.raises(Exception, match="unequal model arrays"):
        weights_long(short).collect()
