"""Intermediate tables that a job writes and removes."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from tailpipe.session import passing_tables, write_once


def test_passing_tables_go_and_results_stay(spark):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with passing_tables(spark, "test") as write:
        halves = write(spark.range(10).selectExpr("id div 2 AS half").groupBy("half").count())
        files = [urlparse(f).path for f in halves.inputFiles()]
        assert files and all(os.path.exists(f) for f in files)
        kept = write_once(halves.where("half > 2"), "test")
    assert not any(os.path.exists(f) for f in files)
    assert sorted(map(tuple, kept.collect())) == [(3, 2), (4, 2)]
    assert spark.conf.get(setting) == before
