"""The command-line runner calls a job and writes its result."""

from __future__ import annotations

import tempfile

from tailpipe.__main__ import main


def test_cli_writes_job_output(spark, sf001):
    out = tempfile.mkdtemp(prefix="tailpipe-cli-") + "/exclusions"
    main(["plans.vehicles.exclusion_counts", sf001, "--out", out])
    rows = spark.read.parquet(out).collect()
    assert sum(r.rows for r in rows) == spark.read.parquet(f"{sf001}/vehicle_rows.parquet").count()
