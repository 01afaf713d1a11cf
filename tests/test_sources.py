"""Text and CSV files with odd content."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tailpipe.sources import tables
from tailpipe.sources.csv import read_vehicle_csv, write_vehicle_csv
from tailpipe.sources.lines import read_feed_files


def test_text_files(spark, tmp_path):
    """Numbered lines whatever the split size, with odd separators inside."""
    texts = {"a.ndjson": "one\n\n\r\ntwo x\x0b\n  \nlast", "b.ndjson": "", "c.ndjson": "x" * 5000 + "\n" + "[1]\n" * 3000 + "\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    want = [(n, i, x) for n, text in texts.items() for i, x in enumerate(text.split("\n"), start=1) if x]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "1000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(map(tuple, read_feed_files(spark, str(tmp_path)).collect())) == sorted(want)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_feed_files(spark, os.path.join(tmp_path, "missing"))


def test_csv_with_line_breaks(spark, sf001, tmp_path):
    odd = tables.vehicle_rows(spark, sf001).limit(20).withColumn("model_key", F.lit('two\nlines, "quoted" \\ and\n\nmore'))
    write_vehicle_csv(odd, f"{tmp_path}/csv")
    loaded = read_vehicle_csv(spark, f"{tmp_path}/csv", multi_line=True)
    assert loaded.count() == 20
    assert loaded.exceptAll(odd).count() == 0
