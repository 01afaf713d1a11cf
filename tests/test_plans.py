"""Physical plans: scoring stays in the JVM, filters and pruning reach the scan, no global window over rows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tailpipe.operators.models import latest_usable
from tailpipe.plans import messages, requests, vehicles
from tailpipe.sources import tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_request_scoring_has_no_python(spark, sf001):
    text = plan_text(requests.score(tables.prediction_requests(spark, sf001), tables.model_versions(spark, sf001)))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "BroadcastHashJoin" in text


def test_prediction_has_no_python_and_prunes_columns(spark, sf001):
    model = latest_usable(tables.model_versions(spark, sf001))
    text = plan_text(vehicles.predict_rows(tables.vehicle_rows(spark, sf001), model))
    assert "EvalPython" not in text
    assert "model_key" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_filters_reach_the_scan(spark, sf001):
    model = latest_usable(tables.model_versions(spark, sf001))
    text = plan_text(vehicles.rmse_by_fuel(tables.vehicle_rows(spark, sf001), model))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "IsNotNull(Fuel_Type_D)" in pushed[0]


def test_batch_ranks_use_bucketed_windows(spark, sf001):
    text = plan_text(vehicles.batch_rmse(spark, sf001))
    assert "hashpartitioning(_pos_bucket" in text
    # The only single-partition exchange feeds the small per-bucket count table.
    assert text.count("SinglePartition") <= 1


def test_late_messages_do_not_window_whole_partitions(spark, sf001):
    text = plan_text(messages.find_late(tables.feed_messages(spark, sf001)))
    windows = [line for line in text.splitlines() if "windowspecdefinition" in line and "max(timestamp" in line]
    # The row-level running maximum is partitioned by bucket as well as by topic partition.
    assert windows and all("_pos_bucket" in w.split("windowspecdefinition(")[1].split("ASC")[0] for w in windows)
