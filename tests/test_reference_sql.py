"""Each job against its reference SQL in DuckDB, on the sf0.01 and odd tables."""

from __future__ import annotations

import os

import pytest

from tailpipe.plans import messages, metrics, registry, requests, vehicles
from tests.compare import duck, same_rows

CASES = [
    (vehicles.drop_null_features, vehicles.KEEP_PRESENT_FEATURES_SQL),
    (vehicles.exclusion_counts, vehicles.EXCLUSION_COUNTS_SQL),
    (vehicles.fuel_flag_audit, vehicles.FUEL_FLAG_AUDIT_SQL),
    (vehicles.duplicate_vehicles, vehicles.DUPLICATE_VEHICLES_SQL),
    (vehicles.batch_rmse, vehicles.RMSE_PER_BATCH_SQL),
    (vehicles.feature_scaling_stats, vehicles.SCALING_STATS_SQL),
    (vehicles.linear_predict, vehicles.LINEAR_PREDICT_SQL),
    (vehicles.rmse_by_fuel_type, vehicles.RMSE_BY_FUEL_SQL),
    (vehicles.error_by_vehicle_model, vehicles.ERROR_BY_MODEL_KEY_SQL),
    (vehicles.version_comparison, vehicles.COMPARE_VERSIONS_SQL),
    (vehicles.vehicle_validation, vehicles.VALIDATE_VEHICLES_SQL),
    (vehicles.training_examples, vehicles.TRAINING_EXAMPLES_SQL),
    (registry.model_weights_long, registry.WEIGHTS_LONG_SQL),
    (registry.model_as_of, registry.MODELS_AS_OF_NOW_SQL),
    (requests.request_features, requests.ENCODE_REQUESTS_SQL),
    (requests.score_requests_as_of, requests.SCORE_AS_OF_SQL),
    (registry.latest_model, registry.LATEST_PER_RUN_SQL),
    (registry.model_registry_merge, registry.REGISTRY_SQL),
    (registry.learning_curve, registry.CURVE_OF_RUNS_SQL),
    (registry.run_summary, registry.SUMMARISE_RUNS_SQL),
    (registry.batch_gaps, registry.BATCH_GAPS_SQL),
    (registry.weight_change, registry.STEP_SIZES_SQL),
    (registry.format_metrics, registry.RENDER_METRICS_SQL),
    (metrics.metrics_series, metrics.UNZIP_SERIES_SQL),
    (metrics.metric_snapshot_quarantine, metrics.UNREADABLE_SNAPSHOTS_SQL),
    (metrics.learning_curve_latest, metrics.CURRENT_CURVES_SQL),
    (metrics.metric_restarts, metrics.FIND_RESTARTS_SQL),
    (requests.request_defaults, requests.REQUEST_DEFAULTS_SQL),
    (requests.validate_requests, requests.VALIDATE_SQL),
    (requests.request_violation_counts, requests.VIOLATIONS_DAILY_SQL),
    (requests.score_requests, requests.SCORE_SQL),
    (requests.prediction_summary_daily, requests.SUMMARISE_DAILY_SQL),
    (messages.partition_offsets, messages.SUMMARISE_PARTITIONS_SQL),
    (messages.late_messages, messages.FIND_LATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = os.path.join(data_root, scale)
    result = job(spark, data_dir)
    names, expected = duck(data_dir, sql)
    assert result.columns == names
    ok, why = same_rows(result.collect(), expected)
    assert ok, why


@pytest.mark.parametrize("job,sql", [(messages.late_messages, messages.FIND_LATE_SQL)], ids=["late_messages"])
def test_late_messages_where_some_are_late(spark, data_root, job, sql):
    data_dir = os.path.join(data_root, "sf0.1")
    names, expected = duck(data_dir, sql)
    assert expected, "sf0.1 holds late messages"
    ok, why = same_rows(job(spark, data_dir).collect(), expected)
    assert ok, why
