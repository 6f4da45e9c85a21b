"""Declared schemas of the input tables."""

from __future__ import annotations

from zonecast.config import DEFAULTS, MonitorConfig

ALERT_FLAGS = ("drift_breached", "performance_degraded", "retrain_trigger_fired")

BREACH_DETAILS = (
    "psi_breaches array<string>, psi_breaches_exempt_from_trigger array<string>, "
    "null_rate_breaches array<string>, correlation_breaches array<string>, "
    "label_kl_breached boolean, label_kl_value double, "
    "zone_bias_breaches array<bigint>, zone_calibration_breaches array<bigint>, variance_breached boolean"
)


def performance_types(config: MonitorConfig = DEFAULTS.monitor) -> dict[str, str]:
    """Return the names and types of the forecast performance metrics, in column order."""
    per_window = {"rmse": "double", "mae": "double", "n_preds": "bigint"}
    return {
        **{
            f"{metric}_{hours}h": dtype
            for hours in config.error_hours
            for metric, dtype in per_window.items()
        },
        "zones_with_bias_alert": "bigint",
        "zones_with_calibration_alert": "bigint",
        "prediction_variance_current": "double",
        "prediction_variance_breached": "boolean",
    }


def measure_types(config: MonitorConfig = DEFAULTS.monitor) -> dict[str, str]:
    """Return the names and types of the metrics in a wide metrics row, in column order."""
    per_feature = ("psi", "null_rate_ratio", "corr_drop_pct")
    return {
        **{
            f"{metric}__{feature}": "double"
            for metric in per_feature
            for feature in config.features
        },
        "label_kl": "double",
        **performance_types(config),
        **dict.fromkeys(ALERT_FLAGS, "boolean"),
    }


TRIP_RECORDS = (
    "file_month string, tpep_pickup_datetime timestamp_ntz, pulocationid bigint, passenger_count int, "
    "trip_distance double, store_and_fwd_flag string"
)
DELIVERY = (
    "record_id bigint, tpep_pickup_datetime timestamp_ntz, pulocationid bigint, passenger_count int, "
    "trip_distance double"
)
LANDED_DELIVERY = f"file_month string, {DELIVERY}"
DELIVERY_REPORTS = (
    "file_month string, path string, refusal string, unread_values map<string, bigint>"
)
ZONE_LOOKUP = "locationid bigint, borough string, zone_name string"
WEATHER_MEASURES = "temperature_2m double, precipitation double, windspeed_10m double"
WEATHER_LINES = (
    f"line_id bigint, source_file string, obs_time timestamp_ntz, {WEATHER_MEASURES}"
)
WEATHER_ARCHIVE = (
    f"payload_id bigint, pos int, hour_ts timestamp_ntz, {WEATHER_MEASURES}"
)
DEMAND_POSTS = "post_id bigint, zone_id bigint, ts timestamp_ntz, trip_count double, is_actual int, received_at timestamp_ntz"
PREDICTION_LOG = (
    "zone_id bigint, target_ts timestamp_ntz, predicted_demand double, model_name string, model_version string, "
    "logged_at timestamp_ntz, feat_zone_id bigint, feat_hour_of_day int, feat_day_of_week int, feat_month int, "
    "feat_is_weekend int, feat_lag_1h double, feat_lag_24h double, feat_lag_168h double, "
    "feat_rolling_mean_3h double, feat_rolling_mean_24h double, feat_temperature_2m double, "
    "feat_precipitation double, feat_windspeed_10m double"
)
REFERENCE_PROFILES = (
    "snapshot_tag string, feature string, frozen_at timestamp_ntz, dtype string, null_rate double, "
    "mean_value double, std_value double, min_value double, max_value double, percentiles array<double>, "
    "bin_edges array<double>, bin_counts array<bigint>"
)
REFERENCE_CATEGORIES = (
    "snapshot_tag string, feature string, category string, n_rows bigint, frequency double, n_unique bigint, "
    "null_rate double"
)
METRIC_ROWS = "write_id bigint, model_id bigint, as_of timestamp_ntz, " + ", ".join(
    f"{name} {dtype}" for name, dtype in measure_types().items()
)
ALERT_LOG = (
    "alert_id bigint, model_id bigint, as_of timestamp_ntz, drift_breached boolean, performance_degraded boolean, "
    f"retrain_trigger_fired boolean, breach_details struct<{BREACH_DETAILS}>"
)
RETRAIN_EVENTS = (
    "event_id bigint, model_id bigint, as_of timestamp_ntz, attempted boolean, promoted boolean, reason string, "
    "champion_rmse double, challenger_rmse double, improvement_pct double, new_model_version string, "
    "new_reference_snapshot_path string"
)
TUNING_RESULTS = (
    "as_of timestamp_ntz, max_leaves int, min_leaf_rows int, n_fit bigint, n_tuning bigint, n_holdout bigint, "
    "best_iteration int, tuning_rmse double, holdout_rmse double, champion_rmse double, chosen boolean"
)

TABLES = {
    "trip_records": TRIP_RECORDS,
    "zone_lookup": ZONE_LOOKUP,
    "weather_payloads": "payload_id bigint, body string",
    "weather_lines": WEATHER_LINES,
    "demand_posts": DEMAND_POSTS,
    "prediction_log": PREDICTION_LOG,
    "score_requests": "request_id bigint, target_ts timestamp_ntz, zone_ids array<bigint>, received_at timestamp_ntz",
    "reference_profiles": REFERENCE_PROFILES,
    "reference_zones": "snapshot_tag string, zone_id bigint, row_count bigint",
    "metric_rows": METRIC_ROWS,
    "alert_log": ALERT_LOG,
    "retrain_events": RETRAIN_EVENTS,
}
