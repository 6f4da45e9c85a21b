"""Diagnostic reports that assess alert quality from the stored monitoring history."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from zonecast.config import DEFAULTS
from zonecast.functions.clock import Period
from zonecast.operators import diagnostics
from zonecast.queries import inputs
from zonecast.queries.inputs import (
    ACTUALS_CTE,
    ALERTS_CTE,
    EVENTS_CTE,
    METRICS_CTE,
    sql_long,
)

_WATCHED = DEFAULTS.monitor.features
_SEASONAL = DEFAULTS.monitor.psi_exempt


def breach_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breach rate of each check type per model.

    A check that almost always or almost never fires is uninformative and needs a different threshold.
    """
    return diagnostics.compute_breach_rates(inputs.metrics(spark, data_dir))


BREACH_RATES_SQL = f"""
WITH {METRICS_CTE}
SELECT model_id, count(*) AS n_evaluations, avg(drift_breached::INT) AS drift_rate,
       avg(performance_degraded::INT) AS degraded_rate, avg(prediction_variance_breached::INT) AS variance_rate,
       avg(zones_with_bias_alert) AS mean_bias_zones, max(zones_with_bias_alert) AS max_bias_zones,
       avg(zones_with_calibration_alert) AS mean_calibration_zones,
       max(zones_with_calibration_alert) AS max_calibration_zones
FROM metrics GROUP BY model_id
"""


def drift_false_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift false alarm and miss rates per model and month, using degraded performance as ground truth."""
    return diagnostics.compute_false_alarms(inputs.metrics(spark, data_dir))


DRIFT_FALSE_ALARMS_SQL = f"""
WITH {METRICS_CTE}
SELECT model_id, date_trunc('month', as_of)::DATE AS month_start,
       count(*) FILTER (NOT performance_degraded) AS n_healthy, count(*) FILTER (performance_degraded) AS n_degraded,
       count(*) FILTER (drift_breached AND NOT performance_degraded) / nullif(n_healthy, 0) AS false_alarm_rate,
       count(*) FILTER (performance_degraded AND NOT drift_breached) / nullif(n_degraded, 0) AS miss_rate
FROM metrics GROUP BY 1, 2
"""


def breaching_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drift breaches and the resulting retraining triggers per model, check type and feature."""
    return diagnostics.summarise_feature_breaches(inputs.alerts(spark, data_dir))


BREACHING_FEATURES_SQL = f"""
WITH {ALERTS_CTE},
listed AS (
    SELECT alert_id, 'psi' AS kind, unnest(breach_details.psi_breaches) AS feature FROM alerts
    UNION SELECT alert_id, 'null_rate', unnest(breach_details.null_rate_breaches) FROM alerts
    UNION SELECT alert_id, 'correlation', unnest(breach_details.correlation_breaches) FROM alerts
)
SELECT model_id, kind, feature, count(*) AS n_breaches, count(*) FILTER (retrain_trigger_fired) AS n_fired,
       min(as_of) AS first_breach, max(as_of) AS last_breach
FROM listed JOIN alerts USING (alert_id) WHERE feature IS NOT NULL GROUP BY ALL
"""


def psi_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's monitored features by mean population stability index (PSI).

    Identifies the features causing persistent drift alerts. Null and non-finite values are ignored, and
    features with no valid values rank last.
    """
    return diagnostics.rank_features_by_psi(inputs.metrics(spark, data_dir))


PSI_FEATURE_RANKING_SQL = f"""
WITH {METRICS_CTE}
SELECT model_id, feature, count(*) FILTER (isfinite(x)) AS n_values, avg(x) FILTER (isfinite(x)) AS mean_psi,
       (row_number() OVER (PARTITION BY model_id ORDER BY round(mean_psi, 9) DESC NULLS LAST, feature))::INT AS psi_rank
FROM ({sql_long("metrics", "model_id", _WATCHED, "psi__")}) GROUP BY model_id, feature
"""


def weekly_trigger_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's weekly trigger rate and its mean over the first and last four weeks.

    A rising rate suggests model staleness, while a flat rate suggests noise. Weeks start on Monday.
    """
    return diagnostics.compute_trigger_trend(inputs.metrics(spark, data_dir))


WEEKLY_TRIGGER_TREND_SQL = f"""
WITH {METRICS_CTE},
weeks AS (
    SELECT model_id, date_trunc('week', as_of)::DATE AS week_start, count(*) AS n_evaluations,
           avg(retrain_trigger_fired::INT) AS trigger_rate
    FROM metrics GROUP BY ALL
)
SELECT * FROM weeks JOIN (
    SELECT model_id, list_avg(list(trigger_rate ORDER BY week_start)[:4]) AS first4_rate,
           list_avg(list(trigger_rate ORDER BY week_start DESC)[:4]) AS last4_rate
    FROM weeks GROUP BY model_id
) USING (model_id)
"""


def monthly_weather_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly mean PSI for the two trigger-exempt weather features to show whether drift is seasonal."""
    psi_columns = {
        "temperature_psi": "psi__temperature_2m",
        "windspeed_psi": "psi__windspeed_10m",
    }
    return diagnostics.compute_monthly_means(
        inputs.metrics(spark, data_dir), psi_columns
    )


MONTHLY_WEATHER_PSI_SQL = f"""
WITH {METRICS_CTE}
SELECT model_id, date_trunc('month', as_of)::DATE AS month_start, count(*) AS n_evaluations,
       avg(psi__temperature_2m) FILTER (isfinite(psi__temperature_2m)) AS temperature_psi,
       avg(psi__windspeed_10m) FILTER (isfinite(psi__windspeed_10m)) AS windspeed_psi
FROM metrics GROUP BY ALL
"""


def top_flagged_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequently flagged zones per model and alert type (bias or calibration).

    Ties are broken by lowest zone ID. ``n_zones_flagged`` shows whether alerts are concentrated in a few zones.
    """
    return diagnostics.get_most_flagged_zones(inputs.alerts(spark, data_dir))


_RANKED_ZONES = f"""{ALERTS_CTE},
flags AS (
    SELECT model_id, as_of, 'bias' AS kind, unnest(breach_details.zone_bias_breaches) AS zone_id FROM alerts
    UNION SELECT model_id, as_of, 'calibration', unnest(breach_details.zone_calibration_breaches) FROM alerts
),
ranked AS (
    SELECT model_id, kind, zone_id,
           (row_number() OVER (PARTITION BY model_id, kind ORDER BY count(*) DESC, zone_id))::INT AS zone_rank,
           count(*) AS hours_flagged, count(*) OVER (PARTITION BY model_id, kind) AS n_zones_flagged
    FROM flags WHERE zone_id IS NOT NULL GROUP BY model_id, kind, zone_id
)"""
TOP_FLAGGED_ZONES_SQL = (
    f"WITH {_RANKED_ZONES} SELECT * FROM ranked WHERE zone_rank <= 15"
)


def flagged_zone_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean observed trips per hour for the ten zones each model flags most often for bias.

    Shows whether these are simply low-demand zones. Zones with no observations are omitted.
    """
    return diagnostics.compute_flagged_zone_volume(
        inputs.alerts(spark, data_dir), inputs.actuals(spark, data_dir)
    )


FLAGGED_ZONE_VOLUME_SQL = f"""
WITH {_RANKED_ZONES}, {ACTUALS_CTE}
SELECT model_id, zone_id, hours_flagged, count(*) AS n_hours, avg(trip_count) AS avg_trips
FROM ranked JOIN actuals USING (zone_id)
WHERE kind = 'bias' AND zone_rank <= 10 AND is_actual = 1 AND isfinite(trip_count) GROUP BY ALL
"""


def weather_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged temperature and wind speed for a July and a December week with the reference snapshot.

    A week that covers only a small part of the reference range can have a high PSI without real drift.
    """
    weeks = {
        "july": Period(datetime(2024, 7, 8), datetime(2024, 7, 15)),
        "december": Period(datetime(2024, 12, 8), datetime(2024, 12, 15)),
    }
    profiles = inputs.load_first_snapshot(spark, data_dir).profiles
    return diagnostics.compute_feature_ranges(
        inputs.load_logged_inputs(spark, data_dir), profiles, weeks, _SEASONAL
    )


WEATHER_FEATURE_RANGES_SQL = f"""
WITH wanted AS (
    SELECT *, unnest(['temperature_2m', 'windspeed_10m']) AS feature
    FROM (VALUES ('july', TIMESTAMP '2024-07-08'), ('december', TIMESTAMP '2024-12-08')) t(period, since)
)
SELECT period, w.feature, count(x) AS n_values, min(x) AS min_value, avg(x) AS mean_value, max(x) AS max_value,
       r.min_value AS ref_min, r.mean_value AS ref_mean, r.max_value AS ref_max
FROM wanted w
LEFT JOIN ({sql_long("prediction_log", "target_ts", _SEASONAL, "feat_")}) l
    ON l.feature = w.feature AND isfinite(x) AND target_ts >= since AND target_ts < since + INTERVAL 7 DAY
LEFT JOIN reference_profiles r ON r.feature = w.feature AND snapshot_tag = 'v1'
GROUP BY ALL
"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's monitoring history: hours evaluated, triggers, retraining attempts and promotions."""
    return diagnostics.summarise_runs(
        inputs.alerts(spark, data_dir), inputs.events(spark, data_dir)
    )


RUN_SUMMARY_SQL = f"""
WITH {ALERTS_CTE}, {EVENTS_CTE}
SELECT model_id, coalesce(a.n, 0) AS n_evaluations, coalesce(a.hits, 0) AS n_triggers, coalesce(e.n, 0) AS n_attempts,
       coalesce(e.hits, 0) AS n_promotions, first_trigger, last_promotion
FROM (SELECT model_id, count(*) AS n, count(*) FILTER (retrain_trigger_fired) AS hits,
             min(as_of) FILTER (retrain_trigger_fired) AS first_trigger FROM alerts GROUP BY ALL) a
FULL JOIN (SELECT model_id, count(*) AS n, count(*) FILTER (promoted) AS hits,
                  max(as_of) FILTER (promoted) AS last_promotion FROM attempts GROUP BY ALL) e USING (model_id)
"""


def trigger_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rules on stored metrics and count how often each trigger policy would fire.

    Returns twelve rows per model: three PSI rules for temperature and wind speed (exempt, a threshold of 1.5
    or the default threshold), crossed with whether drift and degraded performance are each required.
    """
    no_exemptions_config = replace(DEFAULTS.monitor, psi_exempt=())
    rules = {
        "exempt": DEFAULTS.monitor,
        "override": replace(
            no_exemptions_config, psi_overrides=dict.fromkeys(_SEASONAL, 1.5)
        ),
        "plain": no_exemptions_config,
    }
    outcomes = diagnostics.compare_policies(inputs.metrics(spark, data_dir), rules)
    return outcomes.withColumnRenamed("rule", "weather_rule")


def _sql_any_above(columns: list[str], threshold: str) -> str:
    return f"len([v FOR v IN [{', '.join(columns)}] IF v > {threshold} AND NOT isnan(v)]) > 0"


TRIGGER_POLICY_COMPARISON_SQL = f"""
WITH {METRICS_CTE},
judged AS (
    SELECT model_id, as_of, weather_rule, require_drift, require_performance,
           {_sql_any_above([f"psi__{name}" for name in _WATCHED if name not in _SEASONAL], "0.25")}
           OR {_sql_any_above([f"psi__{name}" for name in _SEASONAL], "weather_limit")}
           OR {_sql_any_above([f"null_rate_ratio__{name}" for name in _WATCHED], "2")}
           OR {_sql_any_above([f"corr_drop_pct__{name}" for name in _WATCHED], "0.30")}
           OR {_sql_any_above(["label_kl"], "0.15")} AS drifts,
           zones_with_bias_alert > 0 OR zones_with_calibration_alert > 0 OR prediction_variance_breached AS degraded,
           CASE WHEN require_drift AND require_performance THEN drifts AND degraded WHEN require_drift THEN drifts
                WHEN require_performance THEN degraded ELSE false END AS fires
    FROM metrics, (VALUES ('exempt', NULL), ('override', 1.5), ('plain', 0.25)) r(weather_rule, weather_limit),
         (VALUES (true), (false)) d(require_drift), (VALUES (true), (false)) p(require_performance)
)
SELECT model_id, weather_rule, require_drift, require_performance, count(*) AS n_evaluations,
       count(*) FILTER (fires) AS n_fired, min(as_of) FILTER (fires) AS first_fired
FROM judged GROUP BY ALL
"""
