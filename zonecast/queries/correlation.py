"""Queries that monitor feature-prediction correlations against the model's baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from zonecast.config import DEFAULTS
from zonecast.functions.clock import Period, hour_start
from zonecast.operators import correlation
from zonecast.operators.spearman import trailing_spearman
from zonecast.plans.monitoring import get_baseline_period, seed_baseline
from zonecast.queries import inputs
from zonecast.queries.inputs import PAIRS_CTE, PRODUCTION, sql_long
from zonecast.session import materialize
from zonecast.sources.tables import read_table
from zonecast.sources.workspace import Workspace


def _load_monitored_pairs(
    spark: SparkSession, data_dir: str, period: Period = PRODUCTION
) -> DataFrame:
    pairs = inputs.pairs(spark, data_dir, period)
    return materialize(
        pairs.select("hour_ts", "predicted_demand", *DEFAULTS.monitor.features)
    )


def sql_spearman(windows_sql: str) -> str:
    """Build SQL for ``n_values`` and Spearman's ``rho`` per feature and (since, until] window in ``windows_sql``."""
    return f"""(
    WITH ranked AS (
        SELECT since, until, feature, x, y,
               rank() OVER (PARTITION BY until, feature ORDER BY x)
                   + count(*) OVER (PARTITION BY until, feature, x) / 2 AS rx,
               rank() OVER (PARTITION BY until, feature ORDER BY y)
                   + count(*) OVER (PARTITION BY until, feature, y) / 2 AS ry
        FROM ({sql_long("pairs", "hour_ts, predicted_demand AS y", DEFAULTS.monitor.features)})
        JOIN ({windows_sql}) spans(since, until) ON hour_ts > since AND hour_ts <= until WHERE x IS NOT NULL
    )
    SELECT since, until, feature, count(*) AS n_values, corr(rx, ry) AS rho
    FROM ranked GROUP BY ALL HAVING count(*) >= 10 AND min(x) < max(x) AND min(y) < max(y)
)"""


_BASELINE = sql_spearman("SELECT TIMESTAMP '2024-06-30', TIMESTAMP '2024-07-31'")


def seed_correlation_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each feature's correlation with the prediction over the first 30 production days.

    Uses Spearman correlation with average ranks for ties, and requires at least ten pairs and nonzero variance
    in both variables. The baseline is computed once because a rolling baseline would mask a decline.
    """
    baseline_period = get_baseline_period(PRODUCTION)
    return seed_baseline(
        Workspace.scratch(spark),
        _load_monitored_pairs(spark, data_dir, baseline_period),
        baseline_period,
    )


SEED_CORRELATION_BASELINE_SQL = (
    f"WITH {PAIRS_CTE} SELECT feature, n_values, rho FROM {_BASELINE}"
)


def daily_correlation_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check daily at midnight whether each feature's rank correlation with the prediction has weakened.

    Ranks are recomputed over the trailing 30 days and the correlation is compared with the baseline. A drop of
    more than 30% in absolute correlation is a breach; a sign change alone is not.
    """
    pairs = _load_monitored_pairs(spark, data_dir)
    baseline = correlation.baseline_correlations(pairs, get_baseline_period(PRODUCTION))
    return correlation.correlation_stability(pairs, baseline, PRODUCTION.every(24))


_MIDNIGHTS = "SELECT as_of - INTERVAL 720 HOUR, as_of FROM hours WHERE hour(as_of) = 0"
DAILY_CORRELATION_STABILITY_SQL = f"""
WITH {PAIRS_CTE}
SELECT c.until AS as_of, feature, b.rho AS baseline_rho, c.rho AS current_rho,
       (abs(b.rho) - abs(c.rho)) / abs(b.rho) AS relative_drop, relative_drop > 0.30 AS breached
FROM {sql_spearman(_MIDNIGHTS)} c JOIN {_BASELINE} b USING (feature) WHERE abs(b.rho) >= 1e-6
"""


def epoch_correlation_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation baseline reseeded after every promotion, beside the one it replaces.

    Each covers the 30 days after a snapshot was frozen, even if another promotion falls within them.
    """
    profiles = read_table(spark, data_dir, "reference_profiles")
    return correlation.epoch_baselines(
        _load_monitored_pairs(spark, data_dir), profiles, PRODUCTION
    )


EPOCH_CORRELATION_BASELINES_SQL = f"""
WITH {PAIRS_CTE},
epochs AS (
    SELECT frozen_at, lag(frozen_at) OVER (ORDER BY frozen_at) AS previous
    FROM (SELECT DISTINCT frozen_at FROM reference_profiles)
),
baselines AS {sql_spearman("SELECT frozen_at, frozen_at + INTERVAL 720 HOUR FROM epochs")}
SELECT frozen_at AS epoch_start, b.feature, b.n_values, b.rho, p.rho AS previous_rho
FROM epochs JOIN baselines b ON b.since = frozen_at
LEFT JOIN baselines p ON p.since = previous AND p.feature = b.feature
"""


def approx_hourly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's trailing 30-day rank correlation with the prediction hourly, to within 0.02.

    Binning makes the cost per window independent of its size. Windows whose binning error could exceed the
    tolerance fall back to exact ranking, so the error bound always holds.
    """
    config = DEFAULTS.monitor
    estimates = trailing_spearman(
        _load_monitored_pairs(spark, data_dir),
        config.features,
        PRODUCTION.hours,
        config.drift_hours,
        tolerance=0.02,
    )
    return estimates.select(
        hour_start("hour").alias("as_of"),
        "feature",
        "n_values",
        col("rho").alias("approx_rho"),
    )
