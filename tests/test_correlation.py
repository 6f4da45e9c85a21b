"""Tests comparing windowed rank correlations with pandas on every execution path."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.rows import at, hours
from zonecast.config import DEFAULTS
from zonecast.functions.clock import time_of
from zonecast.queries.correlation import approx_hourly_correlation
from zonecast.queries.inputs import PRODUCTION

FEATURES = ("smooth", "tied", "gappy", "constant", "shifting")
WIDTH = 12


@pytest.fixture(scope="module")
def pairs():
    """Return 40 hours of data with an outage gap, where a third of the rows duplicate a single row."""
    rng = np.random.default_rng(5)
    hour_offsets = rng.choice([*range(14), 27, *range(29, 40)], 2000)
    signal = rng.normal(size=len(hour_offsets))
    pairs_pdf = pd.DataFrame(
        {
            "hour_ts": [at(int(offset)) for offset in hour_offsets],
            "predicted_demand": (signal + rng.normal(size=len(hour_offsets))).round(2),
            "smooth": signal,
            "tied": -signal.round(),
            "gappy": np.where(
                rng.random(len(hour_offsets)) < 0.97,
                rng.choice([np.nan, np.inf], len(hour_offsets)),
                signal,
            ),
            "constant": np.where(hour_offsets < 35, 1.0, signal),
            "shifting": signal * np.where(hour_offsets == 27, 1e-6, 1),
        }
    )
    return pd.concat([pairs_pdf, pairs_pdf.iloc[[0] * 1000]], ignore_index=True)


def make_hourly_zone_pairs(spark, n_zones: int):
    """Build 60 hourly rows per zone with no tied predictions."""
    hour_expr = f"TIMESTAMP_NTZ '{at(0)}' + INTERVAL 1 HOUR * (id % 60) AS hour_ts"
    return spark.range(60 * n_zones).selectExpr(
        hour_expr, "id div 60 zone_id", "double(xxhash64(id)) predicted_demand"
    )


def test_approx_hourly_correlation_is_within_tolerance(spark, awkward_dir):
    estimates = {
        (row.as_of, row.feature): row
        for row in approx_hourly_correlation(spark, awkward_dir).collect()
    }
    pairs_pdf = by_hand.load_predictions_with_actuals(awkward_dir)
    for as_of in map(time_of, PRODUCTION.every(53).hours):
        window_pdf = by_hand.window(pairs_pdf, as_of, 720)
        for feature in DEFAULTS.monitor.features:
            rho = by_hand.spearman(window_pdf, feature)
            assert ((as_of, feature) in estimates) == (not np.isnan(rho))
            if (as_of, feature) in estimates:
                assert estimates[as_of, feature][2:] == (
                    window_pdf[feature].count(),
                    pytest.approx(rho, abs=0.02),
                )
