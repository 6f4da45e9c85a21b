"""Tests comparing column profiles with NumPy and pandas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests import by_hand
from tests.rows import make_df, snapshot
from zonecast.operators.profile import numeric_profiles
from zonecast.queries.ingestion import table_report
from zonecast.queries.training import approx_feature_profile

PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


@pytest.fixture(scope="module")
def varied():
    return np.concatenate(
        [np.random.default_rng(1).lognormal(size=600), np.full(300, 1.25)]
    )


@pytest.fixture(scope="module")
def profiles(varied):
    rows = [(float(value), 0.1, None, None) for value in varied] + [
        (math.nan, math.inf, None, 4.0)
    ]
    df = make_df("varied double, constant double, absent double, single double", rows)
    return {row.feature: row for row in numeric_profiles(df, df.columns).collect()}


def test_statistics_percentiles_and_bins_match_numpy(profiles, varied):
    profile, (counts, edges) = profiles["varied"], np.histogram(varied, 20)
    assert (profile.n_rows, profile.null_count) == (901, 1)
    assert (profile.mean_value, profile.std_value) == pytest.approx(
        (varied.mean(), varied.std(ddof=1)), rel=1e-12
    )
    assert profile.percentiles == pytest.approx(
        np.quantile(varied, PERCENTILES), rel=1e-12
    )
    assert profile.bin_edges == pytest.approx(edges, rel=1e-12)
    assert profile.bin_counts == list(counts)


def test_constant_column_histogram_has_unit_range(profiles):
    profile = profiles["constant"]
    assert (profile.mean_value, profile.std_value) == (0.1, 0.0)
    assert (profile.bin_edges[0], profile.bin_edges[-1], sum(profile.bin_counts)) == (
        -0.4,
        0.6,
        900,
    )


def test_undefined_statistics_are_null(profiles):
    null_profile = profiles["absent"]
    assert (
        null_profile.null_rate,
        null_profile.mean_value,
        null_profile.percentiles,
        null_profile.bin_counts,
    ) == (1.0, None, None, None)
    assert (profiles["single"].std_value, profiles["single"].percentiles) == (
        None,
        [4.0] * 7,
    )


def test_empty_input_returns_one_profile_per_feature():
    profile = numeric_profiles(make_df("x double", []), ["x"]).first()
    assert (profile.feature, profile.n_rows, profile.null_rate, profile.bin_edges) == (
        "x",
        0,
        None,
        None,
    )


def test_key_error_names_unknown_feature():
    with pytest.raises(KeyError, match="lag_9h"):
        snapshot(lag_1h=([0.0, 1.0], [1])).feature("lag_9h")


def test_approx_percentiles_are_within_rank_error(spark, awkward_dir):
    log_pdf = by_hand.read(awkward_dir, "prediction_log")
    profiles = approx_feature_profile(spark, awkward_dir).collect()
    assert len(profiles) == 9 * log_pdf.model_version.nunique()
    for profile in profiles:
        column = log_pdf[f"feat_{profile.feature}"]
        finite_values = column[
            (log_pdf.model_version == profile.model_version) & np.isfinite(column)
        ]
        assert (profile.n_values, profile.min_value, profile.max_value) == (
            len(finite_values),
            finite_values.min(),
            finite_values.max(),
        )
        assert profile.mean_value == pytest.approx(finite_values.mean(), rel=1e-10)
        for quantile, estimate in zip(PERCENTILES, profile.percentiles, strict=True):
            assert (finite_values < estimate).sum() <= (quantile + 0.001) * len(
                finite_values
            ) + 1
            assert (finite_values <= estimate).sum() >= (quantile - 0.001) * len(
                finite_values
            ) - 1


def test_table_report_has_exact_counts_and_approx_distinct_within_tolerance(
    spark, awkward_dir
):
    log_pdf = by_hand.read(awkward_dir, "prediction_log")
    report = sorted(
        table_report(spark, awkward_dir).collect(), key=lambda row: row.ordinal
    )
    assert [row.column_name for row in report] == list(log_pdf.columns)
    for row in report:
        column = log_pdf[row.column_name]
        assert (row.n_rows, row.n_missing) == (len(column), column.isna().sum())
        assert row.approx_distinct == pytest.approx(column.nunique(), rel=0.05, abs=1)
