"""Naive pandas reference implementation of monitoring, evaluated hour by hour to validate the Spark jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from zonecast.config import DEFAULTS, MonitorConfig
from zonecast.functions.clock import HOUR


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def load_actuals(data_dir: str) -> pd.DataFrame:
    posts = read(data_dir, "demand_posts").sort_values("post_id")
    latest = posts.assign(hour_ts=posts.ts.dt.floor("h")).drop_duplicates(
        ["zone_id", "hour_ts"], keep="last"
    )
    return latest[(latest.is_actual == 1) & np.isfinite(latest.trip_count)][
        ["zone_id", "hour_ts", "trip_count"]
    ]


def load_predictions_with_actuals(data_dir: str) -> pd.DataFrame:
    log = (
        read(data_dir, "prediction_log")
        .drop(columns="feat_zone_id")
        .replace([np.inf, -np.inf], np.nan)
    )
    log = log[
        (log.target_ts >= "2024-07-01")
        & (log.target_ts < "2025-01-01")
        & log.predicted_demand.notna()
    ]
    log = log.rename(columns=lambda name: name.removeprefix("feat_")).assign(
        hour_ts=log.target_ts.dt.floor("h")
    )
    return log.merge(load_actuals(data_dir))


def rmse(predicted, actual) -> float:
    return float(np.sqrt(((predicted - actual) ** 2).mean()))


def window(pairs: pd.DataFrame, as_of, hours: int) -> pd.DataFrame:
    return pairs[(pairs.hour_ts > as_of - hours * HOUR) & (pairs.hour_ts <= as_of)]


def spearman(pairs: pd.DataFrame, feature: str) -> float:
    valid = pairs.loc[np.isfinite(pairs[feature]), [feature, "predicted_demand"]]
    return (
        valid.rank().corr().iloc[0, 1]
        if len(valid) >= 10 and valid.nunique().min() > 1
        else np.nan
    )


def _psi(current, reference) -> float:
    return float(((current - reference) * np.log(current / reference)).sum())


class ReferenceMonitor:
    """Computes hourly metrics against one snapshot and baseline. Bias streaks must start at or after ``since``."""

    def __init__(
        self,
        pairs,
        profiles,
        zones,
        baseline_pairs,
        since,
        config: MonitorConfig = DEFAULTS.monitor,
    ):
        self.pairs = pairs
        self.profiles = profiles.set_index("feature")
        self.since = since
        self.config = config
        self.zones = zones.set_index("zone_id").row_count
        self.baseline = {
            name: spearman(baseline_pairs, name) for name in config.features
        }
        earliest = pairs.sort_values(["logged_at", "predicted_demand"]).drop_duplicates(
            ["zone_id", "hour_ts"]
        )
        earliest = earliest[earliest.trip_count >= config.min_actual]
        biased = earliest[
            (
                (earliest.predicted_demand - earliest.trip_count) / earliest.trip_count
            ).abs()
            > config.bias_threshold
        ]
        self.off = set(zip(biased.zone_id, biased.hour_ts))

    def _shares(self, recent: pd.DataFrame, feature: str):
        """Return the current and reference bin proportions, or NaN if either is undefined."""
        if feature == "zone_id":
            values = recent.zone_id
            reference = self.zones.to_numpy()
            counts = (
                values.value_counts().reindex(self.zones.index, fill_value=0).to_numpy()
            )
        elif (
            feature in self.profiles.index
            and self.profiles.bin_edges[feature] is not None
        ):
            values = recent[feature].dropna()
            edges = self.profiles.bin_edges[feature]
            counts, _ = np.histogram(values.clip(edges[0], edges[-1]), edges)
            reference = np.array(self.profiles.bin_counts[feature])
        else:
            return np.full((2, 1), np.nan)
        if values.empty or not reference.sum():
            return np.full((2, 1), np.nan)
        return np.maximum([counts / len(values), reference / reference.sum()], 1e-6)

    def biased_zones(self, as_of) -> list[int]:
        streak_hours = [
            as_of - lag * HOUR for lag in range(self.config.bias_streak_hours)
        ]
        zones = (
            sorted(set(self.pairs.zone_id)) if streak_hours[-1] >= self.since else []
        )
        return [
            zone for zone in zones if all((zone, ts) in self.off for ts in streak_hours)
        ]

    def miscalibrated_zones(self, as_of) -> list[int]:
        by_zone = window(self.pairs, as_of, self.config.calibration_hours).groupby(
            "zone_id"
        )
        predicted = by_zone.predicted_demand.mean()
        actual = by_zone.trip_count.mean()
        is_miscalibrated = (
            predicted - actual
        ).abs() / actual > self.config.calibration_threshold
        return list(actual.index[is_miscalibrated & (actual >= self.config.min_actual)])

    def metrics(self, as_of) -> dict:
        config, row, drifted = self.config, {}, False
        recent = window(self.pairs, as_of, config.drift_hours)
        for name in config.features:
            baseline_corr = abs(self.baseline[name])
            psi = _psi(*self._shares(recent, name))
            null_ratio = recent[name].isna().mean() / np.maximum(
                self.profiles.null_rate.get(name, np.nan), 1e-4
            )
            corr_drop = (
                (baseline_corr - abs(spearman(recent, name))) / baseline_corr
                if baseline_corr >= 1e-6
                else np.nan
            )
            row |= {
                f"psi__{name}": psi,
                f"null_rate_ratio__{name}": null_ratio,
                f"corr_drop_pct__{name}": corr_drop,
            }
            drifted |= (
                (psi > 0.25 and name not in config.psi_exempt)
                or null_ratio > 2
                or corr_drop > 0.3
            )
        current, reference = self._shares(recent, "trip_count")
        row["label_kl"] = float((current * np.log(current / reference)).sum())
        for hours in config.error_hours:
            window_df = window(self.pairs, as_of, hours)
            errors = window_df.predicted_demand - window_df.trip_count
            row |= {
                f"rmse_{hours}h": rmse(errors, 0),
                f"mae_{hours}h": errors.abs().mean(),
            }
            row[f"n_preds_{hours}h"] = len(window_df)

        current_hours = config.variance_hours
        history_hours = config.variance_history_hours
        current_preds = window(self.pairs, as_of, current_hours).predicted_demand
        prior_preds = window(
            self.pairs, as_of - current_hours * HOUR, history_hours - current_hours
        ).predicted_demand
        comparable = not current_preds.empty and not prior_preds.empty
        variance_breached = (
            comparable
            and not prior_preds.var() / 2
            <= current_preds.var()
            <= prior_preds.var() * 2
        )
        biased = self.biased_zones(as_of)
        miscalibrated = self.miscalibrated_zones(as_of)
        drifted = bool(drifted or row["label_kl"] > 0.15)
        degraded = bool(biased or miscalibrated or variance_breached)
        return row | {
            "zones_with_bias_alert": len(biased),
            "zones_with_calibration_alert": len(miscalibrated),
            "prediction_variance_current": (
                current_preds.var() if comparable else np.nan
            ),
            "prediction_variance_breached": variance_breached,
            "drift_breached": drifted,
            "performance_degraded": degraded,
            "retrain_trigger_fired": drifted and degraded,
        }

    def assert_agrees_with(self, row) -> None:
        expected = self.metrics(row.as_of)
        actual = {name: np.nan if row[name] is None else row[name] for name in expected}
        assert actual == pytest.approx(
            expected, rel=1e-8, abs=1e-9, nan_ok=True
        ), row.as_of
