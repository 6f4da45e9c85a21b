"""Job configuration and default values."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import datetime

ZONE = "zone_id"
TARGET = "trip_count"
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "month", "is_weekend")
WEATHER_FEATURES = ("temperature_2m", "precipitation", "windspeed_10m")
FIRST_SNAPSHOT_TAG = "v1"


@dataclass(frozen=True)
class FeatureConfig:
    """Training and production months, and the lag and rolling features derived from historical demand."""

    training_months: tuple[str, ...] = (
        "2022-01",
        "2022-04",
        "2022-07",
        "2022-10",
        "2023-01",
        "2023-07",
    )
    production_months: tuple[str, ...] = (
        "2024-07",
        "2024-08",
        "2024-09",
        "2024-10",
        "2024-11",
        "2024-12",
    )
    lags: tuple[int, ...] = (1, 24, 168)
    rolling_spans: tuple[int, ...] = (3, 24)
    min_zone_total: int = 1

    def __post_init__(self) -> None:
        if not self.lags or min(*self.lags, *self.rolling_spans, 1) < 1:
            raise ValueError(
                "at least one lag is needed, and lags and rolling spans must be 1 hour or more"
            )

    @property
    def lag_columns(self) -> dict[str, int]:
        """Mapping of lag column name to offset in hours."""
        return {f"lag_{hours}h": hours for hours in self.lags}

    @property
    def rolling_columns(self) -> dict[str, int]:
        """Mapping of rolling mean column name to window size in hours."""
        return {f"rolling_mean_{hours}h": hours for hours in self.rolling_spans}

    @property
    def history_columns(self) -> tuple[str, ...]:
        """Feature columns derived from historical demand."""
        return (*self.lag_columns, *self.rolling_columns)

    @property
    def numeric_inputs(self) -> tuple[str, ...]:
        """All feature columns except the zone ID."""
        return (*CALENDAR_FEATURES, *self.history_columns, *WEATHER_FEATURES)

    @property
    def inputs(self) -> tuple[str, ...]:
        """All feature columns, in training order."""
        return (ZONE, *self.numeric_inputs)


@dataclass(frozen=True)
class SplitConfig:
    """Date bounds for the train/validation split. All three bounds are inclusive."""

    train_end: datetime = datetime(2023, 5, 31)
    validation_start: datetime = datetime(2023, 6, 1)
    validation_end: datetime = datetime(2023, 7, 31)
    min_validation_share: float = 0.05
    fallback_train_share: float = 0.8


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters for the gradient-boosted regression trees.

    Training stops early after ``patience`` consecutive trees fail to reduce the validation error, and the model
    is truncated to its best iteration. ``categorical_inputs`` may list additional columns of any type.
    """

    name: str = "zone-demand"
    max_trees: int = 500
    learning_rate: float = 0.05
    max_leaves: int = 63
    min_leaf_rows: int = 20
    max_bins: int = 128
    row_share: float = 1.0
    input_share: float = 1.0
    patience: int = 1
    categorical_inputs: tuple[str, ...] = (ZONE,)
    seed: int = 42

    @property
    def max_depth(self) -> int:
        """Maximum tree depth that stays within ``max_leaves``, since Spark grows trees level-wise."""
        return self.max_leaves.bit_length() - 1


@dataclass(frozen=True)
class SnapshotConfig:
    """Snapshot profiling settings: percentiles and bins for numeric features, and columns to also count by category."""

    percentiles: tuple[float, ...] = (0.01, 0.05, 0.25, 0.50, 0.75, 0.95, 0.99)
    histogram_bins: int = 20
    categorical_inputs: tuple[str, ...] = ()


@dataclass(frozen=True)
class MonitorConfig:
    """Windows and thresholds for the hourly checks. A breach requires a value strictly above the threshold."""

    model_id: int = 1
    features: tuple[str, ...] = (
        "lag_1h",
        "lag_24h",
        "lag_168h",
        "rolling_mean_3h",
        "rolling_mean_24h",
        *WEATHER_FEATURES,
        "hour_of_day",
        ZONE,
    )

    drift_hours: int = 720
    psi_threshold: float = 0.25
    psi_overrides: Mapping[str, float] = field(default_factory=dict)
    # These features are seasonal: a 30-day window covers little of their annual range, so their PSI is always high.
    psi_exempt: tuple[str, ...] = ("temperature_2m", "windspeed_10m")
    label_kl_threshold: float = 0.15
    null_ratio_threshold: float = 2.0
    baseline_hours: int = 720
    correlation_drop_threshold: float = 0.30
    # 0 computes exact rank correlations; a small tolerance such as 0.02 is much cheaper on large logs.
    correlation_tolerance: float = 0.0

    error_hours: tuple[int, ...] = (24, 168, 720)
    # Below this many trips per hour, relative error reflects noise more than model quality.
    min_actual: float = 5.0
    bias_threshold: float = 0.25
    bias_streak_hours: int = 3
    calibration_hours: int = 24
    calibration_threshold: float = 0.10
    variance_hours: int = 24
    variance_history_hours: int = 720
    variance_factor: float = 2.0

    require_drift: bool = True
    require_performance: bool = True

    @property
    def numeric_features(self) -> tuple[str, ...]:
        """Monitored features that have a histogram."""
        return tuple(name for name in self.features if name != ZONE)

    @property
    def longest_window(self) -> int:
        """Longest lookback window of any check, in hours."""
        return max(
            self.drift_hours,
            *self.error_hours,
            self.calibration_hours,
            self.variance_history_hours,
        )

    def psi_limit(self, feature: str) -> float:
        """Return the PSI threshold for a feature, using its override if set."""
        return self.psi_overrides.get(feature, self.psi_threshold)


@dataclass(frozen=True)
class RetrainConfig:
    """Retraining cooldowns, data requirements and the minimum improvement needed to promote a challenger."""

    lookback_hours: int = 720
    holdout_hours: int = 120
    min_rows: int = 1000
    min_improvement: float = 0.05
    promotion_cooldown_hours: int = 168
    attempt_cooldown_hours: int = 24


@dataclass(frozen=True)
class Settings:
    """Top-level configuration shared by all jobs."""

    features: FeatureConfig = field(default_factory=FeatureConfig)
    split: SplitConfig = field(default_factory=SplitConfig)
    model: ModelConfig = field(default_factory=ModelConfig)
    snapshot: SnapshotConfig = field(default_factory=SnapshotConfig)
    monitor: MonitorConfig = field(default_factory=MonitorConfig)
    retrain: RetrainConfig = field(default_factory=RetrainConfig)

    @property
    def lookback_hours(self) -> int:
        """Hours of history that monitoring and retraining need for each evaluation."""
        return max(
            self.monitor.longest_window,
            self.monitor.baseline_hours,
            self.retrain.lookback_hours,
        )

    def overridden(self, toml: str) -> Settings:
        """Return a copy with overrides applied from a TOML document that has one table per section."""
        sections = {}
        for name, values in tomllib.loads(toml).items():
            if name not in {section.name for section in fields(self)}:
                raise ValueError(f"unknown settings section: {name}")
            if unknown_keys := set(values) - {
                setting.name for setting in fields(getattr(self, name))
            }:
                raise ValueError(
                    f"unknown {name} settings: {', '.join(sorted(unknown_keys))}"
                )
            overrides = {
                key: tuple(value) if isinstance(value, list) else value
                for key, value in values.items()
            }
            sections[name] = replace(getattr(self, name), **overrides)
        return replace(self, **sections)


DEFAULTS = Settings()
