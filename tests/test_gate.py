"""Tests for alert rules and the retraining cooldown gate."""

from __future__ import annotations

import math
import random
from dataclasses import replace

import pytest

from tests.rows import at, make_df, table, values
from zonecast.config import DEFAULTS, RetrainConfig
from zonecast.operators.gate import compute_gate_decisions


def metric_rows(*rows):
    no_alert_defaults = {
        "zones_with_bias_alert": 0,
        "zones_with_calibration_alert": 0,
        "prediction_variance_breached": False,
    }
    return table(
        "metric_rows",
        ({"as_of": at(hour), **row} for hour, row in enumerate(rows)),
        **no_alert_defaults,
    )


def decide(alerts, promotions, config=DEFAULTS.retrain):
    """Return sorted gate decisions for one model, given (hour, fired) tuples and promotion hours."""
    key_schema = "model_id bigint, as_of timestamp_ntz"
    alerts = make_df(
        f"{key_schema}, retrain_trigger_fired boolean",
        [(1, at(hour), fired) for hour, fired in alerts],
    )
    events_df = make_df(
        f"{key_schema}, promoted boolean", [(1, at(hour), True) for hour in promotions]
    )
    return sorted(compute_gate_decisions(alerts, events_df, config).collect())


def test_gate_returns_first_matching_reason():
    expected = {
        (0, False): "trigger_not_fired",
        (1, True): "trigger_fired_and_eligible",
        (24.99, True): "failed_attempt_cooldown_active",
        (25, True): "trigger_fired_and_eligible",
        (26, True): "promotion_cooldown_active",
        (192, True): "promotion_cooldown_active",
        (193, True): "trigger_fired_and_eligible",
    }
    decisions = decide(expected, promotions=[25])
    assert [row.reason for row in decisions] == list(expected.values())
    assert (decisions[-1].days_since_promotion, decisions[-1].days_since_attempt) == (
        7.0,
        7.0,
    )


@pytest.mark.parametrize("cooldown", [0, 25, 1000])
def test_attempts_across_blocks_match_sequential_reference(cooldown):
    trigger_hours = sorted(
        random.Random(cooldown).sample([*range(2500), *range(4500, 6000)], 2000)
    )
    expected = []
    for hour in trigger_hours:
        if not 700 < hour < 868 and (not expected or hour - expected[-1] >= cooldown):
            expected.append(hour)
    decisions = decide(
        [(hour, True) for hour in trigger_hours],
        [700],
        RetrainConfig(attempt_cooldown_hours=cooldown),
    )
    assert [row.as_of for row in decisions if row.should_attempt] == [
        at(hour) for hour in expected
    ]
