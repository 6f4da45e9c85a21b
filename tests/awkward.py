"""Generate small input tables that cover data quality edge cases.

All data is synthetic, and much of it is deliberately corrupted: nulls, NaN and infinite values,
duplicates, ties, timestamps not aligned to the hour, long gaps, and a hot key with a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonecast.config import DEFAULTS, TARGET, WEATHER_FEATURES, ZONE
from zonecast.functions.clock import HOUR, Period, time_of
from zonecast.sources.schemas import TABLES, measure_types

HOT_ZONE = 7
ZONE_BASE_DEMAND = {HOT_ZONE: 60.0, -3: 25.0, 0: 9.0, 12: 5.0, 2**40: 1.5}
NON_FINITE_VALUES = (math.nan, math.inf, -math.inf)
SERVING_PERIODS = (
    Period(datetime(2024, 6, 29), datetime(2024, 7, 11)),
    Period(datetime(2024, 7, 30), datetime(2024, 8, 1)),
    Period(datetime(2024, 9, 5), datetime(2024, 9, 5, 1)),
    Period(datetime(2024, 9, 29), datetime(2024, 10, 17)),
    Period(datetime(2024, 11, 2), datetime(2024, 11, 4)),
    Period(datetime(2024, 11, 30), datetime(2024, 12, 10)),
    Period(datetime(2024, 12, 31), datetime(2025, 1, 2)),
)
SERVING_HOURS = [time_of(hour) for period in SERVING_PERIODS for hour in period.hours]
ZONE_NAMES = (
    None,
    "",
    "N/A",
    "  padded  ",
    'comma, "quote" and \\ backslash\\',
    "line\nbreak\r\nand\rreturn",
    '"',
    '""',
    "null",
    "Łódź 東京 🚕",
    "x" * 1500,
)


class _RandomDataGenerator(random.Random):
    def spoiled(
        self, value: float, probability: float = 0.02, nullable: bool = True
    ) -> float | None:
        return (
            self.choice((None,) * nullable + NON_FINITE_VALUES)
            if self.random() < probability
            else value
        )

    def off_the_hour(self, ts: datetime, probability: float = 0.05) -> datetime:
        return (
            ts + timedelta(microseconds=self.randrange(3_600_000_000))
            if self.random() < probability
            else ts
        )

    def copies(self) -> range:
        return range(self.choices((0, 1, 2, 3), (1, 90, 7, 2))[0])

    def numbered(self, rows: list[tuple], max_jitter: int) -> list[tuple]:
        """Prepend a unique id to each row, with ids roughly following the input order."""
        order = sorted(
            range(len(rows)), key=lambda index: index + self.uniform(0, max_jitter)
        )
        return [(3 * rank - 10, *rows[index]) for rank, index in enumerate(order)]


def _generate_trips(rng: _RandomDataGenerator) -> list[tuple]:
    months = (*DEFAULTS.features.training_months, *DEFAULTS.features.production_months)
    rows = []
    for month in months:
        hours = Period.of_month(month).hours
        for _ in range(250):
            ts = rng.off_the_hour(
                time_of(rng.randrange(hours.start - 30, hours.stop + 30)), 0.9
            )
            ts = rng.choices(
                (ts, None, datetime(1969, 12, 31, 23, 30), datetime(2049, 1, 1)),
                (95, 3, 1, 1),
            )[0]
            zone = rng.choices(
                [*ZONE_BASE_DEMAND, None], [*ZONE_BASE_DEMAND.values(), 3]
            )[0]
            distance = rng.spoiled(rng.choice((0.0, -1.0, *[2.5] * 15)), 0.05)
            rows += [
                (month, ts, zone, rng.choice((None, 0, 1, 2)), distance, "N")
                for _ in rng.copies()
            ]
    rows += [
        (name, datetime(2024, 7, 2), 55, 1, 1.0, None)
        for name in ("", "2024-7", "2024-07 ", "a/b=é", "NULL")
    ]
    rows += [("2024-11", datetime(2024, 11, 3, 1, 30), 99, 1, 1.0, "Y")]
    rows += [("2024-08", datetime(2020, 1, 1), 98, 1, 1.0, "Y")]
    return rows + [("2022-04", datetime(2022, 4, 20, 8, 15), HOT_ZONE, 1, 3.0, "N")] * (
        len(rows) // 2
    )


def _generate_payloads() -> list[tuple]:
    times = [
        "2024-03-10T02:00",
        "2024-03-10T03:30",
        "2024-02-30T00:00",
        "2024-03-10T4:00",
        "2024-03-10T05:00:00",
    ]
    times += ["2024-03-10 06:00", "2024-03-10T24:00", "2024-03-10T07:00\n", None, 17]
    hourly = {
        "time": times,
        **dict.fromkeys(WEATHER_FEATURES, [1, -0.1, None, 2.5e-7, 3, 4, 5, 6, 7, 8]),
    }
    valid = json.dumps({"hourly": hourly})

    def make_payload(**overrides) -> str:
        return json.dumps({"hourly": {**hourly, **overrides}})

    payloads = [
        valid,
        valid,
        json.dumps(
            {"note": {"hourly": 1}, "hourly": {"extra": [1], **hourly}}, indent=2
        ),
        json.dumps({"hourly": dict.fromkeys(hourly, [])}),
        *(
            make_payload(precipitation=[value] * len(times))
            for value in ("1.5", True, [1], {}, None, 10**30)
        ),
        *(make_payload(windspeed_10m=value) for value in ([1], None, 3, "[]")),
        *(valid.replace(name, name.title()) for name in ("hourly", "time")),
        *(
            valid[:-5],
            valid + "x",
            valid + valid,
            f"[{valid}]",
            valid.replace('"', "'"),
        ),
        *("", "null", "{}", "<html>down</html>", '{"error": true}', '{"hourly": []}'),
    ]
    return list(enumerate(payloads))


def _generate_weather(rng: _RandomDataGenerator) -> list[tuple]:
    training = [
        time_of(hour)
        for month in DEFAULTS.features.training_months
        for hour in Period.of_month(month).hours
    ]
    sources = {
        "training": training[::3] + SERVING_HOURS[:30],
        "production": SERVING_HOURS,
        "Training": training[:9],
    }
    rows = [
        (
            source,
            rng.off_the_hour(ts, 0.01),
            rng.spoiled(rng.randint(-5, 30)),
            0.0,
            rng.spoiled(rng.random()),
        )
        for source, times in sources.items()
        for ts in times
        for _ in rng.copies()
    ]
    return rng.numbered(rows, len(rows))


def _expected_demand(zone: int, ts: datetime) -> float:
    return (
        ZONE_BASE_DEMAND[zone]
        * (1 + 0.5 * math.sin(ts.hour / 4))
        * (1.4 if ts.month > 9 else 1)
    )


def _generate_posts(rng: _RandomDataGenerator) -> list[tuple]:
    rows = [
        (
            zone,
            rng.off_the_hour(ts),
            rng.spoiled(
                round(4 * rng.gauss(_expected_demand(zone, ts), 2)) / 4,
                0.005,
                nullable=False,
            ),
            rng.choices((1, 0, 2), (96, 3, 1))[0],
            ts + rng.choices((1, 900), (98, 2))[0] * HOUR,
        )
        for ts in [datetime(2023, 7, 20), datetime(2023, 7, 2), *SERVING_HOURS]
        for zone in ZONE_BASE_DEMAND
        for _ in rng.copies()
    ]
    return rng.numbered(rows, 50)


def _generate_predictions(rng: _RandomDataGenerator) -> list[tuple]:
    def make_prediction(
        zone: int, ts: datetime, value: float, corruption_rate: float = 0.02
    ) -> tuple:
        calendar = (ts.hour, ts.weekday(), ts.month, int(ts.weekday() > 4))
        history = [
            round(rng.gauss(_expected_demand(zone, ts), 3), digits)
            for digits in (0, 0, 0, 1, 6)
        ]
        features = [
            rng.spoiled(x, corruption_rate)
            for x in (*history, rng.randint(-9, 40), 0.0, rng.random())
        ]
        logged_at = ts + rng.choices((1, 2, 5000), (90, 8, 2))[0] * timedelta(minutes=1)
        version = "1" if ts.month < 10 else rng.choice(("2", "2 ", ""))
        logged_zone = 404 if ts.hour == 5 else zone
        return (
            zone,
            rng.off_the_hour(ts),
            value,
            "demo",
            version,
            logged_at,
            logged_zone,
            *calendar,
            *features,
        )

    rows = [
        make_prediction(
            zone,
            ts,
            rng.spoiled(
                rng.gauss(_expected_demand(zone, ts.replace(month=7)), 1),
                0.01,
                nullable=False,
            ),
        )
        for ts in SERVING_HOURS
        for zone in ZONE_BASE_DEMAND
        for _ in rng.copies()
        if (zone == HOT_ZONE or ts != SERVING_PERIODS[2].start)
        and (zone != -3 or ts.month < 12)
    ]
    rows += [
        make_prediction(zone, datetime(2024, 7, 3), 1e12) for zone in ZONE_BASE_DEMAND
    ]
    return rows + [make_prediction(HOT_ZONE, datetime(2024, 10, 12, 9), 61.3, 0)] * (
        len(rows) // 2
    )


def _generate_requests(rng: _RandomDataGenerator) -> list[tuple]:
    zone_lists = (
        None,
        [],
        [None],
        [HOT_ZONE],
        [HOT_ZONE, HOT_ZONE, None, 404],
        list(ZONE_BASE_DEMAND),
    )
    times = [
        datetime(2020, 1, 1),
        *(period.end for period in SERVING_PERIODS),
        *rng.sample(SERVING_HOURS, 150),
    ]
    return rng.numbered(
        [
            (rng.off_the_hour(ts, 0.3), zones, ts)
            for ts in times
            for zones in zone_lists
        ],
        9,
    )


def _generate_profiles(rng: _RandomDataGenerator) -> list[tuple]:
    snapshot_times = {
        "v1": datetime(2024, 7, 2, 12),
        "b": datetime(2024, 10, 3, 6, 30),
        "B": datetime(2024, 10, 3, 6, 30),
        "same hour": datetime(2024, 10, 3, 6, 10),
        "z/é": datetime(2024, 12, 2),
    }
    rows = []
    for tag, frozen_at in snapshot_times.items():
        rows.append((tag, ZONE, frozen_at, "categorical", 0.0, *[None] * 7))
        for feature in (*DEFAULTS.features.numeric_inputs, TARGET):
            n_bins = rng.choice((1, 5, 20, 20, 33))
            edges = [2.0 * edge for edge in range(n_bins + 1)]
            counts = [1, *rng.choices((0, 5, 90), k=n_bins - 1)]
            if (tag, feature) in (("v1", "lag_24h"), ("b", "lag_1h")):
                edges = counts = None
            if (tag, feature) in (("v1", "lag_168h"), ("z/é", "lag_24h")):
                counts = [0] * n_bins
            if (tag, feature) not in (("v1", "rolling_mean_3h"), ("b", "hour_of_day")):
                null_rate = rng.choice((0.0, 0.011, 0.5))
                rows.append(
                    (
                        tag,
                        feature,
                        frozen_at,
                        "numeric",
                        null_rate,
                        9.0,
                        3.0,
                        0.0,
                        40.0,
                        None,
                        edges,
                        counts,
                    )
                )
    return rows


def _generate_evaluations(
    rng: _RandomDataGenerator, fraction: float = 1.0
) -> list[tuple[int, datetime]]:
    offsets_by_model = {
        1: range(0, 2400, 3),
        10: range(0, 900, 6),
        2: range(0, 4000, 170),
        -5: range(100),
        77: range(1),
    }
    return [
        (model_id, rng.off_the_hour(datetime(2023, 12, 25) + offset * HOUR, 0.02))
        for model_id, offsets in offsets_by_model.items()
        for offset in offsets
        if rng.random() < fraction
        for _ in rng.copies()
    ]


def _generate_metric_rows(rng: _RandomDataGenerator) -> list[tuple]:
    samplers = {
        "double": lambda: rng.spoiled(rng.expovariate(14), 0.02),
        "bigint": lambda: rng.choice((0, 0, 0, 4)),
        "boolean": lambda: rng.random() < 0.2,
    }
    rows = [
        (*key, *(samplers[dtype]() for dtype in measure_types().values()))
        for key in _generate_evaluations(rng)
    ]
    return rng.numbered(rows, 9)


def _generate_alerts(rng: _RandomDataGenerator) -> list[tuple]:
    def make_details() -> tuple | None:
        features = [
            rng.choice((None, [], ["zone_id", "lag_1h"], ["lag_1h", None, "lag_1h"]))
            for _ in range(4)
        ]
        zones = [
            rng.choice(
                (None, [], rng.choices([*ZONE_BASE_DEMAND, *range(20, 40), None], k=9))
            )
            for _ in range(2)
        ]
        return (
            None
            if rng.random() < 0.05
            else (*features, True, rng.spoiled(0.1, 0.2), *zones, None)
        )

    rows = [
        (*key, *(rng.random() < 0.5 for _ in range(3)), make_details())
        for key in _generate_evaluations(rng)
    ]
    return rng.numbered(rows, 3)


def _generate_events(rng: _RandomDataGenerator) -> list[tuple]:
    rows = []
    for key in [(404, datetime(2024, 1, 1)), *_generate_evaluations(rng, 0.08)]:
        errors = [
            rng.spoiled(rng.choice((0.0, -1.0, 4.0, rng.uniform(3, 5))), 0.1)
            for _ in range(3)
        ]
        outcome = (rng.random() < 0.9, rng.random() < 0.12, 'data_error: "é"\n \\')
        rows.append((*key, *outcome, *errors, rng.choice((None, "2", "9")), None))
    return rng.numbered(rows, 3)


def write_tables(output_dir: Path) -> None:
    """Write all input tables to ``output_dir``. Requires an active SparkSession to parse the DDL schemas."""
    rng = _RandomDataGenerator(11)
    zone_counts = {HOT_ZONE: 10**7, -3: 1, 0: 4 * 10**6, 500: 10**6, 501: 0}
    tables = {
        "trip_records": _generate_trips(rng),
        "zone_lookup": [
            (zone, name, ZONE_NAMES[zone - 1]) for zone, name in enumerate(ZONE_NAMES)
        ],
        "weather_payloads": _generate_payloads(),
        "weather_lines": _generate_weather(rng),
        "demand_posts": _generate_posts(rng),
        "prediction_log": _generate_predictions(rng),
        "score_requests": _generate_requests(rng),
        "reference_profiles": _generate_profiles(rng),
        "reference_zones": [
            (tag, *entry)
            for tag in ("v1", "z/é", "unknown")
            for entry in zone_counts.items()
        ],
        "metric_rows": _generate_metric_rows(rng),
        "alert_log": _generate_alerts(rng),
        "retrain_events": _generate_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        schema = to_arrow_schema(StructType.fromDDL(TABLES[name]))
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema),
            output_dir / f"{name}.parquet",
            row_group_size=2000,
        )
