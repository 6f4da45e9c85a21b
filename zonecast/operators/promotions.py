"""Retraining outcomes: model version history, promotion audits and time to recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_format,
    format_string,
    hour,
    inline,
    lead,
    lit,
    minute,
    row_number,
    struct,
    when,
)

from zonecast.config import DEFAULTS, FIRST_SNAPSHOT_TAG, MonitorConfig, RetrainConfig
from zonecast.functions.clock import MICROS_PER_HOUR, epoch_micros, month_start
from zonecast.functions.numeric import exceeds, is_finite, relative_drop
from zonecast.operators.alerts import has_psi_breach
from zonecast.operators.gate import TIMELINE_ORDER, build_model_timeline
from zonecast.operators.ordering import latest_per_key, sum_before
from zonecast.session import checkpoint

CHAMPION = "champion"
PREVIOUS_CHAMPION = "previous_champion"


def model_versions(
    events: DataFrame, existing_versions: DataFrame | None = None
) -> DataFrame:
    """Return each model's full version history in promotion order, marking the latest as champion.

    ``existing_versions`` is a previous result to merge into. Promotions already in it are not duplicated.
    """
    promoted = col("promoted")
    initial_version = struct(
        lit(None).cast("timestamp_ntz").alias("promoted_at"),
        lit("1").alias("model_version"),
    )
    new_version = struct(
        col("as_of").alias("promoted_at"),
        col("new_model_version").alias("model_version"),
    )
    versions = events.select(
        "model_id",
        inline(
            when(promoted, array(initial_version, new_version)).otherwise(
                array(initial_version)
            )
        ),
        lit(1).alias("new"),
    )
    if existing_versions is not None:
        versions = versions.union(
            existing_versions.select("model_id", "promoted_at", "model_version", lit(0))
        )
    version_window = Window.partitionBy("model_id").orderBy("promoted_at")
    replaced_at = lead("promoted_at").over(version_window)
    tag = format_string(
        "retrain_%s_%02d%02d",
        date_format(col("promoted_at").cast("date"), "yyyyMMdd"),
        hour("promoted_at"),
        minute("promoted_at"),
    )
    return latest_per_key(versions, ["model_id", "promoted_at"], "new").select(
        "model_id",
        row_number().over(version_window).alias("version_no"),
        "model_version",
        when(col("promoted_at").isNull(), FIRST_SNAPSHOT_TAG)
        .otherwise(tag)
        .alias("snapshot_tag"),
        "promoted_at",
        replaced_at.alias("replaced_at"),
        when(replaced_at.isNull(), CHAMPION).otherwise(PREVIOUS_CHAMPION).alias("role"),
    )


def audit_promotions(
    events: DataFrame, config: RetrainConfig = DEFAULTS.retrain
) -> DataFrame:
    """Audit promotion decisions per model and month against the stored champion and challenger RMSE."""
    is_comparable = (
        is_finite("champion_rmse")
        & is_finite("challenger_rmse")
        & (col("champion_rmse") > 0)
    )
    improvement = when(
        is_comparable, relative_drop(col("champion_rmse"), col("challenger_rmse"))
    )
    exceeds_threshold = exceeds(improvement, config.min_improvement)
    return events.groupBy("model_id", month_start("as_of").alias("month_start")).agg(
        count("*").alias("n_attempts"),
        count(improvement).alias("n_compared"),
        count_if(improvement < 0).alias("n_worse"),
        count_if(exceeds_threshold).alias("n_passing"),
        count_if(col("promoted") != exceeds_threshold).alias("n_disputed"),
        avg(improvement).alias("mean_improvement"),
        F.max(improvement).alias("best_improvement"),
    )


def compute_response_times(
    metrics: DataFrame, events: DataFrame, config: MonitorConfig = DEFAULTS.monitor
) -> DataFrame:
    """Compute hours from first input drift to retrain trigger, then to promotion, per model and champion epoch."""
    evaluations = metrics.select(
        "model_id",
        "as_of",
        has_psi_breach(config).alias("drifted"),
        "retrain_trigger_fired",
    )
    is_promotion = col("is_promotion")
    as_of = col("as_of")
    epoch_key = ["model_id", "epoch_no"]
    timeline = sum_before(
        build_model_timeline(evaluations, events),
        ["model_id"],
        TIMELINE_ORDER,
        is_promotion.cast("int"),
        "n",
    )
    timeline = checkpoint(timeline.withColumn("epoch_no", (col("n") + 1).cast("int")))

    epochs = timeline.groupBy(*epoch_key).agg(
        bool_or(~is_promotion).alias("evaluated"),
        F.min(when(col("drifted"), as_of)).alias("first_drift"),
        F.max(when(is_promotion, as_of)).alias("promoted_at"),
    )
    triggered_since_drift = col("retrain_trigger_fired") & (as_of >= col("first_drift"))
    event_times = (
        timeline.join(epochs.filter("evaluated"), epoch_key)
        .groupBy(*epoch_key, "first_drift", "promoted_at")
        .agg(F.min(when(triggered_since_drift, as_of)).alias("first_trigger"))
    )
    drift_micros, trigger_micros, promotion_micros = map(
        epoch_micros, ("first_drift", "first_trigger", "promoted_at")
    )
    return event_times.select(
        *epoch_key,
        "first_drift",
        "first_trigger",
        "promoted_at",
        ((trigger_micros - drift_micros) / MICROS_PER_HOUR).alias("hours_to_detect"),
        ((promotion_micros - trigger_micros) / MICROS_PER_HOUR).alias(
            "hours_to_recover"
        ),
    )
