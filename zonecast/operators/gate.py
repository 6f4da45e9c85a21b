"""Cooldown gate that decides whether a fired trigger starts a retraining attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    get,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from zonecast.config import DEFAULTS, RetrainConfig
from zonecast.functions.clock import MICROS_PER_HOUR, epoch_micros
from zonecast.operators.ordering import BLOCK, max_before
from zonecast.session import checkpoint

BLOCK_HOURS = 720
# On equal timestamps, sort the evaluation first because it may have caused the promotion.
TIMELINE_ORDER = ("at", "is_promotion")
ELIGIBLE = "trigger_fired_and_eligible"


def build_model_timeline(evaluations: DataFrame, events: DataFrame) -> DataFrame:
    """Union evaluations and promotions into per-model timelines of 30-day blocks, with ``at`` in epoch microseconds."""
    promotions = events.filter("promoted").select(
        "model_id", "as_of", lit(True).alias("is_promotion")
    )
    return (
        evaluations.withColumn("is_promotion", lit(False))
        .unionByName(promotions, allowMissingColumns=True)
        .withColumn("at", epoch_micros("as_of"))
        .withColumn(BLOCK, floor(col("at") / (BLOCK_HOURS * MICROS_PER_HOUR)))
    )


def _schedule_attempts(
    rows: DataFrame, eligible: Column, cooldown_micros: int
) -> DataFrame:
    """Compute ``attempts`` per model and block, with the last attempt from earlier blocks in ``carried``.

    Each attempt depends on the previous one, but a block has few candidates for its first attempt: the
    triggers within one cooldown of its first trigger, plus the next one. Each block precomputes the last
    attempt for every candidate, and only these small (first, last) transitions are chained across blocks.
    """
    no_attempt = lit(None).cast("long")

    def cooldown_elapsed(time: Column, last: Column) -> Column:
        return last.isNull() | (time - last >= cooldown_micros)

    def get_last_attempt(first: Column) -> Column:
        return aggregate(
            "times",
            first,
            lambda last, time: when(cooldown_elapsed(time, last), time).otherwise(last),
        )

    def apply_transition(last: Column, transitions: Column) -> Column:
        return coalesce(
            get(F.filter(transitions, lambda x: cooldown_elapsed(x["first"], last)), 0)[
                "last"
            ],
            last,
        )

    def append_if_allowed(acc: Column, time: Column) -> Column:
        last = coalesce(try_element_at(acc, lit(-1)), col("carried"))
        return when(cooldown_elapsed(time, last), array_append(acc, time)).otherwise(
            acc
        )

    keys = ["model_id", BLOCK]
    blocks = rows.groupBy(*keys).agg(
        sort_array(collect_list(when(eligible, col("at")))).alias("times")
    )
    candidates = F.filter(
        "times",
        lambda _, index: (index == 0)
        | ~cooldown_elapsed(get("times", index - 1), get("times", 0)),
    )
    transitions = transform(
        candidates,
        lambda first: struct(
            first.alias("first"), get_last_attempt(first).alias("last")
        ),
    )
    preceding_blocks = (
        Window.partitionBy("model_id")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_attempts = (
        blocks.select(*keys, transitions.alias("ways"))
        .withColumn("earlier_ways", collect_list("ways").over(preceding_blocks))
        .select(
            *keys,
            aggregate("earlier_ways", no_attempt, apply_transition).alias("carried"),
        )
    )
    attempts = aggregate("times", array().cast("array<bigint>"), append_if_allowed)
    return blocks.join(prior_attempts, keys).select(
        *keys, "carried", attempts.alias("attempts")
    )


def compute_gate_decisions(
    alerts: DataFrame, events: DataFrame, config: RetrainConfig = DEFAULTS.retrain
) -> DataFrame:
    """Add the retraining decision, its reason, and the days since the last promotion and attempt to each alert.

    Both inputs have one row per model and ``as_of``. Only triggers this gate allows count as attempts, so a
    rejected trigger never extends a cooldown; ``events`` is used only for promotions.
    """
    at = col("at")
    fired = col("retrain_trigger_fired")
    timeline = build_model_timeline(alerts, events)
    rows = max_before(
        timeline,
        ["model_id"],
        TIMELINE_ORDER,
        when(col("is_promotion"), at),
        "last_promotion",
    )
    rows = checkpoint(rows.filter("NOT is_promotion"))

    since_promotion = at - col("last_promotion")
    in_promotion_cooldown = coalesce(
        since_promotion < config.promotion_cooldown_hours * MICROS_PER_HOUR, lit(False)
    )
    attempts = _schedule_attempts(
        rows,
        fired & ~in_promotion_cooldown,
        config.attempt_cooldown_hours * MICROS_PER_HOUR,
    )
    allowed = array_contains("attempts", at)
    last_attempt = coalesce(
        array_max(F.filter("attempts", lambda attempt: attempt < at)), col("carried")
    )
    reason = (
        when(~fired, "trigger_not_fired")
        .when(in_promotion_cooldown, "promotion_cooldown_active")
        .when(~allowed, "failed_attempt_cooldown_active")
        .otherwise(ELIGIBLE)
    )
    micros_per_day = 24 * MICROS_PER_HOUR
    return rows.join(attempts, ["model_id", BLOCK]).select(
        *alerts.columns,
        allowed.alias("should_attempt"),
        reason.alias("reason"),
        (since_promotion / micros_per_day).alias("days_since_promotion"),
        ((at - last_attempt) / micros_per_day).alias("days_since_attempt"),
    )


def compute_cooldown_effect(decisions: DataFrame) -> DataFrame:
    """Count retraining runs per model with and without the attempt cooldown."""
    counts = decisions.groupBy("model_id").agg(
        count_if("retrain_trigger_fired").alias("n_triggers"),
        count_if(col("reason").isin(ELIGIBLE, "failed_attempt_cooldown_active")).alias(
            "n_without_cooldown"
        ),
        count_if("should_attempt").alias("n_with_cooldown"),
    )
    return counts.withColumn(
        "saving_factor", try_divide("n_without_cooldown", "n_with_cooldown")
    )
