"""Train and register the champion and freeze its reference snapshot, separately or as one offline build."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from zonecast.config import DEFAULTS, FIRST_SNAPSHOT_TAG, TARGET, Settings
from zonecast.functions.clock import timestamp_literal
from zonecast.operators.model import fit_model
from zonecast.operators.profile import (
    Snapshot,
    category_frequencies,
    numeric_profiles,
    with_zone_profile,
    zone_coverage,
)
from zonecast.operators.quality import summarise_errors
from zonecast.operators.splits import TRAIN, VALIDATION, time_split
from zonecast.plans.feature_tables import write_training_features
from zonecast.plans.ingest import land_trips, land_weather_lines, land_zone_list
from zonecast.session import run_concurrently, create_local_dataframe
from zonecast.sources.tables import compute_files_fingerprint, compute_fingerprint
from zonecast.sources.workspace import Workspace

log = logging.getLogger(__name__)

_BUILD_SUMMARY_SCHEMA = (
    "n_trips bigint, n_feature_rows bigint, n_train bigint, n_validation bigint, n_zones bigint, "
    "first_hour timestamp_ntz, last_hour timestamp_ntz, champion_version int, val_rmse double, val_mae double, "
    "worst_zone_rmse double, median_zone_rmse double"
)


def filter_split(split: DataFrame, split_name: str) -> DataFrame:
    """Return the rows of the named split, dropping the ``split`` column."""
    return split.filter(col("split") == split_name).drop("split")


def train_champion(
    workspace: Workspace,
    split: DataFrame,
    settings: Settings = DEFAULTS,
    batch: str = "",
) -> int:
    """Train on the output of ``time_split``, compute overall and per-zone errors, and register the new champion."""
    validation = filter_split(split, VALIDATION)
    model = fit_model(
        filter_split(split, TRAIN), validation, settings.features, settings.model
    )
    summary = summarise_errors(
        model.predict(validation).withColumn("split", lit(VALIDATION)), "split"
    ).first()
    errors = summary.asDict() if summary else {}
    metrics = {
        "n_validation": errors.get("n_pairs", 0),
        "val_rmse": errors.get("rmse"),
        "val_mae": errors.get("mae"),
        "worst_zone_rmse": errors.get("worst_zone_rmse"),
        "median_zone_rmse": errors.get("median_zone_rmse"),
        "best_iteration": model.trees.getNumTrees,
    }
    version = workspace.registry.register(model, metrics, batch)
    workspace.registry.make_champion(version)
    log.info("version %d is champion: %s", version, metrics)
    return version


def freeze_snapshot(
    workspace: Workspace,
    train: DataFrame,
    tag: str = FIRST_SNAPSHOT_TAG,
    settings: Settings = DEFAULTS,
    frozen_at: datetime | None = None,
    batch: str = "",
) -> Snapshot:
    """Profile a model's training data and save the result as the current snapshot.

    The snapshot takes effect after ``frozen_at``, which defaults to the last hour it covers.
    """
    numeric_stats, (zones, metadata) = run_concurrently(
        workspace.spark,
        partial(
            numeric_profiles,
            train,
            [*settings.features.numeric_inputs, TARGET],
            settings.snapshot,
        ),
        partial(zone_coverage, train),
    )
    profiles = with_zone_profile(numeric_stats, metadata["n_rows"], metadata["n_zones"])
    profiles = profiles.withColumn(
        "frozen_at",
        timestamp_literal(frozen_at or metadata["last_hour"] or datetime.now()),
    )
    categorical_cols = settings.snapshot.categorical_inputs
    categories = (
        category_frequencies(train, categorical_cols, null_as=None)
        if categorical_cols
        else None
    )
    workspace.snapshots.save(
        Snapshot(tag, profiles, zones, categories), metadata, batch
    )
    return workspace.snapshots.load(tag)


def build_offline(
    workspace: Workspace,
    trips: DataFrame,
    zones: DataFrame,
    raw_weather: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a registered champion and its snapshot from raw files, and return :func:`build_summary`.

    Each stage reads the previous stage's stored output and publishes under a fingerprint of its parameters
    and inputs. Stages with an already published fingerprint are skipped, so reruns are idempotent and an
    interrupted run resumes at the first incomplete stage. Inputs are fingerprinted by their source files.
    """
    months = settings.features.training_months
    trips_id = compute_files_fingerprint(trips)
    weather_id = compute_files_fingerprint(raw_weather)
    landed_trips, _, landed_weather = run_concurrently(
        workspace.spark,
        lambda: land_trips(workspace, trips, months, trips_id),
        lambda: land_zone_list(workspace, zones, compute_files_fingerprint(zones)),
        lambda: land_weather_lines(
            workspace, raw_weather.filter("source_file = 'training'"), weather_id
        ),
    )

    features_id = compute_fingerprint(trips_id, weather_id, settings.features)
    if not workspace.training_features.history.is_current(features_id):
        write_training_features(
            workspace, landed_trips, landed_weather, settings.features, features_id
        )

    _train_and_snapshot(
        workspace, compute_fingerprint(features_id, settings.split), settings
    )
    return build_summary(workspace, settings)


def _train_and_snapshot(
    workspace: Workspace, split_id: str, settings: Settings
) -> None:
    """Run the training and snapshot stages concurrently on the split features, skipping any already published."""
    model_id = compute_fingerprint(split_id, settings.model)
    snapshot_id = compute_fingerprint(split_id, settings.snapshot)
    version = workspace.registry.version_of(model_id)
    has_snapshot = workspace.snapshots.pointer.has(snapshot_id)
    if version and version not in workspace.registry.roles():
        workspace.registry.make_champion(version)
    if version and has_snapshot:
        return
    split = time_split(workspace.training_features.read(), settings.split)
    stages = []
    if not version:
        stages.append(partial(train_champion, workspace, split, settings, model_id))
    if not has_snapshot:
        train = filter_split(split, TRAIN)
        stages.append(
            partial(
                freeze_snapshot, workspace, train, settings=settings, batch=snapshot_id
            )
        )
    run_concurrently(workspace.spark, *stages)


def build_summary(workspace: Workspace, settings: Settings = DEFAULTS) -> DataFrame:
    """Return a one-row summary of stored output sizes, the training range and the champion's validation errors."""
    version = workspace.registry.champion_version()
    metrics = workspace.registry.metrics(version)
    snapshot_metadata = workspace.snapshots.metadata(workspace.snapshots.current_tag())
    row = (
        workspace.trips.read(settings.features.training_months).count(),
        workspace.training_features.read().count(),
        snapshot_metadata["n_rows"],
        metrics["n_validation"],
        snapshot_metadata["n_zones"],
        *(
            datetime.fromisoformat(snapshot_metadata[name])
            for name in ("first_hour", "last_hour")
        ),
        version,
        *(
            metrics.get(name)
            for name in ("val_rmse", "val_mae", "worst_zone_rmse", "median_zone_rmse")
        ),
    )
    return create_local_dataframe(workspace.spark, [row], _BUILD_SUMMARY_SCHEMA)
