"""Model registry with numbered versions and a champion alias."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import datetime
from itertools import pairwise
from typing import Any

from pyspark.ml.regression import GBTRegressionModel

from zonecast.config import ModelConfig
from zonecast.errors import NotStoredError
from zonecast.functions.clock import Period
from zonecast.operators.model import (
    CATEGORY_LEVELS,
    ZONE_LEVELS,
    DemandModel,
    InputEncoder,
)
from zonecast.operators.promotions import CHAMPION, PREVIOUS_CHAMPION
from zonecast.session import run_concurrently
from zonecast.sources.files import Folder
from zonecast.sources.stores import Commit, CommitLog


class ModelRegistry:
    """Versioned model store. Versions are never deleted, so reassigning the alias rolls back a promotion."""

    def __init__(self, folder: Folder):
        self.spark = folder.spark
        self.versions = CommitLog(folder.child("versions"))
        self._alias = CommitLog(folder.child(CHAMPION))

    def register(
        self, model: DemandModel, metrics: dict[str, Any], batch: str = ""
    ) -> int:
        """Save the model with its parameters, ordered inputs and metrics, and return the new version number."""
        encoder = model.encoder
        metadata = {
            "parameters": asdict(model.config),
            "inputs": encoder.inputs,
            "history_inputs": encoder.history_inputs,
            "categories": encoder.categories,
            "training_means": encoder.training_means,
            "n_levels": encoder.n_levels,
            "curve": model.curve,
        }
        with self.versions.publish(batch) as commit:
            folder = self.versions.data(commit)
            run_concurrently(
                self.spark,
                lambda: model.trees.save(folder.child("trees").path),
                lambda: encoder.zone_levels.write.parquet(
                    folder.child("zone_levels").path
                ),
                lambda: encoder.category_levels.write.parquet(
                    folder.child("category_levels").path
                ),
            )
            folder.write_text("model.json", json.dumps(metadata, indent=2))
            folder.write_text("metrics.json", json.dumps(metrics, indent=2))
        return commit.number

    def adopt_live_model(self) -> None:
        """If no champion exists, register the model that produced the logged predictions as champion, without artifacts."""
        if self._alias.latest() is None:
            self.make_champion(self.versions.record("served-elsewhere").number)

    def make_champion(self, version: int, since: datetime | None = None) -> None:
        """Promote a registered version to champion, effective for the hours after ``since`` (default: now)."""
        self._commit(version)
        if not self._alias.is_current(str(version)):
            self._alias.record(
                str(version), since=(since or datetime.now()).isoformat()
            )

    def reigns(self, period: Period) -> list[tuple[int, Period]]:
        """Split ``period`` into chronological ``(version, effective period)`` pairs. Later promotions take precedence."""
        promotions: list[tuple[datetime, int]] = []
        for commit in self._alias.commits():
            since = datetime.fromisoformat(self._alias.note(commit)["since"])
            start = Period.trailing(since, 1).end if promotions else datetime.min
            promotions = [
                *(promotion for promotion in promotions if promotion[0] < start),
                (start, int(commit.batch)),
            ]
        effective_periods = [
            (version, Period(max(start, period.start), min(end, period.end)))
            for (start, version), (end, _) in pairwise([*promotions, (datetime.max, 0)])
        ]
        return [
            (version, interval)
            for version, interval in effective_periods
            if interval.start < interval.end
        ]

    def champion_version(self) -> int:
        """Return the version that the champion alias points to."""
        latest = self._alias.latest()
        if latest is None:
            raise NotStoredError(
                f"no version at {self.versions.folder.path} has the {CHAMPION} alias"
            )
        return int(latest.batch)

    def roles(self) -> dict[int, str]:
        """Map each current or previous champion version to its role."""
        champions = [int(commit.batch) for commit in self._alias.commits()]
        return {
            version: CHAMPION if version == champions[-1] else PREVIOUS_CHAMPION
            for version in champions
        }

    def batch_of(self, version: int) -> str:
        """Return the batch name that a version was registered under."""
        return self._commit(version).batch

    def version_of(self, batch: str) -> int | None:
        """Return the version registered under a batch name, if any."""
        return next(
            (
                commit.number
                for commit in self.versions.newest_first()
                if commit.batch == batch
            ),
            None,
        )

    def _commit(self, version: int) -> Commit:
        for commit in self.versions.commits():
            if commit.number == version:
                return commit
        raise NotStoredError(f"model version {version} is not registered")

    def _files(self, version: int) -> Folder:
        folder = self.versions.data(self._commit(version))
        if not folder.exists():
            raise NotStoredError(
                f"model version {version} is served elsewhere and has no files here"
            )
        return folder

    def metrics(self, version: int) -> dict[str, Any]:
        """Return the validation metrics saved with a version."""
        return json.loads(self._files(version).read_text("metrics.json"))

    def load(self, version: int) -> DemandModel:
        """Load a saved model version for inference."""
        folder = self._files(version)
        metadata = json.loads(folder.read_text("model.json"))
        encoder = InputEncoder(
            *(
                tuple(metadata[key])
                for key in ("inputs", "history_inputs", "categories")
            ),
            metadata["training_means"],
            self.spark.read.schema(ZONE_LEVELS).parquet(
                folder.child("zone_levels").path
            ),
            self.spark.read.schema(CATEGORY_LEVELS).parquet(
                folder.child("category_levels").path
            ),
            metadata["n_levels"],
        )
        parameters = metadata["parameters"]
        config = ModelConfig(
            **parameters
            | {"categorical_inputs": tuple(parameters["categorical_inputs"])}
        )
        gbt_model = GBTRegressionModel.load(folder.child("trees").path)
        return DemandModel(
            encoder, gbt_model, config, tuple(map(tuple, metadata["curve"]))
        )

    def load_champion(self) -> tuple[int, DemandModel]:
        """Load the champion and return its version and model."""
        version = self.champion_version()
        return version, self.load(version)

    def saved_champion(self) -> DemandModel | None:
        """Return the champion model, or ``None`` if there is no champion or it is served externally."""
        try:
            return self.load_champion()[1]
        except NotStoredError:
            return None
