"""Fixture for a sample dataset large enough for model training."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")
