"""Fixtures for the sample corpus directory and its documents."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_folder) -> list[dict]:
    return pq.read_table(f"{corpus_folder}/documents.parquet").to_pylist()
