"""Persisted train and test splits, written by data preparation and read by training."""

from __future__ import annotations

import logging
import time
from dataclasses import replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pumpcast.config import (
    ALL_FEATURES,
    DAY,
    LAG_SETTINGS,
    SPLIT_COLUMNS,
    TARGET,
    Settings,
)
from pumpcast.operators.columns import require_schema
from pumpcast.sources.table import Table

SPLITS_TABLE = "prepared/splits"
_SPLITS_SCHEMA = "series_id bigint, price_date date, split string, " + ", ".join(
    f"{name} double" for name in (*ALL_FEATURES, TARGET)
)

logger = logging.getLogger(__name__)


def with_settings_metadata(splits: DataFrame, settings: Settings) -> DataFrame:
    """Attach the as-of date and lag settings as column metadata so they are persisted with the splits."""
    lag_settings = {
        name: getattr(settings, name) for name in (*LAG_SETTINGS, "long_lag_days")
    }
    return splits.withMetadata(
        DAY, {"as_of": settings.as_of.isoformat(), "days": lag_settings}
    )


def read_settings_metadata(splits: DataFrame, settings: Settings) -> Settings:
    """Return ``settings`` with the as-of date and lag settings from the splits' metadata, if present."""
    metadata = splits.schema[DAY].metadata
    if "days" not in metadata:
        return settings
    return replace(
        settings, as_of=date.fromisoformat(metadata["as_of"]), **metadata["days"]
    )


def write_splits(
    table: Table, splits: DataFrame, token: str | None = None
) -> DataFrame:
    """Overwrite the table with both splits and return the written rows."""
    return table.replace(splits, token, partition_by=["split"]).select(*SPLIT_COLUMNS)


def read_splits(table: Table, split: str | None = None) -> DataFrame:
    """Validate the schema and read both splits, or a single split using partition pruning."""
    splits = table.read()
    require_schema(splits, _SPLITS_SCHEMA, table.path)
    splits = splits.select(*SPLIT_COLUMNS)
    return splits if split is None else splits.filter(col("split") == split)


def read_splits_with_retry(
    table: Table, max_retries: int = 3, pause_seconds: float = 2.0
) -> DataFrame:
    """Read both splits, retrying if storage is unreachable or the splits do not exist yet."""
    for _ in range(max_retries):
        try:
            return read_splits(table)
        except (OSError, Py4JJavaError, AnalysisException) as error:
            logger.warning("could not load %s, trying again: %s", table.path, error)
            time.sleep(pause_seconds)
    return read_splits(table)
