"""Model registry that versions models by series and model name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    exists,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from pumpcast.config import ALL_FEATURES, LAG_SETTINGS, SERIES, Run, Settings
from pumpcast.functions.dates import timestamp_ntz_literal
from pumpcast.functions.numbers import finite
from pumpcast.operators.columns import conform_to_schema
from pumpcast.operators.joins import salted_join
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.runs import run_id

MODEL_KEYS = (*SERIES, "model_name")
_SCHEMA = """
    series_id bigint, model_name string, model_version int, model_id bigint, run_id bigint, run_key string,
    registered_at timestamp_ntz, n_obs bigint, features array<string>, coefficients array<double>,
    trained_as_of date, predict_days int, rolling_days int, short_lag_days int
"""


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the highest version per series and model name, with the version count in ``n_versions``."""
    value_columns = [
        name for name in versions.columns if name not in (*MODEL_KEYS, "model_version")
    ]
    return (
        versions.groupBy(*MODEL_KEYS, "model_version")
        .agg(F.max(struct("model_version", *value_columns)).alias("version"))
        .groupBy(*MODEL_KEYS)
        .agg(F.max("version").alias("version"), count("*").alias("n_versions"))
        .select(*MODEL_KEYS, "version.*", "n_versions")
    )


def defect(available_features: Sequence[str] = ALL_FEATURES) -> Column:
    """Return the reason a model cannot score data with ``available_features``, or null if it can."""
    n_features = array_size("features")
    n_coefficients = array_size("coefficients")
    return (
        when(zeroifnull(n_features) == 0, "no_features")
        .when(~n_features.eqNullSafe(n_coefficients), "unequal_lengths")
        .when(
            exists("coefficients", lambda value: finite(value).isNull()), "not_finite"
        )
        .when(size(array_distinct("features")) < n_features, "repeated_feature")
        .when(
            size(array_except("features", lit(list(available_features)))) > 0,
            "unknown_feature",
        )
    )


def with_defects(
    versions: DataFrame,
    settings: Settings,
    available_features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Validate each version against features built with ``settings`` and add a ``defect`` column.

    Lag features are not comparable across different day settings. Unknown settings are assumed to match.
    """
    stored_settings = [name for name in LAG_SETTINGS if name in versions.columns]
    mismatches = [
        when(col(name) != getattr(settings, name), f"other_{name}")
        for name in stored_settings
    ]
    return versions.withColumn(
        "defect", coalesce(defect(available_features), *mismatches)
    )


def get_deployment_candidates(
    versions: DataFrame,
    model_name: str,
    settings: Settings,
    available_features: Sequence[str] = ALL_FEATURES,
) -> DataFrame:
    """Return the model's latest version per series with its ``defect``, never falling back to older ones."""
    matching_versions = versions.filter(col("model_name") == model_name)
    return with_defects(
        get_latest_versions(matching_versions), settings, available_features
    )


class ModelRegistry:
    """Append-only model table. Versions increment from the current maximum, so runs must not be concurrent."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table("tracking/models")

    def adopt(
        self, model_versions: DataFrame, training_runs: DataFrame | None = None
    ) -> None:
        """Import an external registry, with its runs' day settings if given. Subsequent calls are no-ops."""
        versions = model_versions.withColumn("run_key", col("run_id").cast("string"))
        if training_runs is not None:
            run_settings = training_runs.selectExpr(
                "run_id",
                "to_date(started_at) AS trained_as_of",
                "predict_days",
                "rolling_days",
            )
            versions = salted_join(
                versions, run_settings, ["run_id"], ["model_id"], "left"
            )
        self.table.append(conform_to_schema(versions, _SCHEMA), "adopted")

    def register(self, run: Run, models: DataFrame, settings: Settings) -> DataFrame:
        """Register each model as the next version under the run's model name and return the stored rows.

        ``settings`` are those used to build the features. The write is atomic and idempotent:
        a run that has already registered gets back the versions it originally stored.
        """
        versions = models.withColumn("highest", lit(0))
        if self.table.exists():
            matching_versions = self.versions().filter(
                col("model_name") == run.model_name
            )
            max_versions = matching_versions.groupBy(*SERIES).agg(
                F.max("model_version").alias("highest")
            )
            versions = models.join(max_versions, list(SERIES), "left")
        new_versions = versions.withColumns(
            {
                "model_name": lit(run.model_name),
                "model_version": zeroifnull("highest") + 1,
                # A run registers one model per series, so model_id can reuse run_id.
                **dict.fromkeys(["model_id", "run_id"], run_id(run)),
                "run_key": lit(run.key),
                "registered_at": timestamp_ntz_literal(run.started_at),
                "trained_as_of": lit(settings.as_of),
                **{name: lit(getattr(settings, name)) for name in LAG_SETTINGS},
            }
        )
        return self.table.append(conform_to_schema(new_versions, _SCHEMA), run.token)

    def registered_by(self, run: Run) -> DataFrame:
        """Return the versions registered by the run."""
        return self.table.written_by(run.token)

    def versions(self) -> DataFrame:
        """Return all versions of all models."""
        return self.table.read_or_empty(_SCHEMA)
