"""Training run log, with one row per series and training attempt."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, when, xxhash64

from pumpcast.config import SERIES, Run, Settings
from pumpcast.functions.dates import timestamp_ntz_literal
from pumpcast.operators.columns import conform_to_schema
from pumpcast.sources.landing import SCHEMAS
from pumpcast.sources.workspace import Workspace

_SCHEMA = f"{SCHEMAS['training_runs']}, run_key string, job string"


def run_id(run: Run) -> Column:
    """Hash the run token and series into an ID. It is negative, so collisions with imported IDs are unlikely."""
    return xxhash64(lit(run.token), *SERIES).bitwiseOR(-(1 << 63))


def build_series_outcomes(
    succeeded: DataFrame, attempted: DataFrame, error_text: str
) -> DataFrame:
    """Return one row per series in ``attempted``, with ``error_text`` set if it is not in ``succeeded``."""
    finished = succeeded.select(*SERIES, lit(True).alias("finished")).distinct()
    joined = attempted.select(*SERIES).distinct().join(finished, list(SERIES), "left")
    return joined.select(
        *SERIES, when(isnull("finished"), error_text).alias("error_text")
    )


class RunLog:
    """Append-only run table. It extends the ``training_runs`` landing schema, so audits can read both."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table("tracking/runs")
        self._opened = time.monotonic()

    def adopt(self, training_runs: DataFrame) -> None:
        """Import externally tracked runs unchanged. Subsequent calls are no-ops."""
        runs = training_runs.withColumn("run_key", col("run_id").cast("string"))
        self.table.append(conform_to_schema(runs, _SCHEMA), "adopted")

    def record(
        self, run: Run, settings: Settings, data_path: str | None, outcomes: DataFrame
    ) -> None:
        """Log each series in ``outcomes``, marking it failed if it has an ``error_text``. Idempotent on retry.

        Run duration is measured from the creation of this ``RunLog`` instance. ``data_path`` is None
        for runs that did not read a saved table.
        """
        elapsed_seconds = time.monotonic() - self._opened
        day_settings = ("predict_days", "rolling_days", "long_lag_days")
        entries = outcomes.withColumns(
            {
                "run_id": run_id(run),
                "run_key": lit(run.key),
                **{
                    name: lit(getattr(run, name))
                    for name in ("job", "experiment", "model_name")
                },
                **{name: lit(getattr(settings, name)) for name in day_settings},
                "started_at": timestamp_ntz_literal(run.started_at),
                "ended_at": timestamp_ntz_literal(
                    run.started_at + timedelta(seconds=elapsed_seconds)
                ),
                "run_status": expr("if(error_text IS NULL, 'FINISHED', 'FAILED')"),
                "data_path": lit(data_path),
            }
        )
        self.table.append(conform_to_schema(entries, _SCHEMA), run.token)

    def runs(self) -> DataFrame:
        """Return all logged runs."""
        return self.table.read_or_empty(_SCHEMA)
