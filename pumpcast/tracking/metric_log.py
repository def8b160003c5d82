"""Log of the metrics recorded by each run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from pumpcast.config import SERIES, Run
from pumpcast.functions.dates import timestamp_ntz_literal
from pumpcast.functions.numbers import finite
from pumpcast.operators.columns import conform_to_schema
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.runs import run_id

_ENTRY_KEYS = ("run_id", "run_key", *SERIES, "experiment", "variant", "metric")
_SCHEMA = """
    run_id bigint, run_key string, series_id bigint, experiment string, variant string,
    metric string, metric_value double, logged_at timestamp_ntz
"""


def get_latest_values(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum finite value at each key's latest ``logged_at``, or null if there is none."""
    latest_entry = F.max(struct("logged_at", finite("metric_value").alias("value")))
    return entries.groupBy(*keys).agg(latest_entry["value"].alias("metric_value"))


class MetricLog:
    """Append-only metrics table. Each run writes its own files without modifying those of other runs."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.table("tracking/metrics")

    def adopt(self, training_runs: DataFrame, run_metrics: DataFrame) -> None:
        """Import the metrics of externally tracked runs. Subsequent calls are no-ops."""
        entries = run_metrics.join(training_runs, "run_id").withColumns(
            {"run_key": col("run_id").cast("string"), "variant": lit("")}
        )
        self.table.append(conform_to_schema(entries, _SCHEMA), "adopted")

    def record(
        self,
        run: Run,
        scores: DataFrame,
        metric_names: Mapping[str, str] | None = None,
        variant: Column | str = "",
    ) -> None:
        """Log score columns under ``metric_names``, which defaults to the run's. Idempotent on retry.

        ``variant`` identifies the settings that produced a score, for runs that evaluate several.
        """
        metric_names = metric_names or asdict(run.metric_names)
        metric_structs = [
            struct(lit(name).alias("metric"), col(column).alias("metric_value"))
            for column, name in metric_names.items()
        ]
        entries = scores.select(
            *SERIES,
            run_id(run).alias("run_id"),
            lit(run.key).alias("run_key"),
            lit(run.experiment).alias("experiment"),
            lit(variant).alias("variant"),
            timestamp_ntz_literal(run.started_at).alias("logged_at"),
            inline(array(*metric_structs)),
        )
        self.table.append(conform_to_schema(entries, _SCHEMA), run.token)

    def entries(self) -> DataFrame:
        """Return all logged values. The schema is a superset of the ``run_metrics`` landing table's."""
        return self.table.read_or_empty(_SCHEMA)

    def current(self) -> DataFrame:
        """Return the latest value of each metric for each run."""
        return get_latest_values(self.entries(), _ENTRY_KEYS)
