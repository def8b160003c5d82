"""Tables that store the output of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pumpcast.config import Run
from pumpcast.sources.workspace import Workspace

_RUN_ATTRIBUTES = ("job", "experiment", "model_name")


def save_result(workspace: Workspace, run: Run, name: str, df: DataFrame) -> DataFrame:
    """Idempotently append rows to ``tracking/<name>`` with run metadata; return the stored rows without it."""
    run_metadata = {"run_key": run.key} | {
        name: getattr(run, name) for name in _RUN_ATTRIBUTES
    }
    tagged_df = df.withColumns(
        {column: lit(value) for column, value in run_metadata.items()}
    )
    return (
        workspace.table(f"tracking/{name}")
        .append(tagged_df, run.token)
        .drop(*run_metadata)
    )
