"""Human-readable score reports for training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from pumpcast.config import SERIES, Run
from pumpcast.functions.numbers import format_decimal, round_exact
from pumpcast.sources.workspace import Workspace
from pumpcast.tracking.results import save_result

SCORE_METRICS = ("mae", "mse", "r2")
SCORE_DIGITS = 3

# Report template and timestamp format.
REPORT_TEMPLATE = """\
# Score overview

Experiment: %s
Model: %s
Data: %s

The scores for the model are:
- Mean absolute error: %s
- Mean squared error: %s
- R-squared: %s

Time of execution: %s
"""
TIME_FORMAT = "%d/%m/%Y %H:%M:%S"


def score_report(scores: DataFrame, run: Run, data_path: str) -> DataFrame:
    """Return each series' rounded scores with a Markdown ``report`` column."""
    rounded_scores = [
        round_exact(col(name), SCORE_DIGITS).alias(name) for name in SCORE_METRICS
    ]
    report = format_string(
        REPORT_TEMPLATE,
        *[lit(text) for text in (run.experiment, run.model_name, data_path)],
        *[format_decimal(col(name), SCORE_DIGITS) for name in SCORE_METRICS],
        lit(run.started_at.strftime(TIME_FORMAT)),
    )
    return scores.select(*SERIES, *rounded_scores).withColumn("report", report)


def publish_reports(
    workspace: Workspace, scores: DataFrame, run: Run, data_path: str
) -> DataFrame:
    """Append the run's reports to the reports table and return them."""
    return save_result(workspace, run, "reports", score_report(scores, run, data_path))
