"""Helpers for separating valid input rows from rejected ones.

Parsers of raw downloads never fail on malformed content. They return every row, tagging
invalid ones with a ``reason`` and preserving their raw text in ``rejected_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from pumpcast.config import DAY
from pumpcast.sources.workspace import Workspace


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return parsed_df.filter("reason IS NULL").drop("reason", "rejected_text")


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return parsed_df.filter("reason IS NOT NULL")


def reject_invalid_dates(df: DataFrame) -> DataFrame:
    """Set ``reason`` to ``bad_date`` where ``price_date`` is null, preserving any existing reason."""
    reason = when(col(DAY).isNull(), "bad_date")
    if "reason" in df.columns:
        reason = coalesce("reason", reason)
    return df.withColumn("reason", reason)


def stage_and_quarantine(
    workspace: Workspace, name: str, parsed_df: DataFrame, token: str
) -> DataFrame:
    """Stage the input so it is parsed only once, quarantine rejected rows and return accepted rows."""
    staged_df = workspace.table(f"staging/{name}").replace(parsed_df, token)
    workspace.quarantine(name).append(filter_rejected(staged_df), token)
    return filter_accepted(staged_df)
