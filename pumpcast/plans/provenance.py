"""Lineage from model targets back to their source records in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, last, when

from pumpcast.config import DAY, SERIES, TARGET
from pumpcast.operators.calendar import date_ordered_window


def trace_target_lineage(splits: DataFrame, prices: DataFrame) -> DataFrame:
    """Annotate each row of ``splits`` with the records in the dated ``prices`` that its target came from.

    Each day uses its highest-priced record, with ties broken by earliest ``landed_at``, then lowest id.
    ``source`` is the latest such record on or before the row's date. A target is ``published`` if its own
    day has a price, ``interpolated`` if it lies between ``source`` and the ``next`` priced day, or
    ``carried`` if it was forward-filled after the last priced day.
    """
    top_record = expr(
        f"min(struct(-{TARGET} AS place, landed_at, id, {TARGET}, {DAY} AS date)) AS record"
    )
    daily_records = (
        prices.filter(col(TARGET).isNotNull()).groupBy(*SERIES, DAY).agg(top_record)
    )
    combined = splits.select(*SERIES, DAY, "split", TARGET).unionByName(
        daily_records, allowMissingColumns=True
    )
    # Feed records have a null split, so they sort before the train/test row for the same day.
    window = date_ordered_window().orderBy(DAY, "split")
    lineage = combined.withColumns(
        {
            "source": last("record", ignorenulls=True).over(window),
            "next": expr("lead(record) IGNORE NULLS").over(window),
        }
    ).withColumn("next", when(col("source.date") < col(DAY), col("next")))
    made_by = f"""CASE WHEN source.date = {DAY} THEN 'published'
                       WHEN next IS NOT NULL THEN 'interpolated'
                       ELSE 'carried' END AS made_by"""
    fields = ("date", "id", "landed_at", TARGET)
    record_exprs = [
        f"{prefix}.{field} AS {prefix}_{field}"
        for prefix in ("source", "next")
        for field in fields
    ]
    return lineage.filter("split IS NOT NULL").selectExpr(
        *SERIES, DAY, "split", TARGET, made_by, *record_exprs
    )
