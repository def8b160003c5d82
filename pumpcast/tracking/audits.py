"""Audit queries over past runs, including rankings, forecast lineage and retraining status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    substring_index,
    to_date,
    when,
)

from pumpcast.config import SERIES, MetricNames, Settings
from pumpcast.functions.dates import HoldoutDates, compute_holdout_dates, week_start
from pumpcast.operators.joins import salted_join
from pumpcast.operators.totals import exact_quantiles, running_totals
from pumpcast.tracking.metric_log import get_latest_values


def holdout_windows(training_runs: DataFrame, defaults: Settings) -> DataFrame:
    """Derive each run's holdout split from its start date and day settings, using ``defaults`` for nulls."""
    as_of = to_date("started_at")
    day_settings = {
        name: coalesce(name, lit(getattr(defaults, name)))
        for name in ("predict_days", "rolling_days", "long_lag_days")
    }
    return (
        training_runs.withColumns(
            {
                "as_of_date": as_of,
                **compute_holdout_dates(as_of, **day_settings)._asdict(),
            }
        )
        .select("run_id", "as_of_date", *HoldoutDates._fields)
        .withColumn(
            "n_test_days", expr("greatest(datediff(test_end, test_start) + 1, 0)")
        )
    )


def rank_best_runs(
    training_runs: DataFrame,
    run_metrics: DataFrame,
    top_n: int = 3,
    higher_is_better: Sequence[str] = (MetricNames.r2,),
) -> DataFrame:
    """Return the ``top_n`` finished runs per series, experiment and metric; ties go to the later run.

    The rank limit is applied in each task before the shuffle and runs are counted separately,
    so a skewed series never has all of its runs in a single partition.
    """
    group_keys = [*SERIES, "experiment", "metric"]
    latest_metrics = get_latest_values(run_metrics, ["run_id", "metric"]).filter(
        "metric_value IS NOT NULL"
    )
    candidates = latest_metrics.join(
        training_runs.filter("run_status = 'FINISHED'"), "run_id"
    )
    value = col("metric_value")
    loss = when(col("metric").isin(*higher_is_better), -value).otherwise(value)
    rank_window = Window.partitionBy(*group_keys).orderBy(
        loss, desc("started_at"), desc("run_id")
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(
            candidates.groupBy(*group_keys).agg(count("*").alias("n_runs")), group_keys
        )
        .select(*group_keys, "place", "run_id", "metric_value", "n_runs")
    )


def forecast_lineage(
    served_forecasts: DataFrame, model_versions: DataFrame, training_runs: DataFrame
) -> DataFrame:
    """Trace each forecast to its model version, run and data; ``lineage`` flags the first missing link."""
    runs = training_runs.select(
        "run_id", "experiment", "data_path", lit(True).alias("has_run")
    )
    models = model_versions.select(
        "model_id",
        "model_name",
        "model_version",
        "run_id",
        lit(True).alias("has_model"),
    )
    lineage_expr = """CASE WHEN has_model IS NULL THEN 'no_model'
                      WHEN has_run IS NULL THEN 'no_run'
                      WHEN data_path IS NULL THEN 'no_data'
                      ELSE 'complete' END"""
    lineage_columns = [
        "model_name",
        "model_version",
        "run_id",
        "experiment",
        "data_path",
    ]
    forecasts = served_forecasts.select("forecast_id", *SERIES, "model_id").distinct()
    models = salted_join(models, runs, ["run_id"], ["model_id"], "left")
    joined = salted_join(forecasts, models, ["model_id"], ["forecast_id"], "left")
    return joined.selectExpr(
        "forecast_id", *SERIES, *lineage_columns, f"{lineage_expr} AS lineage"
    )


def run_overview(
    training_runs: DataFrame, run_metrics: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Join each run to its highest registered ``model_version`` and latest metrics, one row per metric."""
    versions = model_versions.groupBy("run_id").agg(
        F.max("model_version").alias("model_version")
    )
    latest_metrics = get_latest_values(run_metrics, ["run_id", "metric"])
    return training_runs.join(versions, "run_id", "left").join(
        latest_metrics, "run_id", "left"
    )


def run_health(training_runs: DataFrame) -> DataFrame:
    """Summarize run statuses, durations and the most frequent error per experiment, model name and week.

    A failed run counts as recovered if its series has a later successful run that week. Errors are grouped
    by their first line. A week can have many runs, so every statistic is pre-aggregated before the shuffle.
    """
    group_keys = ["experiment", "model_name", "week_start"]
    runs = training_runs.withColumn("week_start", week_start("started_at"))
    is_finished = col("run_status") == "FINISHED"
    is_failed = col("run_status") == "FAILED"
    seconds = expr("double(CAST(ended_at - started_at AS DECIMAL(20, 6)))")
    runs = runs.withColumn("seconds", when(is_finished & (seconds >= 0), seconds))
    finished = runs.filter(is_finished)
    failed = runs.filter(is_failed)

    counts = runs.groupBy(*group_keys).agg(
        count("*").alias("n_runs"),
        count_if(is_finished).alias("n_finished"),
        count_if(is_failed).alias("n_failed"),
        F.max("seconds").alias("max_seconds"),
    )
    last_successes = finished.groupBy(*group_keys, *SERIES).agg(
        F.max("started_at").alias("last_success")
    )
    recovery_candidates = salted_join(
        failed, last_successes, [*group_keys, *SERIES], ["run_id"]
    )
    errors = failed.withColumn("error", substring_index("error_text", "\n", 1)).filter(
        "error IS NOT NULL"
    )
    top_error = expr("min(struct(-`count`, error)).error AS top_error")
    return (
        counts.join(
            recovery_candidates.filter("started_at < last_success")
            .groupBy(*group_keys)
            .count(),
            group_keys,
            "left",
        )
        .join(
            exact_quantiles(runs, group_keys, "seconds", {"median_seconds": 0.5}),
            group_keys,
            "left",
        )
        .join(
            errors.groupBy(*group_keys, "error")
            .count()
            .groupBy(*group_keys)
            .agg(top_error),
            group_keys,
            "left",
        )
        .selectExpr(
            *group_keys,
            "n_runs",
            "n_finished",
            "n_failed",
            "n_runs - n_finished - n_failed AS n_open",
            "coalesce(`count`, 0) AS n_recovered",
            "median_seconds",
            "max_seconds",
            "top_error",
        )
    )


def _count_quotes_since(cutoffs: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each distinct grade and timestamp in ``cutoffs``, count that grade's quotes that landed later.

    Joining series to quotes is many-to-many and would explode for a widely used grade. Instead, the
    cutoffs are unioned with the quotes and the counts are derived from a running total over time.
    """
    quote_events = quotes.selectExpr("grade_id", "landed_at AS since", "1 AS n")
    cutoff_events = cutoffs.filter("grade_id IS NOT NULL").selectExpr(
        "grade_id", "since", "0 AS n"
    )
    events = quote_events.unionByName(cutoff_events).groupBy("grade_id", "since")
    events = events.agg(F.sum("n").alias("n"), expr("min(n) = 0 AS is_probe"))
    return (
        running_totals(events, ["grade_id"], "since", ["n"])
        .filter("is_probe")
        .selectExpr("grade_id", "since", "n_total - n_so_far AS n_new_quotes")
    )


def retrain_due(
    series: DataFrame, feed: DataFrame, quotes: DataFrame, model_versions: DataFrame
) -> DataFrame:
    """Count the records and quotes that have landed for each series since its last registered model."""
    last_registered = model_versions.groupBy(*SERIES).agg(
        F.max("registered_at").alias("registered_at")
    )
    cutoffs = series.join(last_registered, list(SERIES), "left").selectExpr(
        *SERIES,
        "grade_id",
        "to_date(registered_at) AS last_model_date",
        "coalesce(registered_at, TIMESTAMP_NTZ '0000-01-01 00:00:00') AS since",
    )
    records = feed.select(*SERIES, "id", "landed_at")
    series_cutoffs = cutoffs.select(*SERIES, "since")
    new_record_counts = (
        salted_join(
            records, series_cutoffs, SERIES, ["id", "landed_at"], measure_right=True
        )
        .filter("landed_at > since")
        .groupBy(*SERIES)
        .agg(count("*").alias("n_new_records"))
    )
    return (
        cutoffs.join(new_record_counts, list(SERIES), "left")
        .join(_count_quotes_since(cutoffs, quotes), ["grade_id", "since"], "left")
        .fillna(0, ["n_new_records", "n_new_quotes"])
        .select(*SERIES, "last_model_date", "n_new_records", "n_new_quotes")
        .withColumn("is_due", col("n_new_records") > 0)
    )
