"""Price monitoring tables for the dashboard: profiles, anomalies, drift, trends and delays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    percentile_approx,
    trunc,
    when,
)

from pumpcast.config import ALL_FEATURES, DAY, FUELS, SERIES, TARGET, MonitorSettings
from pumpcast.functions.dates import PUBLICATION_DELAY_DAYS
from pumpcast.operators import profiles
from pumpcast.operators.columns import slice_dates
from pumpcast.operators.drift import population_stability_index

SCOPE = ("scope_name", "area")

# Sketch sizes give about 0.8% error on distinct counts and 0.1% rank error on quantiles.
_HLL_PRECISION = 14
_KLL_SIZE = 4096
_RANK_ACCURACY = 2_000


def _month() -> Column:
    return trunc(DAY, "month").alias("month_start")


def expand_area_scopes(df: DataFrame, series: DataFrame) -> DataFrame:
    """Emit each row twice: once for its series' ``area`` (possibly null) and once for the ``all`` scope."""
    return (
        df.join(series.select(*SERIES, "area"), list(SERIES), "left")
        .withColumn("scope_name", explode(lit(["area", "all"])))
        .withColumn("area", expr("if(scope_name = 'area', area, NULL)"))
    )


def approx_quantiles(
    column: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build named quantile aggregates that share one sketch. Each returns a value present in the group."""
    quantiles = percentile_approx(column, list(probabilities.values()), _RANK_ACCURACY)
    return [quantiles[i].alias(name) for i, name in enumerate(probabilities)]


def price_profiles(
    prices: DataFrame, series_counts: DataFrame | None = None
) -> DataFrame:
    """Compute exact statistics per series, month and fuel on raw prices from ``select_fuel_prices``.

    Pass ``series_counts`` if the record counts per series, or per series and ``month_start``, are
    already known or can be computed without parsing.
    """
    prices_with_month = prices.select(*SERIES, _month(), *FUELS)
    profile = profiles.profile_columns(
        prices_with_month,
        [*SERIES, "month_start"],
        FUELS,
        "fuel",
        key_counts=series_counts,
    )
    return profile.withColumnsRenamed(
        {s: f"{s}_price" for s in ("min", "max", "mean", "stddev")}
    )


def price_anomalies(prices: DataFrame, monitor: MonitorSettings) -> DataFrame:
    """Return raw prices from ``select_fuel_prices`` that are outliers against their series' baseline."""
    in_baseline = col(DAY).between(monitor.baseline_start, monitor.anomaly_baseline_end)
    readings = prices.select(*SERIES, DAY, *FUELS)
    return profiles.flag_anomalies(
        readings, SERIES, FUELS, in_baseline, monitor.max_deviations, "fuel", "price"
    )


def feature_drift(features: DataFrame, monitor: MonitorSettings) -> DataFrame:
    """Compute drift (PSI) from the baseline for each feature and the target, per series."""
    monitored = slice_dates(features, start=monitor.baseline_start)
    in_baseline = col(DAY) <= monitor.drift_baseline_end
    return population_stability_index(
        monitored, [*ALL_FEATURES, TARGET], in_baseline, monitor.drift_bins
    )


def price_trends(daily_prices: DataFrame, series: DataFrame) -> DataFrame:
    """Compute monthly mean prices per area and overall, with the month-over-month change."""
    series_totals = daily_prices.groupBy(*SERIES, _month()).agg(
        count("*").alias("n_days"),
        F.sum("eu95").alias("eu95"),
        F.sum("oil").alias("oil"),
    )
    monthly_means = (
        expand_area_scopes(series_totals, series)
        .groupBy(*SCOPE, "month_start")
        .agg(
            count("*").alias("n_series"),
            F.sum("n_days").alias("n_days"),
            expr("sum(eu95) / sum(n_days) AS mean_eu95"),
            expr("sum(oil) / sum(n_days) AS mean_oil"),
        )
    )
    window = Window.partitionBy(*SCOPE).orderBy("month_start")
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    change = col("mean_eu95") - lag("mean_eu95").over(window)
    return monthly_means.withColumn("eu95_change", when(is_consecutive, change))


def approx_profile(prices: DataFrame) -> DataFrame:
    """Compute the range and approximate distinct counts and quantiles, per month and overall (``all``).

    ``prices`` is the raw output of ``select_fuel_prices``. Sketches are built by month in a single
    pass, then merged to get the overall statistics.
    """
    # Adding zero normalizes -0.0 to 0.0, so both hash to the same value.
    sketches = [f"""struct(
            '{fuel}' AS fuel, count({fuel}) AS n, min({fuel}) AS low, max({fuel}) AS high,
            hll_sketch_agg(if({fuel} IS NULL, NULL, series_id), {_HLL_PRECISION}) AS series,
            hll_sketch_agg(if({fuel} IS NULL, NULL, xxhash64({fuel} + 0D)), {_HLL_PRECISION}) AS prices,
            kll_sketch_agg_double({fuel}, {_KLL_SIZE}) AS ranks)""" for fuel in FUELS]
    probabilities = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    merged_sketch = kll_merge_agg_double("ranks", _KLL_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(probabilities.values()))
    )
    return (
        prices.groupBy(_month())
        .agg(expr(f"array({', '.join(sketches)}) AS fuels"))
        .select("month_start", inline("fuels"))
        .filter("n > 0")
        .withColumn(
            "period_name", expr("explode(array(left(string(month_start), 7), 'all'))")
        )
        .groupBy("fuel", "period_name")
        .agg(
            F.sum("n").alias("n_readings"),
            F.min("low").alias("min_price"),
            F.max("high").alias("max_price"),
            hll_sketch_estimate(hll_union_agg("series")).alias("n_series"),
            hll_sketch_estimate(hll_union_agg("prices")).alias("n_prices"),
            *[quantiles[i].alias(name) for i, name in enumerate(probabilities)],
        )
    )


def publication_delay(prices: DataFrame) -> DataFrame:
    """Summarize by month the delay in days until the first price for each series and date landed."""
    delays = (
        prices.filter(col(TARGET).isNotNull())
        .groupBy(*SERIES, DAY)
        .agg(datediff(F.min("landed_at"), DAY).alias("delay"))
    )
    return delays.groupBy(_month()).agg(
        count("*").alias("n_days"),
        count_if(col("delay") > PUBLICATION_DELAY_DAYS).alias("n_over_week"),
        F.max("delay").alias("max_delay"),
        *approx_quantiles("delay", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
    )
