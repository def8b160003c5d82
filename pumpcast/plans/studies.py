"""Experiments that compare forecast accuracy across data, feature and model variants.

The variants of an experiment share one scan and one shuffle by series, and are separated afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    expr,
    greatest,
    lag,
    posexplode,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from pumpcast.config import (
    ALL_FEATURES,
    COVARIATE,
    DAY,
    FUELS,
    LAG_FEATURES,
    MEASURES,
    FLOAT_TOLERANCE,
    OIL_LAGS,
    SERIES,
    TARGET,
    TARGET_LAGS,
    Settings,
)
from pumpcast.functions import metrics
from pumpcast.operators.calendar import (
    date_ordered_window,
    preaggregate_daily,
    explode_variants,
)
from pumpcast.operators.columns import drop_incomplete, melt
from pumpcast.operators.joins import salted_join
from pumpcast.operators.lags import lag_delta, rolling_mean
from pumpcast.operators.regression import ols_fit_condensed, predict_out_of_sample
from pumpcast.operators.splits import holdout_split, mark_folds
from pumpcast.plans.daily import Market, gather_by_series, aggregate_daily_maxima
from pumpcast.plans.features import (
    interpolate_split_days,
    get_holdout_dates,
    build_splits,
    with_lags,
)
from pumpcast.plans.models import (
    filter_complete_rows,
    cv_scores,
    fold_scores,
    holdout_predictions,
    holdout_scores,
    predict_test,
    round_validation_predictions,
)
from pumpcast.plans.quotes import GRADE, convert_quotes_at_max, daily_maxima

FEATURE_SETS = {
    "all": ALL_FEATURES,
    "lags_only": LAG_FEATURES,
    "oil_only": (COVARIATE, *OIL_LAGS),
    "eu95_only": TARGET_LAGS,
}


def score_all_fuels(
    market: Market, settings: Settings, fuels: Sequence[str] = FUELS
) -> DataFrame:
    """Compute holdout scores with each fuel as the target. ``market.prices`` must contain all ``fuels``."""
    keys = (*SERIES, "fuel")
    daily_prices = aggregate_daily_maxima(market, fuels, variants=len(fuels))
    observed = melt(daily_prices, [*SERIES, DAY, COVARIATE], fuels, "fuel", TARGET)
    splits = build_splits(observed, settings, keys)
    return holdout_scores(holdout_predictions(splits, settings, keys), keys)


def _observed_as_of(market: Market, dates: Sequence[date]) -> DataFrame:
    """Build point-in-time snapshots of ``aggregate_daily_maxima`` as of the start of each date.

    ``dates`` must be ascending. Each row is tagged with the index of the first snapshot that includes
    it. Rows are replicated to later snapshots only after the shuffles and the daily aggregation, so
    those steps cost no more than for a single date.
    """
    first_snapshot_expr = " + ".join(
        f"int(to_date(landed_at) >= DATE '{as_of}')" for as_of in dates
    )

    def tag_snapshot(df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(output_col, expr(first_snapshot_expr)).drop("landed_at")

    market = market.known_before(dates[-1])
    daily_pump = preaggregate_daily(
        tag_snapshot(market.prices, "since"),
        [TARGET],
        market.tasks(),
        (*SERIES, "since"),
    )
    conversions = convert_quotes_at_max(
        tag_snapshot(market.quotes, "quote_since"),
        tag_snapshot(market.rates, "rate_since"),
        ["rate_since"],
    ).withColumn("since", greatest("quote_since", "rate_since"))
    daily_crude = daily_maxima(conversions, (*GRADE, "since"), market.tasks())

    snapshots = []
    for i, as_of in enumerate(dates):
        maxima = [
            f"max({name}) FILTER (WHERE since <= {i}) AS {name}" for name in MEASURES
        ]
        snapshot = f"struct(DATE '{as_of}' AS as_of_date, {', '.join(maxima)})"
        snapshots.append(expr(f"if(min(since) <= {i}, {snapshot}, NULL) AS view_{i}"))
    daily_prices = (
        gather_by_series(market, daily_pump, daily_crude, len(dates))
        .groupBy(*SERIES, DAY)
        .agg(*snapshots)
    )
    return explode_variants(daily_prices, [col(f"view_{i}") for i in range(len(dates))])


def walk_forward_scores(market: Market, settings: Settings, weeks: int) -> DataFrame:
    """Compute holdout scores for ``weeks`` weekly backtest runs, each using only rows that landed before it."""
    dates = [
        settings.as_of - timedelta(weeks=offset) for offset in reversed(range(weeks))
    ]
    keys = (*SERIES, "as_of_date")
    splits = build_splits(
        _observed_as_of(market, dates), settings, keys, col("as_of_date")
    )
    return holdout_scores(holdout_predictions(splits, settings, keys), keys)


def compare_feature_sets(observed: DataFrame, settings: Settings) -> DataFrame:
    """Compare holdout errors of the ``FEATURE_SETS`` and a naive no-change baseline on the same rows."""
    settings, holdout = replace(settings, features=ALL_FEATURES), get_holdout_dates(
        settings
    )
    features = with_lags(
        interpolate_split_days(observed, settings, holdout), settings
    ).withColumn(
        "no_change", lag(TARGET, settings.predict_days).over(date_ordered_window())
    )
    splits = holdout_split(features, settings.first_training_date, holdout)
    wide_df = holdout_predictions(
        splits, settings, keep=["no_change"], feature_sets=FEATURE_SETS
    )
    return (
        melt(
            wide_df,
            [*SERIES, "actual"],
            [*FEATURE_SETS, "no_change"],
            "variant_name",
            "prediction",
        )
        .groupBy(*SERIES, "variant_name")
        .agg(
            count("*").alias("n_test"),
            metrics.mae().alias("mae"),
            metrics.rmse().alias("rmse"),
        )
    )


def _with_lag_grid(
    df: DataFrame, horizon: int, grid: Sequence[tuple[int, int]]
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Add lag features for every (window size, spacing) pair, computing shared columns once.

    Return the DataFrame and a mapping from each pair to its feature names.
    """
    for window_size in sorted({window_size for window_size, _ in grid}):
        df = rolling_mean(df, MEASURES, window_size, suffix=f"_mean_{window_size}")
    window, lags, deltas, feature_sets = date_ordered_window(), {}, {}, {}
    for window_size, spacing in grid:
        feature_cols = feature_sets[f"{window_size}_{spacing}"] = [COVARIATE]
        for mean in (f"{measure}_mean_{window_size}" for measure in MEASURES):
            short_lag = f"{mean}_lag_0"
            long_lag = f"{mean}_lag_{spacing}"
            delta = f"{mean}_delta_{spacing}"
            lags |= {short_lag: (mean, horizon), long_lag: (mean, horizon + spacing)}
            deltas[delta] = lag_delta(col(long_lag), col(short_lag))
            feature_cols += [short_lag, long_lag, delta]
    df = df.withColumns(
        {name: lag(*lag_args).over(window) for name, lag_args in lags.items()}
    )
    return df.withColumns(deltas), feature_sets


def tune_windows(
    observed: DataFrame,
    settings: Settings,
    rolling_days: Sequence[int] = (3, 7, 14),
    short_lag_days: Sequence[int] = (3, 7, 14),
) -> DataFrame:
    """Grid search rolling window size and lag spacing, returning each pair's cross-validated RMSE.

    All pairs are scored on the training rows that are complete for every pair, so none benefits
    from a longer history. Ties for ``is_best`` are broken by smaller window, then smaller spacing.
    """
    max_lookback_settings = replace(
        settings, rolling_days=max(rolling_days), short_lag_days=max(short_lag_days)
    )
    holdout = get_holdout_dates(settings)
    features, feature_sets = _with_lag_grid(
        interpolate_split_days(observed, max_lookback_settings, holdout),
        settings.predict_days,
        list(product(rolling_days, short_lag_days)),
    )
    train = holdout_split(features, settings.first_training_date, holdout).filter(
        "split = 'train'"
    )
    folds = mark_folds(
        drop_incomplete(train),
        settings.n_folds,
        settings.fold_gap,
        settings.min_fit_rows,
    )
    wide_df = predict_out_of_sample(
        folds, feature_sets, TARGET, keep=["fold", "n_train"]
    )

    id_cols = [*SERIES, "n_train", "fold", "n_fit", "actual"]
    keys = [*SERIES, "n_train", "pair"]
    predictions = round_validation_predictions(
        melt(wide_df, id_cols, list(feature_sets), "pair", "prediction")
    )
    scores = cv_scores(fold_scores(predictions, keys), keys).selectExpr(
        *SERIES,
        "int(split_part(pair, '_', 1)) AS rolling_days",
        "int(split_part(pair, '_', 2)) AS short_lag_days",
        "n_train",
        "rmse AS cv_rmse",
    )
    rank_window = Window.partitionBy(*SERIES).orderBy(
        "cv_rmse", "rolling_days", "short_lag_days"
    )
    return scores.withColumn("is_best", row_number().over(rank_window) == 1)


def pooled_model(splits: DataFrame, series: DataFrame, settings: Settings) -> DataFrame:
    """Compare each series' holdout MAE under a model pooled by crude grade and under its own model.

    A series with too few rows for its own model is still scored with the pooled one. ``splits`` is
    scanned three times, so materialize it first.
    """
    grades = series.select(*SERIES, *GRADE)
    train = filter_complete_rows(splits, settings, "train").join(grades, list(SERIES))
    grade_models = ols_fit_condensed(
        train, settings.features, TARGET, GRADE, settings.min_fit_rows, merge_ways=512
    )
    models = salted_join(grades, grade_models, GRADE, SERIES)
    pooled_scores = holdout_scores(predict_test(splits, models, settings)).selectExpr(
        *SERIES, "n_train AS n_pool", "n_test", "mae AS pooled_mae"
    )
    series_scores = holdout_scores(holdout_predictions(splits, settings)).selectExpr(
        *SERIES, "mae AS own_mae"
    )
    return grades.join(pooled_scores, list(SERIES)).join(
        series_scores, list(SERIES), "left"
    )


def compute_oil_lead_correlation(
    daily_prices: DataFrame, max_lead: int = 21
) -> DataFrame:
    """Compute the correlation between daily pump price changes and lagged crude price changes.

    Return one row per series and lead. ``is_best`` marks the shortest lead with the highest correlation.
    """
    date_window = date_ordered_window()
    changes = daily_prices.withColumns(
        {name: col(name) - lag(name).over(date_window) for name in MEASURES}
    )
    lagged_changes = array(
        *[lag(COVARIATE, lead).over(date_window) for lead in range(max_lead + 1)]
    )
    pairs = (
        changes.select(*SERIES, TARGET, lagged_changes.alias("earlier"))
        .select(*SERIES, TARGET, posexplode("earlier").alias("lead_days", "x"))
        .withColumn("y", expr(f"if(x IS NULL, NULL, {TARGET})"))
    )
    # Spark's built-in corr fails in ANSI mode if either column is constant.
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    is_defined = (
        (count("x") >= 3) & ~metrics.is_constant("x") & ~metrics.is_constant("y")
    )
    series_window = Window.partitionBy(*SERIES)
    is_near_max = (
        col("correlation") >= F.max("correlation").over(series_window) - FLOAT_TOLERANCE
    )
    return (
        pairs.groupBy(*SERIES, "lead_days")
        .agg(
            count("x").alias("n_pairs"), when(is_defined, pearson).alias("correlation")
        )
        .withColumn("contender", when(is_near_max, col("lead_days")))
        .withColumn(
            "is_best",
            F.min("contender").over(series_window).eqNullSafe(col("lead_days")),
        )
        .drop("contender")
    )
