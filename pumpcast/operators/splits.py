"""Train/test splits and cross-validation folds for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, row_number, when

from pumpcast.config import DAY, SERIES
from pumpcast.functions.dates import HoldoutDates
from pumpcast.operators.calendar import date_ordered_window


def holdout_split(
    df: DataFrame, first_date: date, holdout: HoldoutDates, date_col: str = DAY
) -> DataFrame:
    """Add a ``split`` column (``train`` or ``test``) and drop rows outside both date ranges."""
    day = col(date_col)
    split = when(day.between(first_date, holdout.train_end), "train").when(
        day.between(holdout.test_start, holdout.test_end), "test"
    )
    return df.withColumn("split", split).filter("split IS NOT NULL")


def _with_fold_layout(
    splits: DataFrame, n_folds: int, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add a zero-based row index, train row count, fold size and first validation index per series.

    Validation blocks are equal in size and aligned to the end of the training set.
    """
    window = date_ordered_window(keys, date_col)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return splits.select(
        "*",
        (row_number().over(window) - 1).alias("_position"),
        expr("count_if(split = 'train')").over(unbounded_window).alias("n_train"),
    ).selectExpr(
        "*",
        f"n_train div {n_folds + 1} AS _block",
        f"n_train - {n_folds} * (n_train div {n_folds + 1}) AS _first",
    )


def time_series_folds(
    splits: DataFrame,
    n_folds: int = 5,
    gap: int = 7,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Explode training rows into expanding-window folds, adding ``fold`` and ``fold_role``.

    Each fold validates on one block and trains on all earlier rows except the last ``gap``. Series
    too short to give every fold training and validation rows are dropped rather than failing the job.
    """
    start = "(_first + fold * _block)"
    role = f"""CASE WHEN _position < {start} - {gap} THEN 'train'
                    WHEN _position BETWEEN {start} AND {start} + _block - 1 THEN 'validate' END"""
    return (
        _with_fold_layout(splits.filter("split = 'train'"), n_folds, keys, date_col)
        .filter(f"_block > 0 AND _first > {gap}")
        .selectExpr("*", f"explode(sequence(0, {n_folds - 1})) AS fold")
        .select(*splits.columns, "fold", expr(role).alias("fold_role"))
        .filter("fold_role IS NOT NULL")
    )


def mark_holdout(splits: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Add ``n_fit`` to test rows: the number of leading rows in the series to train on."""
    n_train = expr("count_if(split = 'train')").over(Window.partitionBy(*keys))
    return splits.withColumn("n_fit", when(expr("split = 'test'"), n_train))


def mark_folds(
    splits: DataFrame,
    n_folds: int = 5,
    gap: int = 7,
    min_rows: int = 1,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
) -> DataFrame:
    """Label the holdout and the same folds as ``time_series_folds``, without duplicating rows.

    Every model trains on a prefix of its series, so each row to predict only needs the prefix
    length, ``n_fit``. Validation rows also get their ``fold``. All rows get ``n_train`` and
    ``has_folds``, which requires at least ``min_rows`` training rows in the first fold.
    """
    is_validation = "has_folds AND split = 'train' AND _position >= _first"
    return (
        _with_fold_layout(splits, n_folds, keys, date_col)
        .selectExpr("*", f"_block > 0 AND _first - {gap} >= {min_rows} AS has_folds")
        .selectExpr(
            "*",
            f"if({is_validation}, int((_position - _first) div _block), NULL) AS fold",
        )
        .selectExpr(
            "*", f"if(split = 'test', n_train, _first + fold * _block - {gap}) AS n_fit"
        )
        .drop("_position", "_block", "_first")
    )
