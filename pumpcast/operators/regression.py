"""Ordinary least squares (OLS) without an intercept, fitted to many series in parallel.

Models are stored as rows, with ``features`` and ``coefficients`` as parallel arrays, and are
applied with a join. Only the factorisation of a series' design matrix runs in NumPy, in the
task that already holds that series' daily rows.

Lag features are collinear, since each delta is the difference of two other features. The
solution is therefore not unique, and the minimum-norm one is used. MLlib's solvers return a
different one, and aggregating normal equations would square the condition number and lose
accuracy on short series, so the design matrix is decomposed directly.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    map_from_arrays,
    raise_error,
    size,
    spark_partition_id,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pumpcast.config import DAY, SERIES
from pumpcast.operators.columns import (
    drop_incomplete,
    require_columns,
    with_column_no_pushdown,
)

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Singular values at or below this fraction of the largest are treated as zero.
RANK_CUTOFF = 1e-6

_MODEL_COLUMNS = """
    n_obs bigint, coefficients array<double>, matrix_rank int,
    rss double, target_ss double, residual_step_ss double,
    variance_factors array<double>, feature_sizes array<double>
"""


class LeastSquaresSolution(NamedTuple):
    """Least-squares result. ``variance_factors`` is the diagonal of the Gram matrix's pseudo-inverse."""

    coefficients: np.ndarray
    rank: int
    variance_factors: np.ndarray


def solve_least_squares(design: np.ndarray, target: np.ndarray) -> LeastSquaresSolution:
    """Return the minimum-norm least-squares solution, or NaNs if a feature is non-finite (e.g. overflow)."""
    if not np.isfinite(design).all():
        nans = np.full(design.shape[1], np.nan)
        return LeastSquaresSolution(nans, 0, nans)
    u, s, vt = np.linalg.svd(design, full_matrices=False)
    rank_mask = s > RANK_CUTOFF * s[0]
    v_scaled = vt[rank_mask].T / s[rank_mask]
    return LeastSquaresSolution(
        v_scaled @ (target @ u)[rank_mask],
        int(rank_mask.sum()),
        (v_scaled**2).sum(axis=1),
    )


def to_matrix(rows: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Stack the given Arrow columns into a NumPy matrix."""
    return np.column_stack([rows[name].to_numpy() for name in columns])


def _lists_to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix. One array column transfers to Python much faster than many scalars."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False).reshape(-1, width)


def result_schema(
    df: DataFrame, passthrough_cols: Sequence[str], extra_ddl: str
) -> StructType:
    """Build a nullable schema from the ``passthrough_cols`` of ``df`` followed by the ``extra_ddl`` fields."""
    fields = [df.schema[name] for name in passthrough_cols] + StructType.fromDDL(
        extra_ddl
    ).fields
    return StructType(fields).toNullable()


def _describe_fit(design: np.ndarray, target: np.ndarray) -> dict:
    solution = solve_least_squares(design, target)
    residuals = target - design @ solution.coefficients
    residual_diffs = np.diff(residuals)
    return {
        "n_obs": len(target),
        "coefficients": solution.coefficients,
        "matrix_rank": solution.rank,
        "rss": residuals @ residuals,
        "target_ss": target @ target,
        "residual_step_ss": residual_diffs @ residual_diffs,
        "variance_factors": solution.variance_factors,
        "feature_sizes": np.abs(design).max(axis=0),
    }


def ols_fit(
    daily_df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
    *,
    min_rows: int = 1,
    sizes_col: str | None = None,
) -> DataFrame:
    """Fit one OLS model per daily series with at least ``min_rows`` complete rows.

    Each model row includes the sums of squares needed for diagnostics. With ``sizes_col``,
    an additional model is fitted on the series' first n rows for each distinct value n in that
    column; ``size_no`` indexes these in ascending order. For groups whose size is not bounded
    by the number of days, use ``ols_fit_condensed``.
    """
    extra_cols = [sizes_col] if sizes_col else []
    schema = result_schema(
        daily_df, keys, _MODEL_COLUMNS + (", size_no int" if sizes_col else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def fit_series(key: tuple, rows: pa.Table) -> pa.Table:
        matrix = to_matrix(rows.sort_by(date_col), [*features, label])
        train_sizes = (
            sorted(rows[sizes_col].unique().drop_null().to_pylist())
            if sizes_col
            else []
        )
        key_values = {name: value.as_py() for name, value in zip(keys, key)}
        models = [
            key_values
            | {"size_no": size_no}
            | _describe_fit(matrix[:n, :-1], matrix[:n, -1])
            for size_no, n in [*enumerate(train_sizes), (None, len(matrix))]
            if n >= min_rows
        ]
        return pa.Table.from_pylist(models, arrow_schema)

    complete_df = drop_incomplete(daily_df, [*features, label])
    grouped = complete_df.select(
        *keys, date_col, *features, label, *extra_cols
    ).groupBy(*keys)
    return grouped.applyInArrow(fit_series, schema).withColumn(
        "features", lit(list(features))
    )


def _row_indices_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    indexed_table = pa.table(batch.select(keys)).append_column(
        "_row", pa.array(np.arange(len(batch)))
    )
    groups = indexed_table.group_by(list(keys), use_threads=False).aggregate(
        [("_row", "list")]
    )
    for *key, row_indices in zip(
        *[groups[name].to_pylist() for name in keys], groups["_row_list"]
    ):
        yield tuple(key), row_indices.values.to_numpy()


def ols_fit_condensed(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    min_rows: int = 1,
    merge_ways: int | None = None,
) -> DataFrame:
    """Fit the same models as ``ols_fit``, without diagnostics, for groups of any size.

    Uses tall-skinny QR (Demmel et al., 2012): each partition reduces a group's rows to a small
    R factor that defines an equivalent least-squares problem. Only the R factors are shuffled,
    so a group's task receives at most one small matrix per partition.
    For groups that span many partitions, ``merge_ways`` adds an intermediate merge stage with
    that many salt buckets per group. Rows with a null key are dropped.
    """
    columns = [*features, label]
    factor_schema = result_schema(rows, keys, "n_obs bigint, factor array<double>")
    model_schema = result_schema(
        rows, keys, "n_obs bigint, coefficients array<double>, matrix_rank int"
    )
    factor_arrow_schema = to_arrow_schema(factor_schema)
    model_arrow_schema = to_arrow_schema(model_schema)

    def compute_r_factors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, factors = Counter(), {}
        for batch in batches:
            matrix = _lists_to_matrix(batch["_values"], len(columns))
            for key, row_indices in _row_indices_by_key(batch, keys):
                stacked = np.vstack([factors.get(key, matrix[:0]), matrix[row_indices]])
                factors[key] = np.linalg.qr(stacked, mode="r")
                counts[key] += len(row_indices)
        factor_rows = [
            dict(zip(keys, key), n_obs=counts[key], factor=factor.ravel())
            for key, factor in factors.items()
        ]
        yield pa.RecordBatch.from_pylist(factor_rows, factor_arrow_schema)

    def fit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.to_pylist()
            for group in groups:
                matrix = np.reshape(group["factors"], (-1, len(columns)))
                solution = solve_least_squares(matrix[:, :-1], matrix[:, -1])
                group.update(
                    coefficients=solution.coefficients, matrix_rank=solution.rank
                )
            yield pa.RecordBatch.from_pylist(groups, model_arrow_schema)

    def merge_r_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stacks = [
                stack.values.to_numpy().reshape(-1, len(columns))
                for stack in batch["factors"]
            ]
            r_factors = [np.linalg.qr(stack, mode="r").ravel() for stack in stacks]
            merged = pa.array(r_factors, batch["factors"].type)
            yield batch.select([*keys, "n_obs"]).append_column("factor", merged)

    aggregates = F.sum("n_obs").alias("n_obs"), flatten(collect_list("factor")).alias(
        "factors"
    )
    complete_df = drop_incomplete(rows, [*keys, *columns]).select(
        *keys, array(*columns).alias("_values")
    )
    factors_df = complete_df.mapInArrow(compute_r_factors, factor_schema)
    if merge_ways:
        salted_df = factors_df.withColumn("_way", spark_partition_id() % merge_ways)
        factors_df = (
            salted_df.groupBy(*keys, "_way")
            .agg(*aggregates)
            .mapInArrow(merge_r_factors, factor_schema)
        )
    groups_df = (
        factors_df.groupBy(*keys).agg(*aggregates).where(col("n_obs") >= min_rows)
    )
    return groups_df.mapInArrow(fit_groups, model_schema).withColumn(
        "features", lit(list(features))
    )


def weighted_sum(features: Sequence[str], weights_col: str = "coefficients") -> Column:
    """Return the dot product of the features and a weights array, skipping features with a null weight."""
    terms = [
        f"if({weights_col}[{i}] IS NULL, 0, {weights_col}[{i}] * `{name}`)"
        for i, name in enumerate(features)
    ]
    return expr(" + ".join(terms))


def _weights(features: Sequence[str]) -> Column:
    """Align a model's coefficients with ``features``, using null for features it doesn't use."""
    available_features = lit(list(features))
    missing_features = array_except("features", available_features)
    error_message = concat(
        lit("the data lacks the model's features "), missing_features.cast("string")
    )
    coefficient_map = map_from_arrays("features", "coefficients")
    return when(size(missing_features) > 0, raise_error(error_message)).otherwise(
        transform(
            available_features, lambda name: try_element_at(coefficient_map, name)
        )
    )


def _apply_weights(df: DataFrame, features: Sequence[str]) -> DataFrame:
    predictions_df = df.withColumn("prediction", weighted_sum(features, "_weights"))
    return predictions_df.where("prediction IS NOT NULL").drop("_weights")


def with_prediction(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``prediction`` as in ``ols_predict``, for rows that already include their model's columns."""
    return _apply_weights(
        with_column_no_pushdown(rows, "_weights", _weights(features)), features
    )


def ols_predict(
    rows: DataFrame,
    models_df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = SERIES,
    model_columns: Sequence[str] = (),
) -> DataFrame:
    """Join each row to its model, adding a ``prediction`` and the requested ``model_columns``.

    ``features`` lists the available feature columns. A model may use any subset in any order, and
    the job fails if it needs one that is not listed. Rows with no matching model, or with a null
    in a feature their model uses, are dropped.
    """
    require_columns(rows, features)
    weights_df = models_df.select(
        *keys, *model_columns, _weights(features).alias("_weights")
    )
    return _apply_weights(rows.join(weights_df, list(keys)), features)


def predict_out_of_sample(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    label: str,
    keys: Sequence[str] = SERIES,
    date_col: str = DAY,
    *,
    min_rows: int = 1,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit and predict in one pass, for experiments that don't persist their models.

    ``df`` must contain complete daily rows with the ``n_fit`` column from ``mark_holdout`` or
    ``mark_folds``. Each row with ``n_fit >= min_rows`` is scored by a model trained on the first
    ``n_fit`` rows of its series. Each feature set produces a prediction column of the same name.
    The label is renamed to ``actual``, and the ``keep`` columns are passed through unchanged.
    """
    passthrough_cols = list(dict.fromkeys([*keys, date_col, "n_fit", *keep, label]))
    features = list(
        dict.fromkeys(name for names in feature_sets.values() for name in names)
    )
    indices_by_set = {
        set_name: [features.index(name) for name in names]
        for set_name, names in feature_sets.items()
    }

    def predict_series(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(date_col)
        matrix = _lists_to_matrix(rows["_features"], len(features))
        target = rows[label].to_numpy()
        n_fit = rows["n_fit"].fill_null(0).to_numpy()
        test_mask = n_fit >= min_rows
        fold_masks = {n: n_fit == n for n in np.unique(n_fit[test_mask])}
        result = rows.select(passthrough_cols).filter(test_mask)
        for name, feature_indices in indices_by_set.items():
            design = matrix[:, feature_indices]
            predictions = np.empty(len(target))
            for n, fold_mask in fold_masks.items():
                solution = solve_least_squares(design[:n], target[:n])
                predictions[fold_mask] = design[fold_mask] @ solution.coefficients
            result = result.append_column(name, pa.array(predictions[test_mask]))
        return result

    require_columns(df, features)
    schema = result_schema(
        df, passthrough_cols, ", ".join(f"`{name}` double" for name in feature_sets)
    )
    grouped = df.select(*passthrough_cols, array(*features).alias("_features")).groupBy(
        *keys
    )
    return grouped.applyInArrow(predict_series, schema).withColumnRenamed(
        label, "actual"
    )
