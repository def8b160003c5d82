"""Forecast error metrics, as aggregate expressions over the actual and prediction columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from pumpcast.config import FLOAT_TOLERANCE

_PERFECT_MSE = 1e-12


def _error(actual: str, prediction: str) -> Column:
    return col(prediction) - col(actual)


def bias(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Mean error, positive when the model overpredicts."""
    return avg(_error(actual, prediction))


def mae(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Mean absolute error."""
    return avg(F.abs(_error(actual, prediction)))


def mse(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Mean squared error."""
    error = _error(actual, prediction)
    return avg(error * error)


def rmse(actual: str = "actual", prediction: str = "prediction") -> Column:
    """Root mean squared error."""
    return sqrt(mse(actual, prediction))


def is_constant(column: Column | str) -> Column:
    """Whether the group's values are constant within floating-point tolerance."""
    return F.max(column) - F.min(column) < FLOAT_TOLERANCE


def r2(
    actual: str = "actual", prediction: str = "prediction", shifted: str | None = None
) -> Column:
    """Coefficient of determination, negative when the model is worse than predicting the mean.

    Returns null for a single row. Constant actuals score 1 if predicted perfectly and 0 otherwise.
    Spark's one-pass variance loses precision on nearly constant values. To avoid this, set
    ``shifted`` to a column holding the actuals minus one actual value from the same group.

    Spark's ``regr_r2`` is not equivalent: it is a squared correlation and ignores bias and scale.
    """
    mean_squared_error = mse(actual, prediction)
    return (
        when(count(actual) < 2, None)
        .when(is_constant(actual), (mean_squared_error < _PERFECT_MSE).cast("double"))
        .otherwise(1 - try_divide(mean_squared_error, var_pop(shifted or actual)))
    )


def scores(shifted: str | None = None) -> list[Column]:
    """Return ``mae``, ``mse`` and ``r2``, the three metrics that every run reports."""
    return [mae().alias("mae"), mse().alias("mse"), r2(shifted=shifted).alias("r2")]
