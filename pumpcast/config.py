"""Column names and settings shared by all jobs."""

from __future__ import annotations

import hashlib
import json
from dataclasses import dataclass, replace
from datetime import date, datetime

SERIES = ("series_id",)
DAY = "price_date"

COVARIATE = "oil"
TARGET = "eu95"
MEASURES = (COVARIATE, TARGET)

OIL_LAGS = ("oil_short_lag", "oil_long_lag", "oil_delta")
TARGET_LAGS = ("eu95_short_lag", "eu95_long_lag", "eu95_delta")
LAG_FEATURES = OIL_LAGS + TARGET_LAGS
ALL_FEATURES = (COVARIATE, *LAG_FEATURES)

FEATURE_TABLE_COLUMNS = (*SERIES, DAY, *ALL_FEATURES, TARGET)
SPLIT_COLUMNS = (*SERIES, DAY, "split", *ALL_FEATURES, TARGET)

# Maps each fuel to the feed column that holds its price in euros per litre.
FUEL_COLUMNS = {"eu95": "benzineeuro95_1", "diesel": "diesel_2", "lpg": "lpg_3"}
FUELS = tuple(FUEL_COLUMNS)

# Settings that define the lag features.
LAG_SETTINGS = ("predict_days", "rolling_days", "short_lag_days")

# Differences below this tolerance are treated as floating-point error.
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Settings:
    """Settings for feature engineering, train/test splitting and model fitting.

    ``as_of`` is the logical run date. Jobs never read the system clock, so results are
    reproducible.

    Lag features are rolling means over ``rolling_days`` days. The short lag ends ``predict_days``
    before the target date, and the long lag another ``short_lag_days`` earlier. ``long_lag_days``
    only controls how far back the holdout starts.

    The default features include the crude price on the target date itself, which suits
    historical analysis; production forecasts use only the lag features.
    """

    as_of: date
    first_training_date: date = date(2022, 1, 1)
    predict_days: int = 14
    rolling_days: int = 7
    short_lag_days: int = 7
    long_lag_days: int = 14
    features: tuple[str, ...] = ALL_FEATURES
    n_folds: int = 5
    fold_gap: int = 7
    min_fit_rows: int = 7

    def __post_init__(self) -> None:
        if not self.features or not set(self.features) <= set(ALL_FEATURES):
            raise ValueError(
                f"features must be some of {ALL_FEATURES}, got {self.features}"
            )
        for name in ("predict_days", "rolling_days", "n_folds", "min_fit_rows"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("short_lag_days", "long_lag_days", "fold_gap"):
            if getattr(self, name) < 0:
                raise ValueError(f"{name} must not be negative")

    @property
    def warm_up_days(self) -> int:
        """The lookback, in days, needed to compute the features for one date."""
        return self.predict_days + self.short_lag_days + self.rolling_days - 1

    def week_ahead(self) -> Settings:
        """Return a copy with a seven-day horizon and without the same-day crude price."""
        return replace(self, predict_days=7, features=LAG_FEATURES)


@dataclass(frozen=True)
class FeedLayout:
    """The feed's date column, target column and expected but unused columns.

    Dates are parsed as ``2023 maandag 6 maart`` unless ``date_formats`` lists Spark patterns,
    which are tried after translating Dutch month names and removing the weekday.
    """

    date_column: str = "perioden"
    target_column: str = "benzineeuro95_1"
    unused_columns: tuple[str, ...] = ("id", "diesel_2", "lpg_3")
    date_formats: tuple[str, ...] = ()


@dataclass(frozen=True)
class CsvLayout:
    """Date and price column names in the crude price and exchange rate CSV files."""

    date_column: str = "Date"
    price_column: str = "Price"


@dataclass(frozen=True)
class MetricNames:
    """The names under which the three holdout metrics are logged."""

    mae: str = "mean-absolute-error"
    mse: str = "mean-squared-error"
    r2: str = "r2-score"

    def __post_init__(self) -> None:
        if len({self.mae, self.mse, self.r2}) < 3:
            raise ValueError("every metric needs a name of its own")


@dataclass(frozen=True)
class Run:
    """The identity of a tracked run.

    Restarting the same job with the same key, experiment and model name resumes the run. Changing
    any of the four starts a separate run. Jobs set ``job`` themselves.
    """

    key: str
    started_at: datetime
    experiment: str = "pump-forecast"
    model_name: str = "ordinary-least-squares"
    metric_names: MetricNames = MetricNames()
    job: str = ""

    def of_job(self, job: str) -> Run:
        """Return a copy with ``job`` set, unless a parent job has already set it."""
        return replace(self, job=self.job or job)

    @property
    def token(self) -> str:
        """The idempotency token that prevents duplicate writes by this run."""
        identity_json = json.dumps([self.job, self.experiment, self.model_name])
        return (
            f"run-{self.key}-{hashlib.sha256(identity_json.encode()).hexdigest()[:16]}"
        )


@dataclass(frozen=True)
class MonitorSettings:
    """Monitoring baseline periods (inclusive at both ends) and alert thresholds."""

    as_of: date
    baseline_start: date
    anomaly_baseline_end: date
    drift_baseline_end: date
    max_deviations: float = 3.0
    max_weekly_mae: float = 0.05
    late_after_days: int = 14
    drift_bins: int = 10
