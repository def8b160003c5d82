"""Landing zone input tables and their declared schemas."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pumpcast.operators.columns import require_schema
from pumpcast.session import run_concurrently

SCHEMAS = {
    "fuel_series": "series_id bigint, title string, area string, grade_id bigint",
    "fuel_feed": """
        series_id bigint, id bigint, perioden string,
        benzineeuro95_1 double, diesel_2 double, lpg_3 double, landed_at timestamp_ntz""",
    "oil_quotes": """
        grade_id bigint, date_text string, price double, open_price double, high_price double,
        low_price double, volume_text string, landed_at timestamp_ntz""",
    "fx_rates": "date_text string, price double, landed_at timestamp_ntz",
    "feed_pages": "page_id bigint, series_id bigint, fetched_at timestamp_ntz, json_text string",
    "feed_metadata": """
        document_id bigint, series_id bigint, fetched_at timestamp_ntz, json_text string""",
    "quote_files": "file_id bigint, grade_id bigint, fetched_at timestamp_ntz, csv_text string",
    "training_runs": """
        run_id bigint, series_id bigint, experiment string, model_name string,
        started_at timestamp_ntz, ended_at timestamp_ntz, run_status string,
        predict_days int, rolling_days int, long_lag_days int, data_path string, error_text string""",
    "run_metrics": "run_id bigint, metric string, metric_value double, logged_at timestamp_ntz",
    "model_versions": """
        model_id bigint, series_id bigint, model_name string, model_version int, run_id bigint,
        registered_at timestamp_ntz, features array<string>, coefficients array<double>""",
    "served_forecasts": """
        forecast_id bigint, series_id bigint, model_id bigint,
        issued_at timestamp_ntz, target_date date, prediction double""",
}
# No forecast depends on these columns, so they may be missing and are then read as null.
OPTIONAL_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "volume_text",
    "ended_at",
    "error_text",
)

_NO_FILES_ERROR = "UNABLE_TO_INFER_SCHEMA"


def repartition_small_scan(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a file scan across all cores if it would use at most a quarter of them.

    Text compresses so well that a file too small to split can still be slow to parse. Larger
    inputs already have enough partitions and are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 4 > parallelism:
        return df
    return df.repartition(parallelism, *partition_cols)


class Landing:
    """A directory with one Parquet file or subdirectory, ``<name>.parquet``, per input table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Raises ``SchemaError`` on a missing column or type mismatch.

        Without validation, Spark would read a missing column as null and jobs would succeed with no rows.
        """
        self._check(name)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _check(self, name: str) -> None:
        if name in self._checked:
            return
        try:
            df = self.spark.read.parquet(self.path(name))
        except AnalysisException as error:
            if error.getCondition() == _NO_FILES_ERROR:
                return
            raise
        require_schema(df, SCHEMAS[name], name, OPTIONAL_COLUMNS)
        self._checked.add(name)

    def verify(self, *names: str) -> Landing:
        """Validate the schemas of several tables concurrently, before any of them is processed."""
        run_concurrently(self.spark, *[partial(self._check, name) for name in names])
        return self

    def feed(self) -> DataFrame:
        """Read the feed, repartitioning if needed to parallelize date parsing."""
        return repartition_small_scan(self.read("fuel_feed"), "series_id", "perioden")

    def pages(self) -> DataFrame:
        """Read the feed pages, repartitioning if needed to parallelize JSON parsing."""
        return repartition_small_scan(self.read("feed_pages"), "page_id")

    def files(self) -> DataFrame:
        """Read the quote files, repartitioning if needed to parallelize CSV parsing."""
        return repartition_small_scan(self.read("quote_files"), "file_id")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
        return reader.parquet(posixpath.join(self.folder, f"{{{name}.parquet}}"))
