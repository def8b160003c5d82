"""Helpers for capturing a job's file scans and building landing zones with edge-case data."""

from __future__ import annotations

import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pumpcast.sources.landing import Landing

# Transformations that turn a feed into a synthetic edge case.
EDGE_CASE_FEEDS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "empty": lambda df: df.limit(0),
    "repeats_and_nulls": lambda df: (
        df.union(df)
        .union(df.filter("series_id = 1").withColumn("series_id", lit(None)))
        .union(df.filter("series_id = 2").withColumn("perioden", lit(None)))
        .union(df.filter("series_id = 3").withColumn("landed_at", lit(None)))
    ),
}


def with_edge_case_feed(landing: Landing, case_name: str, target_dir: Path) -> Landing:
    """Copy the landing zone and apply one of ``EDGE_CASE_FEEDS`` to the copy's fuel feed."""
    landing_copy = Landing(landing.spark, shutil.copytree(landing.folder, target_dir))
    pq.write_table(
        EDGE_CASE_FEEDS[case_name](landing.read("fuel_feed")).toArrow(),
        landing_copy.path("fuel_feed"),
    )
    return landing_copy


@contextmanager
def file_scans(spark: SparkSession) -> Iterator[list[tuple[str, int]]]:
    """Yield a list that, on exit, holds the columns and row count of each non-empty Parquet scan in the block.

    Actions run sequentially, because concurrent actions get their metrics attributed to each other's plans.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    job_description = uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        with mock.patch(
            "pumpcast.session.ThreadPoolExecutor", lambda _: ThreadPoolExecutor(1)
        ):
            yield scans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    scans_by_id = {}
    executions = as_java(status_store.executionsList())
    for execution_id in [
        e.executionId() for e in executions if e.description() == job_description
    ]:
        values = {
            entry._1(): entry._2()
            for entry in as_java(status_store.executionMetrics(execution_id).toList())
        }
        for node in as_java(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                accumulator_ids = {
                    metric.name(): metric.accumulatorId()
                    for metric in as_java(node.metrics())
                }
                if (row_count_id := accumulator_ids["number of output rows"]) in values:
                    columns = re.sub(
                        r"#\d+L?", "", re.search(r"\[(.*?)]", node.desc())[1]
                    )
                    scans_by_id[execution_id, row_count_id] = columns, int(
                        values[row_count_id].replace(",", "")
                    )
    scans.extend(scan for scan in scans_by_id.values() if scan[1])
