"""Helpers for creating a Spark session and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from math import ceil
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write the train and test partitions concurrently to avoid sorting the rows first.
    _MAX_FILE_WRITERS_KEY: "4",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature plan generates about 100 classes, which fills Spark's default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource settings are left to ``spark-submit``."""
    config = {**SESSION_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("pumpcast").config(map=config).getOrCreate()


def with_unsorted_writes(spark: SparkSession) -> SparkSession:
    """Return a new session with the config of ``spark`` and concurrent output file writers enabled.

    By default, each task sorts its rows by output partition before writing. ``spark`` itself is
    left unchanged, since other threads may be writing with it.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        # Keys without the "spark." prefix are passed through to the file system.
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    session.conf.set(_MAX_FILE_WRITERS_KEY, SESSION_OPTIONS[_MAX_FILE_WRITERS_KEY])
    return session


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, for shuffles that must not be coalesced."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, total_size: int, max_task_size: int) -> int:
    """Return the number of tasks (at least two) needed to keep each within ``max_task_size``.

    The count is rounded up to use all cores, as long as each task gets about 5% of ``max_task_size`` or more.
    """
    cores = spark.sparkContext.defaultParallelism
    min_tasks = max(total_size, 1) / max_task_size
    return max(2, min(ceil(min_tasks / cores) * cores, ceil(min_tasks * 20)))


@contextmanager
def shared(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for all actions in the block. Unlike writing a table, this preserves its partitioning."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def shared_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``shared``, but persist to executor disks only, so cached data takes no memory from tasks."""
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
