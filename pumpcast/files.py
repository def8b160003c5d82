"""File system helpers and shared scratch directories for intermediate results."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(posixpath.join(self.path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory and its subdirectories."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically by renaming a temporary file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._child(name)):
            raise OSError(f"could not publish {name} in {self.path}")

    def new_temporary_child(self) -> str:
        """Create a subdirectory that is deleted when its ``scratch_scope`` ends, or on exit if unscoped."""
        name = f"pumpcast-{uuid.uuid4().hex}"
        child = self._child(name)
        self._fs.mkdirs(child)
        if scope := _scope.get():
            scope.callback(self._fs.delete, child, True)
        else:
            self._fs.deleteOnExit(child)
        return posixpath.join(self.path, name)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they don't accumulate in streaming jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_dir(spark: SparkSession) -> str:
    """A fresh, temporary folder under ``spark.checkpoint.dir``.

    Only a local session, whose executors share this machine's disk, may leave that unset.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, checkpoint_dir or tempfile.gettempdir()).new_temporary_child()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = posixpath.join(create_scratch_dir(df.sparkSession), "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, collected during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("n_rows")))
    return materialized_df, observation.get["n_rows"]
