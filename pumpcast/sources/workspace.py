"""The root directory where jobs store their tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pumpcast.files import create_scratch_dir
from pumpcast.sources.table import KeyedTable, Partitioning, Table


class Workspace:
    """Named tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared scratch directory, which lasts for the application's lifetime."""
        return cls(spark, create_scratch_dir(spark))

    def path(self, name: str) -> str:
        """Resolve a table name to its path. Absolute paths and URIs are returned unchanged."""
        return name if "://" in name else posixpath.join(self.root, name)

    def table(self, name: str, partitioning: Partitioning | None = None) -> Table:
        return Table(self.spark, self.path(name), partitioning)

    def keyed_table(
        self, name: str, keys: Sequence[str], partitioning: Partitioning | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys, partitioning)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a ``Table`` or ``KeyedTable``."""
        df = self.table(name).read()
        if "_commit" not in df.columns:
            return df
        return self.keyed_table(name, df.schema["_commit"].metadata["keys"]).read()

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table for an input, which stores raw rejected rows with a ``reason``."""
        return self.table(f"quarantine/{name}")
