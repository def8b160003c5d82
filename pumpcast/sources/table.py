"""Parquet tables with atomic writes.

Overwriting a Parquet directory deletes the old rows before the new ones exist, and appending to
one duplicates rows when a job is retried. Each write therefore goes to a new subdirectory and
becomes visible only once a commit marker containing its schema exists in ``_commits``. An
interrupted write leaves the table unchanged. A write may carry an idempotency token, such as a
run key or batch ID, and is skipped if that token has already been committed.

Tables support one writer at a time. Files are never deleted; ``superseded`` lists the directories
that a retention policy may remove.
"""

from __future__ import annotations

import json
import logging
import posixpath
import re
import time
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from pumpcast.files import Folder
from pumpcast.operators.columns import SchemaError
from pumpcast.operators.joins import KeySet

_COMMIT_NAME_PATTERN = re.compile(
    r"([0-9]{9})-(full|part|from[0-9]+)-[0-9a-f]{8}(?:-(.+))?"
)

logger = logging.getLogger(__name__)


class Commit(NamedTuple):
    """A completed write that supersedes earlier commits numbered ``replaces_from`` or higher."""

    name: str
    number: int
    replaces_from: int
    token: str | None


class Partitioning(NamedTuple):
    """A SQL expression over one ``column`` that partitions a table so lookups can prune partitions."""

    column: str
    sql: str


def partition_by_quarter(date_col: str) -> Partitioning:
    return Partitioning(
        date_col, f"coalesce(10 * year({date_col}) + quarter({date_col}), 0)"
    )


def partition_by_bucket(column: str, num_buckets: int) -> Partitioning:
    return Partitioning(column, f"int(pmod(xxhash64({column}), {num_buckets}))")


def _encode_token(token: str) -> str:
    """Escape a token for safe use in a directory name."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda match: f"_{ord(match[0]):x}_", token)


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    active_commits: list[Commit] = []
    for commit in reversed(commits):
        if not active_commits or commit.number < active_commits[-1].replaces_from:
            active_commits.append(commit)
    return active_commits[::-1]


def _filter_by_token(commits: list[Commit], token: str) -> list[Commit]:
    return [commit for commit in commits if commit.token == _encode_token(token)]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in schema
        if field.name != "_part"
    }


class Table:
    """A table that supports atomic overwrites and appends."""

    MAX_PARTS = 8

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._markers = Folder(spark, posixpath.join(path, "_commits"))

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, token: str) -> bool:
        """Return whether a write with this token has been committed."""
        return bool(_filter_by_token(self._commits(), token))

    def read(self, matching: KeySet | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to ``matching`` keys. Later writes don't affect it."""
        return self._scan(_get_active_commits(self._commits()), matching)

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it has no commits."""
        return (
            self.read()
            if self.exists()
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def written_by(self, token: str) -> DataFrame:
        """Read the rows committed with this token, even if they have since been superseded."""
        return self._scan(_filter_by_token(self._commits(), token))

    def replace(
        self, df: DataFrame, token: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(df, "full", token, partition_by)

    def append(
        self, df: DataFrame, token: str | None = None, tasks: int | None = None
    ) -> DataFrame:
        """Append ``df`` and return the written rows.

        For a partitioned table, ``tasks`` sets the number of sort tasks; by default it depends on shuffle size.
        """
        return self._write(df, "part", token, tasks=tasks)

    def compact(self) -> None:
        """Merge the most recent commits into one if more than ``MAX_PARTS`` commits are active.

        A commit is rewritten only once later commits add up to at least its size. This leaves
        large, old commits untouched and rewrites a row at most once per doubling of the table.
        """
        active_commits = _get_active_commits(self._commits())
        if len(active_commits) <= self.MAX_PARTS:
            return
        sizes = [
            Folder(self.spark, self._folder(commit)).size() for commit in active_commits
        ]
        for start, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[start + 1 :]):
                self._write(
                    self._merged(active_commits[start:]),
                    f"from{active_commits[start].replaces_from}",
                )
                return

    def superseded(self) -> list[str]:
        """Return the data directories of superseded commits."""
        commits = self._commits()
        return [
            self._folder(commit)
            for commit in sorted(set(commits) - set(_get_active_commits(commits)))
        ]

    def _commits(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_NAME_PATTERN.fullmatch, self._markers.names())
        )
        return [
            Commit(
                m[0],
                int(m[1]),
                int({"full": 0, "part": m[1]}.get(m[2], m[2].removeprefix("from"))),
                m[3],
            )
            for m in matches
        ]

    def _folder(self, commit: Commit) -> str:
        return posixpath.join(self.path, commit.name)

    def _schema(self, commit: Commit) -> StructType:
        return StructType.fromJson(json.loads(self._markers.read_text(commit.name)))

    def _scan(self, commits: list[Commit], matching: KeySet | None = None) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no finished write was found in {self.path}")
        schema = self._schema(commits[-1])
        paths = map(self._folder, commits)
        if "_part" in schema.names:
            df = reduce(
                DataFrame.union,
                [self.spark.read.schema(schema).parquet(path) for path in paths],
            )
            column, sql = schema["_part"].metadata["partitioning"]
            if matching and matching.has(column):
                df = df.filter(col("_part").isin(matching.partitions(sql)))
            df = df.drop("_part")
        else:
            df = self.spark.read.schema(schema).parquet(*paths)
        return matching.pick(df) if matching else df

    def _merged(self, commits: list[Commit]) -> DataFrame:
        return self._scan(commits)

    def _stamp(self, df: DataFrame, commit_number: int) -> DataFrame:
        return df

    def _write(
        self,
        df: DataFrame,
        commit_type: str,
        token: str | None = None,
        partition_by: Sequence[str] = (),
        tasks: int | None = None,
    ) -> DataFrame:
        commits = self._commits()
        if token and (token_commits := _filter_by_token(commits, token)):
            logger.info("%s already has %s", self.path, token)
            return self._scan(token_commits)

        commit_number = commits[-1].number + 1 if commits else 0
        df = self._stamp(df, commit_number)
        partitioning = self.partitioning
        if commits and commit_type != "full":
            table_schema = self._schema(commits[-1])
            if _get_column_types(df.schema) != _get_column_types(table_schema):
                raise SchemaError(
                    f"{self.path} holds {_get_column_types(table_schema)}, not {dict(df.dtypes)}"
                )
            # Preserve the table's existing partitioning.
            partitioning = (
                table_schema["_part"].metadata["partitioning"]
                if "_part" in table_schema.names
                else None
            )
        if partitioning:
            column, sql = partitioning
            partition_col = expr(sql).alias(
                "_part", metadata={"partitioning": [column, sql]}
            )
            df = df.select("*", partition_col)
            if tasks:
                df = df.repartitionByRange(tasks, "_part", column)
            else:
                df = df.hint("rebalance", "_part")
            df = df.sortWithinPartitions("_part", column)
            partition_by = [*partition_by, "_part"]

        commit_name = f"{commit_number:09d}-{commit_type}-{uuid.uuid4().hex[:8]}"
        if token:
            commit_name += f"-{_encode_token(token)}"
        data_path = posixpath.join(self.path, commit_name)
        start_time = time.monotonic()
        df.write.partitionBy(*partition_by).parquet(data_path)
        self._markers.publish_text(commit_name, df.schema.json())
        logger.info("wrote %s in %.1f s", data_path, time.monotonic() - start_time)
        return self.spark.read.schema(df.schema).parquet(data_path).drop("_part")


class KeyedTable(Table):
    """A table that supports upserts: the latest commit containing a key replaces all rows for that key.

    An upsert writes only the incoming rows. Current rows are resolved at read time (merge-on-read),
    and periodic compaction keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        super().__init__(spark, path, partitioning)
        self.keys = list(keys)

    def read(self, matching: KeySet | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``matching`` on a subset of the key columns."""
        return self._visible(
            self._merged(_get_active_commits(self._commits()), matching)
        )

    def written_by(self, token: str) -> DataFrame:
        return self._visible(super().written_by(token))

    def replace(
        self, df: DataFrame, token: str | None = None, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return self._visible(super().replace(df, token, partition_by))

    def upsert(
        self, df: DataFrame, token: str | None = None, delete: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by key and delete the keys in ``delete``.

        Keys must not be null. Returns the written rows.
        """
        self.compact()
        if delete is not None:
            tombstones = delete.select(*self.keys, lit(True).alias("_deleted"))
            df = df.withColumn("_deleted", lit(False))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        return self._visible(self.append(df, token))

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> DataFrame:
        """Union ``df`` with the existing rows for its keys, apply ``combine`` and upsert the result."""
        if token and self.has(token):
            return self.written_by(token)
        if self.exists():
            df = df.unionByName(self.read(KeySet(df, self.keys)))
        return self.upsert(combine(df), token)

    def _merged(
        self, commits: list[Commit], matching: KeySet | None = None
    ) -> DataFrame:
        """Return each key's rows and tombstones from the latest of ``commits`` that contains the key."""
        df = self._scan(commits, matching)
        if len(commits) == 1:
            return df
        # Deduplicate only the upserted keys, so the large base commit avoids a shuffle when they are few.
        updated_keys = (
            self._scan(commits[1:], matching).select(*self.keys, "_commit").distinct()
        )
        if [dict(df.dtypes)[key] for key in self.keys] == ["date"]:
            # Safe to broadcast: date keys have low cardinality, however many rows each date has.
            updated_keys = broadcast(updated_keys)
        key_conditions = [df[key] == updated_keys[key] for key in self.keys]
        return df.join(
            updated_keys,
            [*key_conditions, df["_commit"] < updated_keys["_commit"]],
            "anti",
        )

    def _stamp(self, df: DataFrame, commit_number: int) -> DataFrame:
        is_deleted = col("_deleted") if "_deleted" in df.columns else lit(False)
        commit_col = lit(commit_number).alias("_commit", metadata={"keys": self.keys})
        return (
            df.drop("_commit")
            .withColumn("_deleted", is_deleted)
            .select("*", commit_col)
        )

    @staticmethod
    def _visible(df: DataFrame) -> DataFrame:
        return df.filter("NOT _deleted").drop("_deleted", "_commit")
