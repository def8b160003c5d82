"""Tests for workspace tables: atomic writes, idempotent retries, upserts and snapshots."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from pumpcast.files import materialize, create_scratch_dir, scratch_scope
from pumpcast.operators.columns import SchemaError
from pumpcast.operators.joins import KeySet
from pumpcast.session import run_concurrently
from pumpcast.sources.snapshots import FeedSnapshots, get_or_load_table
from pumpcast.sources.table import KeyedTable, partition_by_bucket
from pumpcast.sources.workspace import Workspace
from tests.support import (
    Stopped,
    assert_same_rows,
    collect_sorted_rows,
    session_options,
    fail_before_commit,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key long, value string"
    ).coalesce(1)


def test_replace_supersedes_previous_rows_without_deleting_files(workspace, pairs):
    table = workspace.table("t")
    table.replace(pairs((1, "a")))
    table.append(pairs((2, "b")))
    previous_df = table.read()
    table.replace(pairs((3, "c")))
    assert collect_sorted_rows(table.read()) == [(3, "c")]
    assert collect_sorted_rows(previous_df) == [(1, "a"), (2, "b")]
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True, True]


def test_reading_missing_table_raises(workspace):
    assert not workspace.table("t").exists()
    with pytest.raises(FileNotFoundError):
        workspace.read("t")


def test_empty_partitioned_table_preserves_columns(workspace, pairs):
    workspace.table("t").replace(pairs(), partition_by=["value"])
    assert (workspace.read("t").columns, workspace.read("t").count()) == (
        ["key", "value"],
        0,
    )


def test_failed_and_interrupted_writes_leave_table_unchanged(workspace, pairs):
    table = workspace.table("t")
    table.replace(pairs((1, "a")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(pairs((2, "b")).filter(raise_error("bad row").isNull()))
    with pytest.raises(Stopped), fail_before_commit("t"):
        table.append(pairs((3, "c")), "once")
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert not table.has("once")


def test_append_is_idempotent_per_token(workspace, pairs):
    table = workspace.table("t")
    for token in ("week 1/2", "week 1_2"):
        table.append(pairs((1, token)), token)
        assert collect_sorted_rows(table.append(pairs((2, "retry")), token)) == [
            (1, token)
        ]
    assert table.read().count() == 2


def test_append_rejects_schema_mismatch(workspace, pairs):
    workspace.table("t").append(pairs((1, "a")))
    with pytest.raises(SchemaError):
        workspace.table("t").append(pairs((2, "b")).drop("value"))


def test_upsert_replaces_all_rows_per_key_and_applies_deletes(workspace, pairs):
    table = workspace.keyed_table("t", ["key"])
    table.replace(pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(pairs((1, "e"), (4, "f"), (4, "f")), "second", delete=pairs((2, None)))
    assert collect_sorted_rows(workspace.read("t")) == [
        (1, "e"),
        (3, "d"),
        (4, "f"),
        (4, "f"),
    ]
    assert collect_sorted_rows(table.written_by("second")) == [
        (1, "e"),
        (4, "f"),
        (4, "f"),
    ]
    table.upsert(pairs((2, "back")))
    assert collect_sorted_rows(
        table.read(matching=KeySet(pairs((2, None)), ["key"]))
    ) == [(2, "back")]


def test_compaction_preserves_rows_and_idempotency_tokens(
    workspace, pairs, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 2)
    table = workspace.keyed_table("t", ["key"])
    for batch_id in [*range(5), 0]:
        table.upsert(pairs((batch_id % 2, str(batch_id))), f"batch-{batch_id}")
    assert table.superseded()
    assert collect_sorted_rows(workspace.read("t")) == [(0, "4"), (1, "3")]


def test_compaction_skips_large_base_and_preserves_deletes(
    spark, workspace, pairs, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_PARTS", 2)
    table = workspace.keyed_table("t", ["key"], partition_by_bucket("key", 4))
    base_df = table.replace(
        spark.range(5000).selectExpr("id AS key", "md5(string(id)) AS value")
    )
    for batch_id in range(5):
        table.upsert(pairs((0, str(batch_id))), delete=pairs((batch_id + 1, None)))
    current_df = workspace.read("t")
    assert table.superseded() and set(base_df.inputFiles()) <= set(
        current_df.inputFiles()
    )
    assert (
        collect_sorted_rows(current_df.filter("key <= 5")) == [(0, "4")]
        and current_df.count() == 4995
    )


def test_table_retains_initial_partitioning(workspace, pairs):
    df = pairs(*[(key, "a") for key in range(20)])
    for n_buckets in (3, 7):
        workspace.table("t", partition_by_bucket("key", n_buckets)).append(df)
    assert (
        collect_sorted_rows(
            workspace.table("t").read(KeySet(pairs((11, None)), ["key"]))
        )
        == [(11, "a")] * 2
    )


def test_cached_series_is_served_without_parsing_or_writing(workspace, landing):
    snapshots = FeedSnapshots(workspace)
    pages = landing.read("feed_pages")
    loaded_df = snapshots.serve(pages, landing.read("feed_metadata"))
    with fail_before_commit("by_series"):
        cached_df = snapshots.serve(
            pages.withColumn("json_text", lit("")), landing.read("feed_metadata")
        )
    assert_same_rows(cached_df, loaded_df.withColumn("served_from", lit("cache")))


def test_snapshot_loads_only_when_missing_or_cache_disabled(workspace, pairs):
    table = workspace.table("t")
    assert collect_sorted_rows(get_or_load_table(table, lambda: pairs((1, "a")))) == [
        (1, "a")
    ]
    assert collect_sorted_rows(
        get_or_load_table(table, lambda: pytest.fail("loaded again"))
    ) == [(1, "a")]
    assert collect_sorted_rows(
        get_or_load_table(table, lambda: pairs((2, "b")), use_cache=False)
    ) == [(2, "b")]
    assert collect_sorted_rows(table.read()) == [(2, "b")]


def test_uncommitted_feed_snapshot_is_not_served(workspace, landing):
    snapshots = FeedSnapshots(workspace)
    pages = landing.read("feed_pages")
    metadata = landing.read("feed_metadata")
    with pytest.raises(Stopped), fail_before_commit("by_series"):
        snapshots.serve(pages, metadata)
    assert collect_sorted_rows(
        snapshots.serve(pages, metadata).select("served_from").distinct()
    ) == [("load",)]


def test_intermediate_results_use_configured_checkpoint_dir(spark, pairs, tmp_path):
    options = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with session_options(spark, options), session_options(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert Path(Workspace.scratch(spark).root).parent == tmp_path
        assert all(
            str(tmp_path) in path for path in materialize(pairs((1, "a"))).inputFiles()
        )


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    outer_dir = Path(create_scratch_dir(spark))
    with scratch_scope():
        scoped_dirs = [
            create_scratch_dir(spark),
            *run_concurrently(spark, lambda: create_scratch_dir(spark)),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_dirs)
    assert outer_dir.is_dir() and not any(
        Path(folder).exists() for folder in scoped_dirs
    )
