"""Cached feed snapshots that avoid reloading the feed on every run.

Snapshots never expire. They are refreshed only when a caller passes ``use_cache=False``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pumpcast.config import SERIES
from pumpcast.files import materialize
from pumpcast.operators.columns import union_with_labels
from pumpcast.sources.json_pages import (
    get_latest_descriptions,
    parse_feed_pages,
    parse_metadata,
)
from pumpcast.sources.quarantine import filter_accepted
from pumpcast.sources.table import Table
from pumpcast.sources.workspace import Workspace


def get_or_load_table(
    table: Table,
    loader: Callable[[], DataFrame],
    use_cache: bool = True,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the table if it exists and caching is enabled; otherwise load the data and overwrite it."""
    if use_cache and table.exists():
        return table.read()
    return table.replace(loader(), partition_by=partition_by)


class FeedSnapshots:
    """Per-series snapshots of feed records and their column descriptions."""

    def __init__(self, workspace: Workspace):
        self.table = workspace.keyed_table("snapshots/by_series", SERIES)

    def serve(
        self, pages: DataFrame, metadata: DataFrame, use_cache: bool = True
    ) -> DataFrame:
        """Return the snapshot of each series with records in ``pages``, loading it on a cache miss.

        ``part`` is ``record`` or ``description``. Both are written in one commit, so they are
        always consistent. ``served_from`` is ``cache`` or ``load``.

        Each page is parsed at most once. If any page of a series is already in its snapshot, the
        series is known to have records and none of its pages are parsed.
        """
        join_keys = list(SERIES)
        snapshot_df = (
            self.table.read() if use_cache and self.table.exists() else pages.limit(0)
        )
        cached_pages = snapshot_df.select(*join_keys, "page_id").distinct()
        cache_hits = (
            cached_pages.join(pages, [*join_keys, "page_id"], "semi")
            .select(*join_keys)
            .distinct()
        )
        records = materialize(
            filter_accepted(parse_feed_pages(pages.join(cache_hits, join_keys, "anti")))
        )

        cached_series = cached_pages.select(
            *join_keys, lit("cache").alias("served_from")
        ).distinct()
        requested_series = records.select(*join_keys).union(cache_hits).distinct()
        requests = materialize(
            requested_series.join(cached_series, join_keys, "left").fillna(
                {"served_from": "load"}
            )
        )
        cache_misses = requests.filter("served_from = 'load'")
        if not (self.table.exists() and cache_misses.isEmpty()):
            documents = filter_accepted(
                parse_metadata(metadata.join(cache_misses, join_keys, "semi"))
            )
            loaded_records = records.join(cache_misses, join_keys, "semi")
            parts = {
                "record": loaded_records,
                "description": get_latest_descriptions(documents),
            }
            self.table.upsert(union_with_labels(parts, "part"))
        return self.table.read().join(requests, join_keys)
