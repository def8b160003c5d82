"""Incremental updates: deduplication, upsert outcomes and downstream change detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from pumpcast.config import DAY, FLOAT_TOLERANCE, SERIES
from pumpcast.files import materialize
from pumpcast.operators.columns import suffix_columns
from pumpcast.operators.joins import KeySet
from pumpcast.plans.daily import Market
from pumpcast.plans.quotes import GRADE

# Maximum number of per-series date ranges to broadcast. Each holds 16 bytes of values.
MAX_BROADCAST_SPANS = 1_000_000


def get_latest_prices(rows: DataFrame, keys: Sequence[str], price: str) -> DataFrame:
    """Return the maximum price from the latest fetch per key. A null ``fetched_at`` counts as oldest."""
    latest = F.max(struct("fetched_at", price))
    return rows.groupBy(*keys).agg(
        *[latest[name].alias(name) for name in (price, "fetched_at")]
    )


def latest_lines(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all distinct rows from the latest fetch per key. A null ``fetched_at`` counts as oldest."""
    # Wrap the timestamp in a struct to make the join null-safe: null struct fields compare equal.
    with_fetch = rows.withColumn("fetch", struct("fetched_at"))
    latest = with_fetch.groupBy(*keys).agg(F.max("fetch").alias("fetch"))
    return (
        with_fetch.join(latest, latest.columns, "semi").select(rows.columns).distinct()
    )


def classify_upsert_outcomes(
    existing: DataFrame, upserted: DataFrame, keys: Sequence[str], price: str
) -> DataFrame:
    """Return every key that has a price after an upsert, with its previous price and ``outcome``."""
    previous_col = f"previous_{price}"
    outcome = f"""CASE WHEN {previous_col} IS NULL THEN 'inserted'
                       WHEN {previous_col} != {price} THEN 'updated'
                       ELSE 'kept' END"""
    return (
        existing.filter(col(price).isNotNull())
        .select(*keys, col(price).alias(previous_col))
        .join(upserted, list(keys), "full")
        .select(*keys, coalesce(price, previous_col).alias(price), previous_col)
        .withColumn("outcome", expr(outcome))
    )


def changed_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tolerance: float = FLOAT_TOLERANCE,
) -> DataFrame:
    """Return ``new`` rows absent from ``old`` (``inserted``) or changed beyond ``tolerance`` (``updated``)."""
    has_changed = " OR ".join(
        f"coalesce(abs({name} - {name}_old) > {tolerance}, NOT {name} <=> {name}_old)"
        for name in new.columns
        if name not in keys
    )
    existing = suffix_columns(old.withColumn("is", lit(True)), "_old", keep=keys)
    return (
        new.join(existing, list(keys), "left")
        .filter(f"is_old IS NULL OR {has_changed}")
        .selectExpr(*new.columns, "if(is_old, 'updated', 'inserted') AS outcome")
    )


def find_changed_days(old: DataFrame, new: DataFrame, tasks: int) -> DataFrame:
    """Compute ``changed_rows`` for mostly unchanged daily series without shuffling all their values.

    ``new`` should be partitioned by series into ``tasks`` partitions. Only a 64-bit hash of each old row
    is shuffled to them. New rows whose hash differs from the one at their date offset are then compared
    column by column.
    """
    join_keys = list(SERIES)
    row_hash = xxhash64(*new.columns, *map(isnull, new.columns))
    hashes_by_date = sort_array(collect_list(struct(DAY, "mark")))
    old_hashes = (
        old.select(*join_keys, DAY, row_hash.alias("mark"))
        .repartition(tasks, *join_keys)
        .groupBy(*join_keys)
        .agg(hashes_by_date["mark"].alias("_marks"), F.min(DAY).alias("_from"))
    )
    hash_matches = row_hash.eqNullSafe(get("_marks", datediff(DAY, "_from")))
    candidates = materialize(
        new.join(old_hashes.hint("merge"), join_keys, "left")
        .filter(~hash_matches)
        .select(new.columns)
    )
    spans = materialize(
        candidates.groupBy(*join_keys).agg(
            F.min(DAY).alias("_from"), F.max(DAY).alias("_until")
        )
    )
    if spans.count() <= MAX_BROADCAST_SPANS:
        spans = broadcast(spans)
    old_in_range = (
        old.join(spans, join_keys)
        .filter(f"{DAY} BETWEEN _from AND _until")
        .select(old.columns)
    )
    return changed_rows(old_in_range, candidates, [*join_keys, DAY])


def find_affected_series(batch: Market, all_quotes: DataFrame) -> KeySet:
    """Return the series whose features may be affected by a batch of new prices, quotes or rates."""
    affected_quotes = all_quotes.join(
        batch.rates.select("date_text").distinct(), "date_text", "semi"
    )
    affected_grades = (
        batch.quotes.select(*GRADE).union(affected_quotes.select(*GRADE)).distinct()
    )
    dependent_series = batch.series.join(affected_grades, list(GRADE), "semi")
    return KeySet(
        batch.prices.select(*SERIES).union(dependent_series.select(*SERIES)), SERIES
    )
