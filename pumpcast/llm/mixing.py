"""Reweight a corpus to target proportions with iterative proportional fitting (IPF) on DataFrames.

Token counts are aggregated per cell, e.g. one combination of source, language and topic. All cells
start with the same sampling probability. Each sweep iterates over the marginals and rescales the cells
of each value so that their expected token count matches its target. After convergence, each document
is sampled with its cell's probability. Fitting runs on the aggregated cells, never on the documents.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from pumpcast.files import materialize
from pumpcast.llm.rows import unique_column_name, join_lookup, text_or_empty

# Up to this many cells are fitted in a single partition, which avoids a shuffle.
MAX_CELLS_IN_A_TASK = 100_000
_SWEEPS_PER_JOB = 5


@dataclass(frozen=True)
class Marginal:
    """Target distribution of tokens over the values of a column.

    Each observed value gets a share proportional to ``weight * tokens ** exponent``. Values missing
    from ``weights`` use ``other`` as their weight. With an exponent of 0 the weights alone set the
    shares, while 1 preserves the corpus proportions. Null is treated as a regular value.
    """

    column: str
    weights: Mapping[str | None, float] = field(default_factory=dict)
    other: float = 1.0
    exponent: float = 0.0

    def __post_init__(self):
        if min([self.other, *self.weights.values()]) < 0:
            raise ValueError(f"a weight for {self.column} is negative")

    def claim(self, value: Column, tokens: Column) -> Column:
        cases = [
            when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return coalesce(*cases, lit(float(self.other))) * F.pow(tokens, self.exponent)


def word_count(text_col: str = "text") -> Column:
    """Count words as a tokenizer-free proxy for the token count. Null text counts as 0."""
    return regexp_count(text_or_empty(text_col), lit(r"\S+")).cast("long")


def keyword_topic(
    topics: Mapping[str, Sequence[str]], text_col: str = "text"
) -> Column:
    """Return the first topic with a case-sensitive keyword match, or ``general`` if none matches."""
    text = text_or_empty(text_col)
    matches = [
        when(reduce(or_, map(text.contains, keywords)), topic)
        for topic, keywords in topics.items()
    ]
    return coalesce(*matches, lit("general"))


def _cell_key(marginals: Sequence[Marginal]) -> Column:
    return array(*[col(marginal.column).cast("string") for marginal in marginals])


def _total(amount: Column, axis: int) -> Column:
    """Sum ``amount`` over all cells with the same value for the marginal at ``axis``."""
    return F.sum(amount).over(Window.partitionBy(col("cell")[axis]))


def _add_token_targets(
    cells: DataFrame, marginals: Sequence[Marginal], token_share: float
) -> DataFrame:
    """Add ``targets``: per marginal, the target token count across all cells with the same value."""
    tokens = col("tokens")
    axes = range(len(marginals))
    with_totals = cells.withColumn(
        "held", array(*[_total(tokens, axis) for axis in axes])
    )
    weights = [
        marginals[axis].claim(col("cell")[axis], col("held")[axis]) for axis in axes
    ]
    cell_weights = [
        weights[axis] * try_divide(tokens, col("held")[axis]) for axis in axes
    ]
    total_tokens, *total_weights = with_totals.agg(
        F.sum(tokens), *map(F.sum, cell_weights)
    ).first()
    scales = [
        token_share * total_tokens / total if total else 0.0 for total in total_weights
    ]
    targets = [weight * scale for weight, scale in zip(weights, scales)]
    return with_totals.select("cell", "tokens", array(*targets).alias("targets"))


def rake(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens_col: str,
    token_share: float,
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Return each ``cell`` (an array of its values) with its ``tokens`` and calibrated ``probability``.

    In expectation, ``token_share`` of all tokens are sampled, and each marginal's error is at most
    ``tolerance`` as a fraction of that sample. Null and negative token counts are treated as 0.
    Targets can be infeasible: they may conflict, or a value may have too few tokens, since
    probabilities are capped at 1. Fitting then stops when the error plateaus or after ``max_sweeps``,
    and emits a warning with the remaining error.
    """
    if not marginals or not 0 < token_share <= 1 or max_sweeps < 1:
        raise ValueError(
            "raking needs a marginal, a sweep and a share of tokens above 0 and up to 1"
        )
    n_tokens = greatest(col(tokens_col).cast("long"), lit(0))
    cells = materialize(
        docs.groupBy(_cell_key(marginals).alias("cell")).agg(
            F.sum(n_tokens).alias("tokens")
        )
    )
    n_partitions = 1 + cells.count() // MAX_CELLS_IN_A_TASK
    cells = _add_token_targets(cells.coalesce(n_partitions), marginals, token_share)
    cells = cells.withColumn("probability", lit(float(token_share)))

    tokens = col("tokens")
    probability = col("probability")
    axes = range(len(marginals))
    targets = [col("targets")[axis] for axis in axes]
    expected = [_total(tokens * probability, axis) for axis in axes]
    # Prorate each value's error across its cells so that summing over all cells counts it only once.
    cell_shares = [try_divide(tokens, _total(tokens, axis)) for axis in axes]
    abs_errors = [
        F.abs(expected[axis] - targets[axis]) * cell_shares[axis] for axis in axes
    ]
    max_error = array_max(array(*[F.sum(col("misses")[axis]) for axis in axes]))
    error = float("inf")
    for sweep in range(0, max_sweeps, _SWEEPS_PER_JOB):
        cells = cells.coalesce(n_partitions)
        for axis in [*axes] * min(_SWEEPS_PER_JOB, max_sweeps - sweep):
            factor = coalesce(try_divide(targets[axis], expected[axis]), lit(1.0))
            cells = cells.withColumn(
                "probability", least(probability * factor, lit(1.0))
            )
        cells = materialize(cells.withColumn("misses", array(*abs_errors)))
        prev_error = error
        error = (
            cells.agg(try_divide(max_error, token_share * F.sum(tokens))).first()[0]
            or 0.0
        )
        if error <= tolerance or abs(prev_error - error) <= 0.01 * error:
            break
    if error > tolerance:
        warnings.warn(
            f"the mix misses its targets by {error:.2%} of the tokens to draw",
            stacklevel=2,
        )
    return cells.select("cell", "tokens", "probability")


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    tokens_col: str,
    token_share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    probability_col: str = "probability",
    seed: int = 0,
) -> DataFrame:
    """Sample documents using the probabilities from ``rake``, adding or replacing ``probability_col``.

    Sampling hashes only the seed, id and full text, so reruns and task retries select the same rows,
    and duplicate rows are kept or dropped together. Rows with a null id, text or token count are
    sampled like the rest of their cell. Other columns are unchanged; empty input gives empty output.
    """
    cell_col = unique_column_name(docs, "cell")
    rate_col = unique_column_name(docs, "chance")
    cells = (
        rake(docs, marginals, tokens_col, token_share)
        .select("cell", "probability")
        .toDF(cell_col, rate_col)
    )
    joined = join_lookup(
        docs.withColumn(cell_col, _cell_key(marginals)),
        cells,
        [cell_col],
        [id_col, text_col],
    )
    draw = pmod(xxhash64(lit(seed), id_col, text_col), lit(1 << 53)) / (1 << 53)
    return (
        joined.filter(draw < col(rate_col))
        .withColumn(probability_col, col(rate_col))
        .drop(cell_col, rate_col)
    )
