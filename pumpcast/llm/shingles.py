"""MinHash sketching of word shingle sets, and pairwise comparison of the sets within a task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pumpcast.llm.arrays import (
    EncodedWords,
    to_binary_array,
    to_list_array,
    distinct_per_row,
    hash_ngrams,
    number_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    run_offsets,
    iter_group_batches,
)
from pumpcast.llm.components import find_component_roots

# Number of two-byte MinHash values in a sketch.
SKETCH_TOKENS = 128
SKETCHED = "n_shingles long, roots array<long>, sketch binary"
# Prune a pair if its sketch match count is this many standard deviations below the threshold. This
# drops about 1 in 50,000 pairs whose similarity is exactly at the threshold.
_SKETCH_MARGIN = 4.5
_SHINGLES_AT_ONCE = 8192
_PAIRS_AT_ONCE = 2048
_ROWS_IN_A_BATCH = 50_000


def _pad_for_shingling(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the word values zero-padded after each text, the shingle starts and the shingle offsets.

    Padding ensures that a non-empty text shorter than ``width`` words still yields one shingle.
    """
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    padded = np.insert(values, np.repeat(offsets[1:], width - 1), 0)
    return (
        padded,
        ranges(lengths_to_offsets(n_words + width - 1)[:-1], counts),
        lengths_to_offsets(counts),
    )


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Return each text's minimum hash under ``count`` fixed permutations."""
    multipliers = np.array(
        [xxhash.xxh3_64_intdigest(b"%d" % seed) | 1 for seed in range(count)], np.uint64
    )
    return np.column_stack(
        [
            reduce_rows(np.minimum, hashes * m, offsets)
            for m in multipliers.astype(hashes.dtype)
        ]
    )


def sketch_texts(texts: pa.Array, width: int, n_roots: int) -> pa.StructArray:
    """Return each text's distinct shingle count, ``n_roots`` 64-bit MinHash values and sketch."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    padded, starts, offsets = _pad_for_shingling(words.hashes(), words.offsets, width)
    hashes = hash_ngrams(padded, width)[starts]
    sizes = [
        len(run_offsets(np.sort(hashes[start:end]))) - 1
        for start, end in zip(offsets, offsets[1:])
    ]
    roots = _compute_minhashes(hashes, offsets, n_roots).view(np.int64)
    minhashes = _compute_minhashes(
        (hashes >> np.uint64(32)).astype(np.uint32), offsets, SKETCH_TOKENS
    ).astype("<u2")
    rows = np.arange(len(texts) + 1)
    fields = pa.array(sizes, pa.int64()), to_list_array(roots.ravel(), rows * n_roots)
    sketches = to_binary_array(minhashes.ravel(), rows * 2 * SKETCH_TOKENS)
    return pa.StructArray.from_arrays(
        [*fields, sketches], ["n_shingles", "roots", "sketch"]
    )


def count_shared_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts exactly, comparing words rather than hashes."""
    words = EncodedWords.of(pc.ascii_lower(texts))
    padded, starts, offsets = _pad_for_shingling(words.ids + 1, words.offsets, width)
    shingle_ids = padded[starts]
    for step in range(1, width):
        shingle_ids, _ = number_values(
            shingle_ids.astype(np.int64) << 32 | padded[starts + step]
        )
    shingle_ids, offsets, _ = distinct_per_row(
        shingle_ids, offsets_to_row_indices(offsets), len(texts)
    )

    is_shared = np.bincount(shingle_ids) > 1
    rows = offsets_to_row_indices(offsets)[is_shared[shingle_ids]]
    columns = (is_shared.cumsum() - 1)[shingle_ids[is_shared[shingle_ids]]]
    shared_counts = np.zeros((len(texts), len(texts)), np.int64)
    for chunk_start in range(0, is_shared.sum(), _SHINGLES_AT_ONCE):
        in_chunk = (chunk_start <= columns) & (
            columns < chunk_start + _SHINGLES_AT_ONCE
        )
        incidence = np.zeros(
            (len(texts), columns[in_chunk].max() - chunk_start + 1), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(shared_counts, np.diff(offsets))
    return shared_counts


def _to_record_batches(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], names: list[str]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += 1 + len(chunk[0])
        if buffered_rows >= _ROWS_IN_A_BATCH:
            yield pa.record_batch([*map(np.concatenate, zip(*buffer))], names)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.record_batch([*map(np.concatenate, zip(*buffer))], names)


def _count_sketch_matches(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(left), np.uint8)
    for start in range(0, len(left), _PAIRS_AT_ONCE):
        chunk = slice(start, start + _PAIRS_AT_ONCE)
        counts[chunk] = (sketches[left[chunk]] == sketches[right[chunk]]).sum(
            axis=1, dtype=np.uint8
        )
    return counts


def suspect_groups(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate groups per ``tile``, built from unlinked pairs that pass the size and sketch filters.

    The ``group`` id is a hash of its members, so a group found in several trees is verified only once.
    """
    threshold = percent / 100
    min_matches = SKETCH_TOKENS * threshold - _SKETCH_MARGIN * math.sqrt(
        SKETCH_TOKENS * threshold * (1 - threshold)
    )

    def iter_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in iter_group_batches(batches, "tile"):
            vertex, component, size = (
                tile[c].to_numpy() for c in ("vertex", "component", "n_shingles")
            )
            sketches = np.frombuffer(
                b"".join(tile["sketch"].to_pylist()), "<u2"
            ).reshape(len(tile), -1)
            size_compatible = 100 * np.minimum.outer(
                size, size
            ) >= percent * np.maximum.outer(size, size)
            left, right = np.nonzero(
                size_compatible & np.less.outer(component, component)
            )
            is_candidate = _count_sketch_matches(sketches, left, right) >= min_matches
            roots = find_component_roots(
                len(tile), left[is_candidate], right[is_candidate]
            )
            for root in np.flatnonzero(np.bincount(roots) > 1):
                members = np.sort(vertex[roots == root])
                yield np.full(
                    len(members), xxhash.xxh3_64_intdigest(members) >> 1
                ), members

    return _to_record_batches(iter_groups(), ["group", "vertex"])


def confirmed_links(
    batches: Iterable[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Verify each ``group`` by exact Jaccard similarity, yielding at most one link per text, not all pairs."""

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for group in iter_group_batches(batches, "group"):
            vertex = group["vertex"].to_numpy()
            intersection = count_shared_shingles(group["text"].cast(pa.string()), width)
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            roots = vertex[
                find_component_roots(
                    len(group), *np.nonzero(100 * intersection >= percent * union)
                )
            ]
            yield vertex[vertex != roots], roots[vertex != roots]

    return _to_record_batches(iter_links(), ["vertex", "component"])
