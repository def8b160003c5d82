"""Executor-side helpers for processing string and list columns as flat NumPy arrays.

A list column is represented as flattened values plus offsets: row ``i`` spans the values from
``offsets[i]`` (inclusive) to ``offsets[i + 1]`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate bytes of text a task processes at a time. A single longer text is processed whole.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row's values with ``ufunc``, returning zero for empty rows."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def distinct_per_row(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Return each row's sorted distinct values, with offsets and counts. Values must fit in 32 bits."""
    packed = np.sort(row_indices.astype(np.int64) << 32 | values)
    boundaries = run_offsets(packed)
    packed = packed[boundaries[:-1]]
    return (
        packed & 0xFFFFFFFF,
        np.searchsorted(packed, np.arange(n_rows + 1) << 32),
        np.diff(boundaries),
    )


def number_values(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the dictionary in first-seen order."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating nulls as empty lists."""
    return array.flatten(), lengths_to_offsets(
        pc.list_value_length(array).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array. The array must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(array).to_numpy())
    if not offsets[-1]:
        return np.zeros(0, np.uint8), offsets
    start_offset = np.frombuffer(array.buffers()[1], np.int32)[array.offset]
    return (
        np.frombuffer(array.buffers()[2], np.uint8, offsets[-1], start_offset),
        offsets,
    )


def iter_slices(array: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array, each with about ``size`` bytes or values."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    boundaries = run_offsets(
        lengths_to_offsets(length_fn(array).fill_null(0).to_numpy())[:-1] // size
    )
    for start, end in zip(boundaries, boundaries[1:]):
        chunk = array[start:end]
        yield chunk.cast(pa.string()) if pa.types.is_large_string(chunk.type) else chunk


def make_sliced_udf(
    kernel: Callable[..., pa.Array], return_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` slice by slice, sizing slices by the first argument."""

    def apply_kernel(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            (first_arg, *other_args), offset = (
                batch if isinstance(batch, tuple) else [batch]
            ), 0
            for chunk in iter_slices(first_arg, size):
                yield kernel(
                    chunk, *[arg.slice(offset, len(chunk)) for arg in other_args]
                )
                offset += len(chunk)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for every use of its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive rows with the same key as one batch. Much cheaper than a grouped map for tiny groups."""
    pending = []
    for batch in batches:
        boundaries = run_offsets(batch[key].to_numpy())
        for start, end in zip(boundaries, boundaries[1:]):
            if pending and (start or pending[0][key][0] != batch[key][0]):
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:end])
    if pending:
        yield pa.concat_batches(pending)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    trimmed = pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed)
    return unpack_list_array(pc.ascii_split_whitespace(trimmed))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each text that is deterministic across tasks."""
    byte_strings = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts, stored as indices into the distinct words."""

    ids: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        words, offsets = split_words(texts)
        return cls(*number_values(words), offsets)

    def hashes(self) -> np.ndarray:
        return hash_texts(self.distinct)[self.ids]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive values."""
    n_windows = max(len(hashes) - width + 1, 0)
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        ngram_hashes = mix64(ngram_hashes ^ hashes[offset : offset + n_windows])
    return ngram_hashes
