"""Find, for each block in a corpus, earlier blocks that share a window of words with it.

Every window has a 64-bit fingerprint, and a block needs only one earlier occurrence of each. A task
that sees a fingerprint several times therefore pairs later occurrences with the earliest locally and
forwards only that one, so even a passage in a third of all documents causes no skew. Two blocks that
share many windows are paired in many tasks, so a second shuffle phase deduplicates the pairs.

Windows and pairs are shuffled as binary packets, at just over 8 bytes per fingerprint. To keep packets
full, each task's fan-out is limited, so a very large corpus needs several shuffle stages per phase.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from pumpcast.llm.arrays import (
    EncodedWords,
    hash_ngrams,
    ranges,
    run_offsets,
    mix64,
    iter_slices,
)
from pumpcast.session import get_shuffle_partitions

# A task resolves the windows of about this many bytes of text at a time.
BYTES_IN_A_TASK = 8 << 20
MAX_RECEIVERS = 4096

_PAIRS = ["doc_id", "block", "reference_id", "reference_block"]
_PACKETS = "receiver int, windows binary, pairs binary"
_PACKET_SCHEMA = pa.schema(
    {"receiver": pa.int32(), "windows": pa.binary(), "pairs": pa.binary()}
)


class _ShuffleStage(NamedTuple):
    """A shuffle stage that hashes data into ``buckets``, each salted across ``lanes`` receivers."""

    buckets: int
    lanes: int


def _delta_encode(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix, delta-encoding each row because adjacent values are usually close."""
    deltas = np.diff(matrix, prepend=0).tobytes()
    return len(deltas).to_bytes(8) + pa.compress(deltas, "zstd", asbytes=True)


def _delta_decode(packets: pa.ChunkedArray, n_rows: int) -> np.ndarray:
    chunks = [np.zeros((n_rows, 0), np.int64)]
    for packet in packets.drop_null().to_pylist():
        deltas = pa.decompress(packet[8:], int.from_bytes(packet[:8]), "zstd")
        chunks.append(
            np.frombuffer(deltas, np.int64).reshape(n_rows, -1).cumsum(axis=1)
        )
    return np.hstack(chunks)


def _fingerprint_windows(
    ids: np.ndarray, texts: pa.Array, width: int, block_words: int
) -> np.ndarray:
    """Return a three-row matrix of each window's fingerprint, document id and block index."""
    words = EncodedWords.of(texts)
    counts = (np.diff(words.offsets) - width + 1).clip(0)
    fingerprints = hash_ngrams(words.hashes(), width)[
        ranges(words.offsets[:-1], counts)
    ]
    blocks = ranges(np.zeros_like(counts), counts) // block_words
    return np.stack([fingerprints.view(np.int64), np.repeat(ids, counts), blocks])


def _resolve_references(
    windows: np.ndarray, *known_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's blocks in its earliest document, and the distinct (later block, reference) pairs."""
    fingerprints, docs, blocks = windows
    codes, fingerprints = pd.factorize(fingerprints)
    first_doc, first_block = np.full((2, len(fingerprints)), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, codes, docs)
    is_later = docs > first_doc[codes]
    np.minimum.at(first_block, codes[~is_later], blocks[~is_later])
    new_pairs = np.stack(
        [
            docs[is_later],
            blocks[is_later],
            first_doc[codes[is_later]],
            first_block[codes[is_later]],
        ]
    )
    pairs = pa.table(list(np.hstack([new_pairs, *known_pairs])), _PAIRS).group_by(
        _PAIRS, use_threads=False
    )

    # Keep all the earliest document's blocks: another task may find an even earlier document to pair them with.
    is_other_block = ~is_later & (blocks > first_block[codes])
    other_codes, other_blocks = np.divmod(
        pd.unique(codes[is_other_block] << 32 | blocks[is_other_block]), 1 << 32
    )
    earliest = np.block(
        [
            [fingerprints, fingerprints[other_codes]],
            [first_doc, first_doc[other_codes]],
            [first_block, other_blocks],
        ]
    )
    return earliest, np.stack(pairs.aggregate([]).columns)


def _partition_into_packets(
    windows: np.ndarray, pairs: np.ndarray, stage: _ShuffleStage
) -> pa.Table:
    """Partition windows by fingerprint and pairs by block into packets, using a salt derived from the content."""
    block_keys = mix64(mix64(pairs[0].view(np.uint64)) + pairs[1].view(np.uint64)).view(
        np.int64
    )
    salt = (
        (int(windows[0].sum()) + int(block_keys.sum())) // stage.buckets % stage.lanes
    )
    packets = defaultdict(dict)
    for name, matrix, keys in [
        ("windows", windows, windows[0]),
        ("pairs", pairs, block_keys),
    ]:
        bucket = (keys % stage.buckets).astype(np.min_scalar_type(stage.buckets))
        order = np.argsort(bucket, kind="stable")
        bucket_offsets = run_offsets(bucket[order])
        for start, end in zip(bucket_offsets, bucket_offsets[1:]):
            receiver = salt * stage.buckets + int(bucket[order[start]])
            packets[receiver] |= {
                "receiver": receiver,
                name: _delta_encode(matrix[:, order[start:end]]),
            }
    return pa.Table.from_pylist(list(packets.values()), _PACKET_SCHEMA)


def _merge_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _resolve_references(
        _delta_decode(packets["windows"], 3),
        _delta_decode(packets["pairs"], len(_PAIRS)),
    )


def _group_by_receiver(packets: DataFrame) -> GroupedData:
    """Group by receiver. Receivers are few and evenly loaded, so they are partitioned round-robin, not by hash."""
    return packets.repartitionById(get_shuffle_partitions(packets), "receiver").groupBy(
        "receiver"
    )


def _reshuffle_packets(
    packets: DataFrame, stage: _ShuffleStage, windows_too: bool
) -> DataFrame:
    def merge_and_repartition(received: pa.Table) -> pa.Table:
        windows, pairs = _merge_packets(received)
        return _partition_into_packets(
            windows if windows_too else windows[:, :0], pairs, stage
        )

    return _group_by_receiver(packets).applyInArrow(merge_and_repartition, _PACKETS)


def find_reference_pairs(texts: DataFrame, width: int, block_words: int) -> DataFrame:
    """Return distinct (``doc_id``, ``block``, ``reference_id``, ``reference_block``) for rows with an id and text.

    A window belongs to the block in which it starts. If it also occurs in documents with a smaller
    id, a block from one of them is among the references of the window's own block. The only
    exception is a fingerprint collision with a different window.
    """
    (n_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    n_receivers = max(
        (n_bytes or 0) / BYTES_IN_A_TASK, get_shuffle_partitions(texts), 2
    )
    n_stages = math.ceil(math.log(n_receivers, MAX_RECEIVERS))
    fan_out = math.ceil(n_receivers ** (1 / n_stages))
    stages = [
        _ShuffleStage(fan_out**level, fan_out ** (n_stages - level))
        for level in range(1, n_stages + 1)
    ]

    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for chunk in iter_slices(batch["text"]):
                buffer.append(
                    _fingerprint_windows(ids[: len(chunk)], chunk, width, block_words)
                )
                ids = ids[len(chunk) :]
                buffered_bytes = buffered_bytes + chunk.nbytes
                if buffered_bytes >= BYTES_IN_A_TASK:
                    windows = np.hstack(buffer)
                    buffer = []
                    buffered_bytes = 0
                    yield from _partition_into_packets(
                        *_resolve_references(windows), stages[0]
                    ).to_batches()
        if buffer:
            yield from _partition_into_packets(
                *_resolve_references(np.hstack(buffer)), stages[0]
            ).to_batches()

    def extract_pairs(received: pa.Table) -> pa.Table:
        return pa.table(list(_merge_packets(received)[1]), _PAIRS)

    # Sort within partitions so that a retried task emits identical packets.
    packets = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        fingerprint_partition, _PACKETS
    )
    for stage in stages[1:]:
        packets = _reshuffle_packets(packets, stage, windows_too=True)
    for stage in stages:
        packets = _reshuffle_packets(packets, stage, windows_too=False)
    return _group_by_receiver(packets).applyInArrow(
        extract_pairs, ", ".join(f"{name} long" for name in _PAIRS)
    )
