"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two adjacent bytes that never occur consecutively in a vocabulary token can never be merged, so there
is always a token boundary between them. Splitting at these boundaries and at those of the
pre-tokenizer regex yields short, independent fragments. Each distinct fragment is encoded once, and a
text's token ids are the concatenation of its fragments' ids. No shuffle is required.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Regex, normalizers

from pumpcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    unpack_binary_array,
    unpack_list_array,
    number_values,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    make_sliced_udf,
)
from pumpcast.llm.rows import unique_column_name, valid_utf8_text

# Character classes of the pre-tokenizer regex, each mapped to a representative character.
_CLASSES = {r"[^\s\p{L}\p{N}]": "!", r"\p{L}": "a", r"\p{N}": "0", r"\s": " "}
_SYMBOL, _SPACE = ord("!"), ord(" ")
# Suffixes that the pre-tokenizer splits off together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Fragments up to this many bytes use the vectorized merge; longer ones use a heap per fragment.
_SHORT_FRAGMENT_BYTES = 64


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping of vocabulary files. Printable bytes map to themselves."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _require_plain_byte_bpe(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *[
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer.

    ``pairs`` lists the merges by rank as ``left << 32 | right``, and ``merged`` holds the resulting ids.
    ``joinable[first << 8 | second]`` is true if any token contains those two bytes consecutively.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    joinable: np.ndarray
    special: dict[bytes, int]

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file from ``directory``, which defaults to ``TOKENIZER_DIR``."""
        spec = json.loads(
            Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()
        )
        _require_plain_byte_bpe(spec)
        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        id_to_bytes = {
            token_id: bytes(map(alphabet.get, token)) for token, token_id in ids.items()
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        joinable = np.zeros(1 << 16, bool)
        joinable[
            [
                a << 8 | b
                for token in id_to_bytes.values()
                for a, b in zip(token, token[1:])
            ]
        ] = True
        special = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes |= {token_id: token for token, token_id in special.items()}
        return cls(
            tokens=pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ]
            ),
            byte_ids=np.array(
                [ids[char] for char in sorted(alphabet, key=alphabet.get)]
            ),
            pairs=pd.Index(
                [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int64),
            joinable=joinable,
            special=special,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``len(self.pairs)`` if it has no merge."""
        return self.pairs.get_indexer(left << 32 | right) % (len(self.pairs) + 1)


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class for each byte, using the tokenizer's own Unicode tables."""
    normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex(regex), char) for regex, char in _CLASSES.items()]
    )

    def classify(characters: bytes) -> np.ndarray:
        return np.frombuffer(
            normalizer.normalize_str(characters.decode()).encode(), np.uint8
        )

    classes = classify(bytes(range(128))).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    offsets = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    codes, characters = number_values(to_binary_array(data[non_ascii], offsets))
    classes[non_ascii] = np.repeat(
        classify(unpack_binary_array(characters)[0].tobytes())[codes], np.diff(offsets)
    )
    return classes


def _find_word_boundaries(data: np.ndarray, segment_ends: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the pre-tokenizer splits. Matches never cross ``segment_ends``."""
    classes = _classify_characters(data)
    is_boundary = segment_ends.copy()
    is_boundary[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != _SPACE)

    # Split before the last character of a whitespace run, unless the run ends the segment.
    last_space = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~segment_ends[1:-1]
    )
    while (is_continuation_byte := data[last_space] >> 6 == 0b10).any():
        last_space[is_continuation_byte] -= 1
    is_boundary[last_space] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for step, letter in enumerate(suffix, 1):
            starts = starts[~segment_ends[starts + step]]
            starts = starts[data[starts + step] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary


def find_fragment_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the byte offsets of forced token boundaries. Each special token is a single fragment."""
    segment_ends = np.zeros(len(data) + 1, bool)
    segment_ends[offsets] = True
    special_spans = np.zeros((0, 2), np.int64)
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(vocabulary.special, key=len, reverse=True)))
    )
    if vocabulary.special and pattern.search(data):
        matches = [
            m.span()
            for bounds in zip(offsets, offsets[1:])
            for m in pattern.finditer(data, *bounds)
        ]
        special_spans = np.array(matches, np.int64).reshape(-1, 2)
    segment_ends[special_spans] = True

    is_boundary = _find_word_boundaries(data, segment_ends)
    is_boundary[1:-1] |= ~vocabulary.joinable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[
        ranges(special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def _merge_short(fragments: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode fragments in vectorized passes, each applying every fragment's lowest-rank remaining merge."""
    data, offsets = unpack_binary_array(fragments)
    no_merge = len(vocabulary.pairs)
    ids = vocabulary.byte_ids[data]
    fragment_indices = offsets_to_row_indices(offsets)
    ranks = vocabulary.ranks(ids, np.roll(ids, -1))
    ranks[offsets[1:] - 1] = no_merge
    active_positions = np.arange(len(ids))
    while len(active_positions):
        runs = run_offsets(fragment_indices[active_positions])
        best = np.minimum.reduceat(
            ranks[active_positions] << 32 | np.arange(runs[-1]), runs[:-1]
        )
        has_merge = best >> 32 < no_merge
        idx = best[has_merge] & 0xFFFFFFFF
        start = runs[:-1][has_merge]
        end = runs[1:][has_merge]
        ids[active_positions[idx]] = vocabulary.merged[best[has_merge] >> 32]
        ids[active_positions[idx + 1]] = -1
        ranks[active_positions[idx]] = no_merge
        left = active_positions[
            np.concatenate([idx[idx > start] - 1, idx[idx + 2 < end]])
        ]
        right = active_positions[
            np.concatenate([idx[idx > start], idx[idx + 2 < end] + 2])
        ]
        ranks[left] = vocabulary.ranks(ids[left], ids[right])
        is_active = np.repeat(has_merge, np.diff(runs))
        is_active[idx + 1] = False
        active_positions = active_positions[is_active]
    return to_list_array(
        ids[ids >= 0].astype(np.int32), lengths_to_offsets(ids >= 0)[offsets]
    )


def _merge_long(fragment: bytes, vocabulary: Vocabulary) -> list[int]:
    """Apply the same merges as ``_merge_short`` to one fragment of any length, in O(n log n) with a heap."""
    ids = [*vocabulary.byte_ids[list(fragment)].tolist(), -1]
    prev_pos = list(range(-1, len(fragment)))
    next_pos = list(range(1, len(ids) + 1))
    heap = []

    def push_candidate(left: int) -> None:
        if (
            left >= 0
            and (pair := ids[left] << 32 | ids[next_pos[left]]) in vocabulary.pairs
        ):
            heapq.heappush(heap, (vocabulary.pairs.get_loc(pair), left, pair))

    for position in range(len(fragment)):
        push_candidate(position)
    while heap:
        rank, left, pair = heapq.heappop(heap)
        right = next_pos[left]
        if ids[left] << 32 | ids[right] == pair:
            ids[left], ids[right] = int(vocabulary.merged[rank]), -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_candidate(prev_pos[left])
            push_candidate(left)
    return [token_id for token_id in ids if token_id >= 0]


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each text."""
    data, offsets = unpack_binary_array(texts)
    fragment_offsets = find_fragment_offsets(data, offsets, vocabulary)
    codes, fragments = number_values(to_binary_array(data, fragment_offsets))

    needs_fallback = np.diff(unpack_binary_array(fragments)[1]) > _SHORT_FRAGMENT_BYTES
    needs_fallback[
        [
            idx
            for token in vocabulary.special
            if (idx := fragments.index(token).as_py()) >= 0
        ]
    ] = True
    short_ids = _merge_short(fragments.filter(~needs_fallback), vocabulary)
    fallback_ids = [
        (
            [vocabulary.special[fragment]]
            if fragment in vocabulary.special
            else _merge_long(fragment, vocabulary)
        )
        for fragment in fragments.filter(needs_fallback).to_pylist()
    ]
    encoded = pa.concat_arrays([short_ids, pa.array(fallback_ids, short_ids.type)])
    encoded_idx = (
        np.where(
            needs_fallback,
            len(short_ids) + np.cumsum(needs_fallback),
            np.cumsum(~needs_fallback),
        )
        - 1
    )

    ids, id_offsets = unpack_list_array(encoded.take(encoded_idx[codes]))
    return to_list_array(ids, id_offsets[np.searchsorted(fragment_offsets, offsets)])


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    ids, offsets = unpack_list_array(id_lists)
    return to_binary_array(ids.to_numpy().astype("<u4"), 4 * offsets)


def decode_ids(id_lists: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """Decode each list of token ids to text."""
    ids, offsets = unpack_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    in_vocabulary = (ids >= 0) & (ids < len(tokens))
    data, token_offsets = unpack_binary_array(tokens.take(ids[in_vocabulary]))
    texts = to_binary_array(
        data, token_offsets[lengths_to_offsets(in_vocabulary)[offsets]]
    )
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    packed: bool = False,
    decoded_col: str | None = None,
) -> DataFrame:
    """Add each text's untruncated token ids as an array or, if ``packed``, as little-endian uint32 bytes.

    If ``decoded_col`` is set, the ids are also decoded in the same pass, and therefore in the same
    Python worker. Existing columns with the output names are replaced.

    Null and empty texts produce no tokens. Special tokens in the text map to their own ids, but none
    are inserted. Ties in merge rank go to the leftmost pair. All rows are preserved, including duplicates.
    """
    fields = {"ids": "binary" if packed else "array<int>"} | (
        {"decoded": "string"} if decoded_col else {}
    )

    def encode_slice(texts: pa.Array) -> pa.StructArray:
        ids = encode_texts(texts, vocabulary)
        decoded_texts = [decode_ids(ids, vocabulary.tokens)] if decoded_col else []
        return pa.StructArray.from_arrays(
            [_pack_token_ids(ids) if packed else ids, *decoded_texts], list(fields)
        )

    temp_col = unique_column_name(docs, "encoded")
    encode_udf = make_sliced_udf(encode_slice, ", ".join(map(" ".join, fields.items())))
    output_cols = {
        name: col(temp_col)[field]
        for name, field in zip([ids_col, decoded_col], fields)
    }
    return (
        docs.withColumn(temp_col, encode_udf(valid_utf8_text(text_col)))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def decoded(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    tokens = vocabulary.tokens
    return make_sliced_udf(
        lambda id_lists: decode_ids(id_lists, tokens), "string", size=1 << 18
    )(token_ids)
