"""Test BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from pumpcast.llm import bpe, queries
from pumpcast.llm.arrays import unpack_binary_array
from tests.llm.corpora import create_corpus, with_conflicting_columns
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \t\n\r\x00\x1c\x85\xa0 　'stdmé1²!#中😀́",
    "re",
    "ve",
    "ll",
    " the",
    "<|endoftext|>",
    "<|",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        max_size=20,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    encoded = bpe.encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert encoded.to_pylist() == reference_token_ids(library, texts)
    assert bpe.decode_ids(encoded, vocabulary.tokens).to_pylist() == texts


def test_encodes_boundary_cases_and_long_fragments(vocabulary, library):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(9))) for _ in range(20_000)
    ]
    texts += [
        "a" * 20_001,
        "=" * 999,
        " " * 300 + "x",
        "".join(rng.choices("etaoin", k=9000)),
    ]
    texts += ["<|endof", "text|>", "".join(map(chr, range(0x10000, 0x32000, 7)))]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == reference_token_ids(library, texts)


def test_splits_words_at_unmergeable_byte_pairs(vocabulary):
    assert not any(b"qz" in token for token in vocabulary.tokens.to_pylist())
    assert bpe.find_fragment_offsets(
        *unpack_binary_array(pa.array(["aqza"])), vocabulary
    ).tolist() == [0, 2, 4]


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "so long\n" * 400_000),
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(create_corpus(spark, rows), "token_ids"), vocabulary
    )
    decoded_df = encoded_df.select("doc_id", bpe.decoded(col("token_ids"), vocabulary))
    assert [tuple(row) for row in decoded_df.collect()] == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert encoded_df.columns == ["doc_id", "text", "token_ids", "odd.name"]
    assert bpe.encode(create_corpus(spark, []), vocabulary).collect() == []


def test_replaces_invalid_utf8_bytes(spark, vocabulary, library):
    # The 0xFF byte deliberately makes the text invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert [
        bpe.encode(invalid_df, vocabulary).first().token_ids
    ] == reference_token_ids(library, ["a�b"])


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [rng.choices([*range(300), 50_256, 60_000], k=8) for _ in range(300)]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None, -1, 64]]], "ids array<int>"
    )
    texts = [
        text for (text,) in ids_df.select(bpe.decoded(col("ids"), vocabulary)).collect()
    ]
    assert texts == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "a",
    ]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load("word_bpe_49k.json")


def test_query_digests_match_reference(spark, corpus_folder, documents, library):
    expected = [
        (
            doc["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest(),
        )
        for doc, ids in zip(
            documents, reference_token_ids(library, [doc["text"] for doc in documents])
        )
    ]
    result_df = queries.bpe_round_trip(spark, corpus_folder)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
