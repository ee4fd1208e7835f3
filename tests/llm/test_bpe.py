"""Test byte-pair encoding and decoding against the tokenizers library."""

from __future__ import annotations

import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from parcelflow.llm import bpe
from parcelflow.llm.bpe import Encoder, decode_ids, tokenize_texts, round_trip
from parcelflow.llm.queries import PACKING_TOKENIZER, WORD_TOKENIZER, token_round_trips
from parcelflow.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, collect_rows

both_tokenizers = pytest.mark.parametrize("name", [WORD_TOKENIZER, PACKING_TOKENIZER])
vocabulary = cache(load_vocabulary)
FRAGMENTS = [
    *"aeinstT1'!é\u0301Σİ😀語 \n\t\x1f\u00a0\u2028\u3000\u2019",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_with_library(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@both_tokenizers
def test_edge_case_and_long_texts_match_library(spark, name):
    long_word = generate_text(2, 10_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        long_word,
        long_word[:128],
        long_word[:129],
        "a" * 999,
        " " * 999,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "ids", "decoded")
    result = collect_by_key(
        decode_ids(tokenize_texts(docs_df, vocabulary(name)), vocabulary(name)),
        "doc_id",
        "ids",
        "decoded",
    )
    assert (
        collect_by_key(
            round_trip(docs_df, vocabulary(name)), "doc_id", "ids", "decoded"
        )
        == result
    )
    for doc_id, text in enumerate(texts):
        ids = encode_with_library(name, text)
        assert result[doc_id] == (
            ids,
            library(name).decode(ids, skip_special_tokens=False),
        )
        assert name != PACKING_TOKENIZER or result[doc_id][1] == (text or "")


@both_tokenizers
@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_random_edge_case_strings_match_library(name, texts):
    assert Encoder(vocabulary(name)).encode(pa.array(texts)).to_pylist() == [
        encode_with_library(name, text) for text in texts
    ]


@both_tokenizers
def test_code_points_match_library_next_to_letters_apostrophes_and_combining_marks(
    name,
):
    # Above Unicode plane 3, only the start of plane 14 has assigned characters that are not private use.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        *range(0x34000, 0x110000, 997),
    ]
    texts = [
        " ".join(
            f"e{chr(code_point)}\u0323{chr(code_point)}'s"
            for code_point in code_points[offset::99]
        )
        for offset in range(99)
    ]
    expected = [
        encoding.ids
        for encoding in library(name).encode_batch_fast(texts, add_special_tokens=False)
    ]
    encoder = Encoder(vocabulary(name))
    assert [
        text
        for text, ids in zip(texts, expected)
        if encoder.encode(pa.array([text]))[0].as_py() != ids
    ] == []


@pytest.mark.parametrize("memo_bytes", [0, 5000, 1 << 30])
def test_cache_size_does_not_affect_encoding(monkeypatch, memo_bytes):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", memo_bytes)
    encoder = Encoder(vocabulary(WORD_TOKENIZER))
    for text in [generate_text(seed % 4, 150) for seed in range(8)]:
        assert encoder.encode(pa.array(["skipped", text])[1:]).to_pylist() == [
            encode_with_library(WORD_TOKENIZER, text)
        ]


def test_decoding_skips_unknown_ids_and_replaces_truncated_utf8(spark):
    truncated_ids = encode_with_library(PACKING_TOKENIZER, "a😀")[:-1]
    ids_df = create_df(
        spark,
        "id long, ids array<int>",
        enumerate([None, [], [64, None, -5, 99_999, 65], truncated_ids]),
    )
    decoded = collect_by_key(
        decode_ids(ids_df, vocabulary(PACKING_TOKENIZER)), "id", "decoded"
    )
    assert decoded == {
        0: "",
        1: "",
        2: "ab",
        3: library(PACKING_TOKENIZER).decode(truncated_ids),
    }


def test_sample_digests_match_library(spark, sample_data):
    def compute_digests(text: str) -> tuple:
        ids = encode_with_library(WORD_TOKENIZER, text)
        texts = " ".join(map(str, ids)), library(WORD_TOKENIZER).decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    result_df = token_round_trips(spark, str(sample_data / "sf0.001"))
    expected = {
        row["doc_id"]: compute_digests(row["text"])
        for row in read_sample_table(sample_data, "documents", "sf0.001")
    }
    assert get_initial_plan(result_df).count(
        "apply("
    ) == 1 and "Exchange" not in get_initial_plan(result_df)
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_empty_table(spark, tmp_path):
    assert collect_rows(token_round_trips(spark, write_corpus(spark, tmp_path))) == []


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(
        Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"pre_tokenizer": {"type": "Metaspace"}})
    )
    with pytest.raises(ValueError, match="pre-tokenizer"):
        load_vocabulary("other.json", str(tmp_path))
