"""End-to-end pipeline tests on a small synthetic corpus with a test case for each stage."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from parcelflow.llm.packing import SequenceCapacity
from parcelflow.llm.queries import PACKING_TOKENIZER, read_table
from parcelflow.sources.files import materialize
from tests.llm.support import (
    SYLLABLES,
    documents,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_bpe import library, encode_with_library
from tests.llm.test_packing import count_valid_sequences, group_rows
from tests.support import collect_by_key, collect_rows


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 60
    clean = {
        n: (generate_text(n, 4000 if n == 0 else 80, languages[n]), languages[n])
        for n in range(120)
    }
    toxic = {
        n: (generate_toxic_text(n, 80, languages[n]), languages[n])
        for n in range(120, 180)
    }
    unknown_language = {
        200: (None, None),
        201: ("", "en"),
        202: ("12 34 !!", "en"),
        203: ("日本語のテキスト" * 9, None),
    }
    duplicates = {210: clean[1], 211: (clean[0][0].upper() + " the end", "en")}
    # Dummy password for testing.
    with_secrets = {220: (generate_text(220, 40) + " password=hunter22", None)}
    texts = clean | toxic | unknown_language | duplicates | with_secrets
    rows = [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, (text, lang) in texts.items()
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic if doc_id % 5]
    data_dir = write_corpus(spark, tmp_path, documents=[*rows, rows[2]], labels=labels)

    docs = with_conflicting_columns(
        read_table(spark, data_dir, "documents"),
        "score",
        "fingerprint",
        "secrets",
        "length",
    )
    expected_dtypes, expected_ids = docs.dtypes, set(texts)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, [toxic, unknown_language, duplicates, {}]
    ):
        docs, expected_ids = materialize(
            stage(spark, docs, data_dir)
        ), expected_ids - set(dropped)
        assert (
            docs.dtypes == expected_dtypes
            and {row["doc_id"] for row in collect_rows(docs)} == expected_ids
        )

    expected_texts = {
        doc_id: texts[doc_id][0].replace("password=hunter22", "[REDACTED]")
        for doc_id in expected_ids
    }
    assert collect_by_key(docs, "doc_id", "text", "n_chars") == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }
    pieces = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert count_valid_sequences(pieces, SequenceCapacity()) < len(expected_texts) / 2
    assert {
        doc_id: library(PACKING_TOKENIZER).decode(
            np.frombuffer(b"".join(p["tokens"] for p in doc_pieces), "<u4")[:-1]
        )
        for doc_id, doc_pieces in group_rows(pieces, "doc_id", "piece").items()
    } == expected_texts


def test_pipeline_filters_and_packs_very_long_texts(spark, tmp_path):
    texts = [
        generate_text(0, 60_000),
        *(generate_text(n, 80) for n in range(1, 100)),
        *(generate_toxic_text(n, 80) for n in range(100, 140)),
    ]
    texts.append(f"{generate_text(140, 60_000)} {generate_toxic_text(141, 20)}")
    rows = [(n, text, "en") for n, text in enumerate(texts)]
    labels = [(n, int(n >= 100)) for n in range(1, 140)]
    pieces = collect_rows(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, documents=rows, labels=labels)
        )
    )
    lengths = {
        doc_id: sum(p["length"] for p in doc_pieces)
        for doc_id, doc_pieces in group_rows(pieces, "doc_id", "piece").items()
    }
    assert lengths == {
        n: len(encode_with_library(PACKING_TOKENIZER, text)) + 1
        for n, text in enumerate(texts[:100])
    }


def test_masks_secrets_without_n_chars_column(spark):
    # Dummy password for testing.
    masked_df = corpus_pipeline.mask_secrets(
        spark, documents(spark, ["password=hunter22", None]), "unused"
    )
    assert collect_by_key(masked_df, "doc_id", "text") == {0: "[REDACTED]", 1: None}


def test_empty_corpus(spark, tmp_path):
    assert collect_rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path))) == []
