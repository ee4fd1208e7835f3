"""Tests that sequence packing preserves all tokens, respects capacity limits and packs efficiently."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from parcelflow.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from parcelflow.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.llm.test_bpe import encode_with_library, vocabulary
from tests.support import collect_by_key, create_df, collect_rows


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def count_valid_sequences(rows: list[dict], capacity: SequenceCapacity) -> int:
    sequences = group_rows(rows, "sequence_id", "offset")
    for pieces in sequences.values():
        lengths = [piece["length"] for piece in pieces]
        assert [piece["offset"] for piece in pieces] == [0, *accumulate(lengths[:-1])]
        assert sum(lengths) <= capacity.tokens and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or sum(length**2 for length in lengths) <= capacity.limits[2]
        )
    return len(sequences)


def test_sample_pieces_match_reference_tokenizer_and_pack_efficiently(
    spark, sample_data
):
    result = packed_pieces(spark, str(sample_data / "sf0.01"))
    assert get_initial_plan(result).count("ArrowEvalPython") == 1
    rows = collect_rows(result)
    pieces_by_doc = group_rows(rows, "doc_id", "piece")
    for doc in read_sample_table(sample_data, "documents"):
        token_ids, pieces = np.array(
            [*encode_with_library(PACKING_TOKENIZER, doc["text"]), 0], "<u4"
        ), pieces_by_doc.pop(doc["doc_id"])
        assert [piece["piece"] for piece in pieces] == list(
            range(math.ceil(len(token_ids) / 2048))
        )
        assert [*(piece["start"] for piece in pieces), len(token_ids)] == [
            0,
            *accumulate(p["length"] for p in pieces),
        ]
        assert all(piece["length"] == 2048 for piece in pieces[1:])
        assert all(
            piece["ids_crc32"]
            == zlib.crc32(token_ids[piece["start"] :][: piece["length"]])
            for piece in pieces
        )
    assert not pieces_by_doc
    assert count_valid_sequences(rows, SequenceCapacity()) <= 1.01 * math.ceil(
        sum(row["length"] for row in rows) / 2048
    )


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a" + " a" * 14, "a" + " a" * 15, generate_text(1, 5000)]
    capacity = SequenceCapacity(tokens=16, documents=3)
    docs = with_conflicting_columns(
        documents(spark, texts),
        "piece",
        "length",
        "tokens",
        "offset",
        "sequence_id",
        "pool",
        "row",
    )
    packed_df = pack_documents(docs, vocabulary(PACKING_TOKENIZER), 0, capacity)
    rows = collect_rows(packed_df)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "tokens")
    assert count_valid_sequences(rows, capacity) == len(sequences)
    restored = {
        doc_id: b"".join(
            sequences[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]]
            for p in pieces
        )
        for doc_id, pieces in group_rows(rows, "doc_id", "piece").items()
    }
    expected_tokens = [
        np.array([*encode_with_library(PACKING_TOKENIZER, text), 0], "<u4").tobytes()
        for text in texts
    ]
    assert restored == dict(enumerate(expected_tokens))


@pytest.mark.parametrize(
    "capacity",
    [
        SequenceCapacity(64, 4, 2048, (1, 1, 1)),
        SequenceCapacity(64, 8, 1024, (1, 0, 4)),
    ],
)
def test_best_fit_matches_naive_implementation(capacity):
    lengths = sorted(random.Random(3).choices(range(1, 50), k=300), reverse=True)
    free_capacities = []
    expected = []
    for length in lengths:
        residuals = [
            (tokens - length, pieces - 1, cost - length**2)
            for tokens, pieces, cost in [*free_capacities, capacity.limits]
        ]
        norms = [
            (
                np.dot(capacity.weights, np.divide(residual, capacity.limits) ** 2),
                bin_index,
            )
            for bin_index, residual in enumerate(residuals[:-1])
            if min(residual) >= 0
        ]
        best_bin = min(norms, default=(0, len(free_capacities)))[1]
        free_capacities[best_bin : best_bin + 1] = [residuals[best_bin]]
        expected.append(best_bin)
    assert best_fit(np.array(lengths), capacity)[0].tolist() == expected


def test_pools_respect_capacity_limits_regardless_of_partitioning(spark):
    rng = random.Random(5)
    capacity = SequenceCapacity(100, 5, 4000)
    pieces = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(n, 0, rng.randint(1, 80)) for n in range(600)],
    )
    input_dfs = pieces, pieces.repartition(5)
    first, second = (
        collect_rows(pack_pieces(df, 7, capacity).orderBy("doc_id")) for df in input_dfs
    )
    assert first == second and len(first) == 600
    attention_lower_bound = sum(
        min(row["length"] ** 2 / capacity.attention, 1) for row in first
    )
    assert count_valid_sequences(first, capacity) <= 1.03 * attention_lower_bound + 7


def test_null_and_duplicate_ids_are_packed_as_separate_documents(spark):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(None, "a"), (None, None), (1, "b"), (1, "b")],
    )
    rows = collect_rows(pack_documents(docs, vocabulary(PACKING_TOKENIZER), 0))
    assert len(rows) == 4 and count_valid_sequences(rows, SequenceCapacity()) == 1


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_skewed_id_is_distributed_across_all_pools(spark, crowded_id):
    docs = create_df(
        spark,
        "doc_id long, text string",
        [(crowded_id if n % 3 == 0 else n, "a b c") for n in range(6000)],
    )
    packed_df = pack_pieces(
        tokenize_and_split(docs, vocabulary(PACKING_TOKENIZER), 0), pools=12
    )
    rows = collect_rows(packed_df)
    assert (
        "salt" not in packed_df.columns
        and len(rows) == 6000
        and count_valid_sequences(rows, SequenceCapacity()) <= 24
    )
    assert max(Counter(row["sequence_id"] >> 32 for row in rows).values()) < 600


def test_empty_table(spark, tmp_path):
    assert collect_rows(packed_pieces(spark, write_corpus(spark, tmp_path))) == []


def test_best_fit_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(np.array([9]), SequenceCapacity(tokens=8))
