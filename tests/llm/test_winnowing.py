"""Tests for winnowing against a brute-force reference that hashes every n-gram and scans every window."""

from __future__ import annotations

import random
import re
from functools import reduce
from operator import xor

import pytest
from xxhash import xxh64_intdigest

from parcelflow.llm.winnowing import WinnowingConfig, jaccard_similarity, winnow
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    get_initial_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, create_df, collect_rows


def fingerprint(
    text: str | None, settings: WinnowingConfig = WinnowingConfig()
) -> list[dict]:
    token_hashes = [
        xxh64_intdigest(token.encode(), 42)
        for token in re.findall(settings.token, text or "", re.ASCII)
    ]

    def sliding_windows(values: list, size: int) -> list[list]:
        return (
            [
                values[start : start + size]
                for start in range(max(len(values) - size + 1, 1))
            ]
            if values
            else []
        )

    def hash_ngram(ngram: list[int]) -> int:
        rotations = range(settings.gram - 1, -1, -1)
        unsigned = reduce(
            xor,
            (
                token_hash << shift | token_hash >> 64 - shift
                for token_hash, shift in zip(ngram, rotations)
            ),
        )
        return (unsigned + 2**63) % 2**64 - 2**63

    ngrams = list(
        enumerate(map(hash_ngram, sliding_windows(token_hashes, settings.gram)))
    )
    selected = {
        min(window, key=lambda ngram: (ngram[1], -ngram[0]))
        for window in sliding_windows(ngrams, settings.window)
    }
    return [
        {"position": position, "hash": value} for position, value in sorted(selected)
    ]


@pytest.mark.parametrize(
    "settings", [WinnowingConfig(), WinnowingConfig(1, 1), WinnowingConfig(3, 4, r"\S")]
)
def test_fingerprints_match_brute_force(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b " * 40,
        "x" * 500,
        generate_text(0, 20_000),
        *(generate_text(n, n) for n in range(1, 75)),
    ]
    result = winnow(
        with_conflicting_columns(
            documents(spark, texts), "fingerprint", "hash", "position"
        ),
        settings,
    )
    assert collect_by_key(result, "doc_id", "fingerprint") == {
        n: fingerprint(text, settings) for n, text in enumerate(texts)
    }


def test_hash_ties_select_rightmost_position(spark):
    selected = winnow(
        documents(spark, ["a a a a a a a"]), WinnowingConfig(gram=2, window=4)
    ).first()["fingerprint"]
    assert [ngram["position"] for ngram in selected] == [3, 4, 5]


def test_shared_passage_at_guarantee_threshold_is_always_detected(spark):
    rng, rows = random.Random(1), []
    for seed in range(200):
        passage, offsets = generate_text(seed, 12), [
            rng.randrange(30) for _ in range(2)
        ]
        rows.append(
            (
                *offsets,
                *(
                    f"{generate_text(rng.random(), n)} {passage} {generate_text(rng.random(), 9)}"
                    for n in offsets
                ),
            )
        )
    pairs_df = create_df(spark, "at_a int, at_b int, a string, b string", rows)
    for row in collect_rows(
        winnow(winnow(pairs_df, text="a", output="a"), text="b", output="b")
    ):
        a, b = (
            {
                (ngram["position"] - row[f"at_{side}"], ngram["hash"])
                for ngram in row[side]
            }
            for side in "ab"
        )
        assert a & b


def test_jaccard_similarity(spark):
    def make_fingerprint(*hashes: int) -> list[dict]:
        return [{"hash": value} for value in hashes]

    cases = [
        (0, make_fingerprint(1, 2, 2, 3), make_fingerprint(2, 3, 4)),
        (1, [], []),
        (2, make_fingerprint(1), []),
        (3, None, []),
    ]
    pairs_df = create_df(
        spark, "id int, a array<struct<hash long>>, b array<struct<hash long>>", cases
    )
    assert collect_by_key(
        pairs_df.withColumn("near", jaccard_similarity("a", "b")), "id", "near"
    ) == {0: 0.5, 1: 1.0, 2: 0.0, 3: None}


def test_plan_has_no_python_udfs_or_shuffle(spark, sample_data):
    result = winnow(
        spark.read.parquet(str(sample_data / "sf0.001" / "documents.parquet"))
    )
    assert_native_plan(result)
    assert "Exchange" not in get_initial_plan(result)


def test_empty_table(spark):
    assert collect_rows(winnow(documents(spark, []))) == []
