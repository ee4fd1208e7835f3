"""Tests for secret scanning against reference regexes and a naive entropy calculation."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.llm.queries import secret_findings
from parcelflow.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, collect_rows

# All credentials in this file are dummy values for testing.
RANDOM_KEY = "q7Zx9LmP2vK8rT4wYb6NcJ3hF5dS1gA0"
EDGE_CASE_SECRETS = [
    '😀 PassWord\' :  "hunter22" and api_key=short apikey=longer1',
    "token=token =abcdefg secret=secret=x",
    "paſſword=abcdefgh toKen=abcdefgh token\t=abcdefgh",
    "AKIA" + "Q" * 15 + " xAKIAAKIA" + "Q" * 12 + " " + "a" * 23 + " " + "0f" * 12,
    "token=" + "3fa9" * 10,
]


def find_base_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_sample_and_edge_case_findings_match_reference_patterns(
    spark, sample_data, tmp_path
):
    texts = [
        *(row["text"] for row in read_sample_table(sample_data, "documents")),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_SECRETS,
    ]
    texts.append(generate_text(1, 200_000) + " secret=at.the.end")
    result = secret_findings(
        spark, write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    )
    findings = collect_by_key(
        result, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in enumerate(texts):
        spans = find_base_spans(text or "")
        counts = Counter(span[0] for span in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = sha256(serialized_spans.encode()).hexdigest()
        assert findings[doc_id] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
            serialized_spans,
        )


def compute_window_entropies(text: str, window_size: int) -> list[float]:
    window_counts = [
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    ]
    return [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]


def all_spans(text: str) -> str:
    spans = find_base_spans(text)
    for kind, char_class, window_size, min_entropy in SecretScanner().classes:
        for match in re.finditer(f"{char_class}+", text):
            is_covered = all(
                any(start <= pos < end for _, start, end in spans)
                for pos in range(*match.span())
            )
            is_allowed = any(
                re.fullmatch(pattern, match[0])
                for pattern in SecretScanner().allow_list
            )
            if max(
                compute_window_entropies(match[0], window_size), default=0
            ) >= min_entropy and not (is_covered or is_allowed):
                spans.append((kind, *match.span()))
    return ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )


def test_entropy_spans_match_naive_implementation(spark, tmp_path):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
        "09af",
    ]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(15, 45)))
        for _ in range(400)
    ]
    words += [*EDGE_CASE_SECRETS, RANDOM_KEY + "EXAMPLE", "é😀"] * 10
    texts = [" ".join(rng.sample(words, 8)) for _ in range(200)]
    result = secret_findings(
        spark, write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    )
    expected = dict(enumerate(map(all_spans, texts)))
    assert all(
        kind in "".join(expected.values()) for kind, *_ in SecretScanner().classes
    )
    assert collect_by_key(result, "doc_id", "spans") == expected


@settings(deadline=None, database=None)
@given(text=st.text("abcdef", min_size=8, max_size=60), window=st.integers(1, 8))
def test_incremental_entropy_matches_naive_implementation(text, window):
    assert list(window_entropies(text, window)) == pytest.approx(
        compute_window_entropies(text, window), abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_in_each_character_class(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(500)]
    assert (
        sum(
            [span[1:] for span in SecretScanner().scan(f"see {key}.")] == [(4, 36)]
            for key in keys
        )
        >= 485
    )


def test_sliding_window_detects_key_in_low_entropy_padding():
    padded = "x" * 300 + RANDOM_KEY + "x" * 300
    assert next(window_entropies(padded, len(padded))) < 1
    assert SecretScanner().scan(padded) == [("entropy_base64", 0, len(padded))]


@pytest.mark.parametrize(
    "harmless",
    [
        "7d3f9a1c-52be-4c86-b0e4-9f1a6d3c8e25",
        "AbstractQuickJumpyFoxWizardFactoryBean",
        "docs/guides/quick-start/2024/why-map-blocks",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        RANDOM_KEY + "EXAMPLE",
    ],
)
def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(harmless):
    assert SecretScanner(allow_list=()).scan(harmless) and not SecretScanner().scan(
        harmless
    )
    assert [span.kind for span in SecretScanner().scan(f"token={harmless}")] == [
        "assign"
    ]


def test_redaction_removes_overlapping_secrets_and_preserves_other_text(spark):
    texts = [
        f"😀 token = '{'3fa9' * 10}' or {RANDOM_KEY}.",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts).selectExpr("*", "-1L AS n_chars"), "secrets"
    )
    assert get_initial_plan(redact_secrets(docs)).count("apply(") == 1
    assert collect_by_key(
        find_secrets(redact_secrets(docs)), "doc_id", "text", "n_chars", "secrets"
    ) == {
        0: ("😀 [REDACTED]' or [REDACTED].", 28, []),
        **{doc_id: (text, -1, []) for doc_id, text in enumerate(texts) if doc_id},
    }


def test_empty_table(spark, tmp_path):
    assert collect_rows(secret_findings(spark, write_corpus(spark, tmp_path))) == []
