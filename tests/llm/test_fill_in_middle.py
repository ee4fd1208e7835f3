"""Test fill-in-the-middle examples against SQL and regex-based reference implementations."""

from __future__ import annotations

import re
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow.llm import chunking
from parcelflow.llm.chunking import ChunkCache
from parcelflow.llm.fill_in_middle import InfillingConfig, fill_in_middle, restore_texts
from parcelflow.llm.queries import INFILLING_EXAMPLES_SQL, infilling_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_initial_plan,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, collect_rows

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}
SENTINEL_LIKE_TEXTS = [
    "<P>",
    "a<S>b",
    "x<M>",
    "<P<S<M",
    "P>S>M>",
    "<<<>>>",
    "<p><s><m>",
]
TEXTS = [*EDGE_CASE_TEXTS, *SENTINEL_LIKE_TEXTS] * 6 + [
    generate_text(1, 200_000, "ru"),
    "😀" * 5000,
    "ab" * 5000,
    "line\n" * 999,
]


def run_reference_sql(data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        cursor = connection.execute(INFILLING_EXAMPLES_SQL)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def test_sample_matches_reference_sql_without_shuffle(spark, sample_data):
    result_df = infilling_examples(spark, str(sample_data / "sf0.01"))
    assert (
        "Exchange" not in get_initial_plan(result_df)
        and get_initial_plan(result_df).count("locate(") == 1
    )
    assert_same_rows(result_df, run_reference_sql(str(sample_data / "sf0.01")))


def test_edge_case_rows_match_reference_sql(spark, tmp_path):
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (-7, "negative"),
        (2**63 - 1, "largest"),
        (3, "again"),
        (3, "again"),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows)
    assert {row["form"] for row in run_reference_sql(data_dir)} == {
        "plain",
        "psm",
        "spm",
    }
    assert_same_rows(infilling_examples(spark, data_dir), run_reference_sql(data_dir))


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_custom_config_splits_on_unit_boundaries_and_round_trips(spark, unit):
    config = InfillingConfig(100, 100, 7, unit, "<|before|>", "<|after|>", "<|gap|>")
    docs_df = with_conflicting_columns(
        documents(spark, TEXTS), "output", "form", "units", "restored", "at"
    )
    examples_df = restore_texts(fill_in_middle(docs_df, config), config)
    result = collect_by_key(
        examples_df, "doc_id", "output", "units", "restored", "at", "text"
    )
    for doc_id, text in enumerate(TEXTS):
        units, digest = (
            re.findall(UNIT_PATTERNS[unit], text or ""),
            sha256(f"7:{doc_id}".encode()).hexdigest(),
        )
        middle_start, middle_end = sorted(
            int(digest[start : start + 8], 16) % (len(units) + 1) for start in (0, 8)
        )
        expected_output = "".join(
            [
                "<|after|>",
                *units[middle_end:],
                "<|before|>",
                *units[:middle_start],
                "<|gap|>",
                *units[middle_start:middle_end],
            ]
        )
        assert result[doc_id] == (
            expected_output if text else "",
            len(units),
            text or "",
            "extra",
            text,
        )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
@settings(max_examples=60, deadline=None, database=None)
@given(
    texts=st.lists(st.text("aé語😀 \n", max_size=40), min_size=1, max_size=4),
    room=st.sampled_from([0, 99, 9999]),
)
def test_split_offsets_are_independent_of_chunk_boundaries_and_cache_size(
    unit, texts, room
):
    with pytest.MonkeyPatch.context() as patch:
        for name, value in {
            "_MEAN_CHUNK_BYTES": 3,
            "_WINDOW_BYTES": 2,
            "_MEMO_BYTES": room,
        }.items():
            patch.setattr(chunking, name, value)
        cache = ChunkCache(unit)
        units = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
        cache.count(pa.array(texts[::-1]))
        unit_counts = cache.count(pa.array(["skipped", *texts])[1:])
    assert unit_counts.lengths.tolist() == list(map(len, units))
    for split_index in range(max(unit_counts.lengths) + 1):
        expected = [
            len("".join(text_units[:split_index]).encode()) for text_units in units
        ]
        assert (
            unit_counts.bytes_before(
                np.minimum(split_index, unit_counts.lengths)
            ).tolist()
            == expected
        )


def test_shared_passage_is_scanned_once_regardless_of_offset():
    cache = ChunkCache("code_point")
    passage = generate_text(1, 5000, "de")
    for seed in range(20):
        cache.count(
            pa.array(
                [
                    generate_text(100 + seed, seed) + passage,
                    passage + generate_text(200 + seed, 3),
                ]
            )
        )
    assert len(passage) < cache.scanned_bytes < 2 * len(passage)


@pytest.mark.parametrize(
    "change", [{"unit": "page"}, {"middle_mark": "<P>"}, {"prefix_mark": "aa"}]
)
def test_rejects_unknown_unit_and_ambiguous_sentinels(change):
    with pytest.raises(ValueError):
        InfillingConfig(**change)


def test_empty_table(spark, tmp_path):
    assert collect_rows(infilling_examples(spark, write_corpus(spark, tmp_path))) == []
