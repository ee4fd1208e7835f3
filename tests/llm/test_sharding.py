"""Tests that consistent hashing balances shards, follows ring order and moves few rows when resharding."""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, deque
from itertools import takewhile

import pyarrow.parquet as pq
import pytest

from parcelflow.llm.queries import document_shards
from parcelflow.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, collect_rows


def get_shard_sizes(rows: list[dict], num_shards: int) -> list[int]:
    """Return the row count of each shard, asserting that its slots are contiguous from zero."""
    loads = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots
    return [loads[shard] for shard in range(num_shards)]


def test_sample_and_edge_case_texts_are_sharded_evenly_without_python_udfs(
    spark, sample_data, tmp_path
):
    texts = [
        *(row["text"] for row in read_sample_table(sample_data, "documents")),
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
    ]
    result = document_shards(
        spark, write_corpus(spark, tmp_path, documents=list(enumerate(texts)))
    )
    assert_native_plan(result)
    rows = collect_rows(result)
    assert set(get_shard_sizes(rows, 40)) == {25, 26}
    assert {
        row["doc_id"]: (row["size"], row["text_crc32"], row["law"], row["grown_shard"])
        for row in rows
    } == {
        doc_id: (len(data) + 16, zlib.crc32(data), "rows", None)
        for doc_id, data in enumerate((text or "").encode() for text in texts)
    }


@pytest.mark.parametrize(
    "ring", [HashRing(7, 3), HashRing(7, 3, slack=0.2), HashRing(7, 3, slack=10)]
)
def test_clockwise_probing_skips_only_full_shards(spark, ring):
    keyed_df = spark.range(1500).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS source", "xxhash64(source) AS at"
    )
    rows = collect_rows(assign_shards(keyed_df, ring, row_id="id", key="source"))
    (hashes, owners), loads, capacities = (
        zip(*ring.points(spark)),
        get_shard_sizes(rows, 7),
        ring.capacities(1500),
    )
    assert len(rows) == 1500 and all(
        load <= capacity for load, capacity in zip(loads, capacities)
    )
    for row in rows:
        start_vnode = bisect_left(hashes, row["at"])
        skipped_shards = takewhile(
            row["shard"].__ne__, owners[start_vnode:] + owners[:start_vnode]
        )
        assert all(loads[shard] == capacities[shard] for shard in skipped_shards)


def test_document_shards_matches_row_by_row_ring_traversal(spark, tmp_path):
    result = document_shards(
        spark, write_corpus(spark, tmp_path, documents=[(n, "") for n in range(3001)])
    )
    rows = collect_rows(result.selectExpr("shard", "xxhash64(doc_id) AS at"))
    (hashes, owners), free_capacity = zip(*HashRing(40).points(spark)), [76] + [75] * 39
    start_vnodes = [bisect_left(hashes, row["at"]) % len(hashes) for row in rows]
    # Rows between the same two virtual nodes are interchangeable, so identify each by its starting node only.
    pending = deque((start_vnode, start_vnode) for start_vnode in sorted(start_vnodes))
    expected = Counter()
    while pending:
        start_vnode, vnode = pending.popleft()
        if free_capacity[owners[vnode]]:
            free_capacity[owners[vnode]] -= 1
            expected[start_vnode, owners[vnode]] += 1
        else:
            pending.append((start_vnode, (vnode + 1) % len(owners)))
    assert Counter(zip(start_vnodes, (row["shard"] for row in rows))) == expected


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.09), (0.25, 0.035)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        collect_by_key(
            assign_shards(df, HashRing(num_shards, slack=slack)), "doc_id", "shard"
        )
        for num_shards in (40, 41)
    )
    assert sum(
        before[doc_id] != after[doc_id] for doc_id in before
    ) <= most_moved * len(before)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    df = create_df(spark, "doc_id long", zip([None] * 7 + [1] * 9 + [2]))
    result = collect_rows(
        assign_shards(
            with_conflicting_columns(
                df, "shard", "slot", "arc", "rank", "size", "row", "id"
            ),
            HashRing(4),
        )
    )
    assert get_shard_sizes(result, 4) == [5, 4, 4, 4]
    assert {
        row[name] for row in result for name in ("arc", "size", "row", "odd.name")
    } == {"extra"}


def test_skewed_id_assignments_are_independent_of_partitioning(spark):
    df = spark.range(4500).selectExpr(
        "nullif(id * sign(id % 3), 0) AS doc_id", "id AS salt"
    )
    first, second = (
        assign_shards(input_df, HashRing(9)) for input_df in (df, df.repartition(5))
    )
    assert_native_plan(first)
    assignments = collect_rows(first.orderBy("salt"))
    assert get_shard_sizes(assignments, 9) == [500] * 9 and [
        row["salt"] for row in assignments
    ] == list(range(4500))
    assert assignments == collect_rows(second.orderBy("salt"))


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), HashRing(3)),
        str(tmp_path / "out"),
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ] == list(range(100))


def test_empty_table(spark, tmp_path):
    assert collect_rows(document_shards(spark, write_corpus(spark, tmp_path))) == []
