"""Tests for SimHash near-duplicate components against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from parcelflow.llm.components import connected_components
from parcelflow.llm.queries import near_duplicate_components
from parcelflow.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    get_initial_plan,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_by_key, create_df, collect_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def is_within_hamming_distance(a: int, b: int, max_distance: int = 4) -> bool:
    return ((a ^ b) % 2**64).bit_count() <= max_distance


def test_sample_and_edge_case_components_match_brute_force(
    spark, sample_data, tmp_path
):
    long_text = generate_text(1, 20_000)
    sample = [
        row["text"] for row in read_sample_table(sample_data, "documents", "sf0.001")
    ]
    texts = dict(
        enumerate(
            [
                *sample,
                *EDGE_CASE_TEXTS,
                "ONE\ttwo",
                long_text,
                long_text + " with one more line",
            ],
            -50,
        )
    )
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    pairs = [
        (a, b)
        for a, b in combinations(texts, 2)
        if is_within_hamming_distance(fingerprints[a], fingerprints[b])
    ]
    expected = find_connected_components(list(texts), pairs)
    result = near_duplicate_components(
        spark, write_corpus(spark, tmp_path, documents=list(texts.items()))
    )
    assert collect_by_key(result, "doc_id", "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:016x}", expected[doc_id]) for doc_id in texts
    }


@pytest.mark.parametrize(
    "settings",
    [
        SimHashConfig(tile_size=16),
        SimHashConfig(blocks=5),
        SimHashConfig(max_distance=2, blocks=7),
    ],
)
def test_skewed_buckets_preserve_connectivity(spark, settings):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(num_bits), 5))
        for num_bits in (14, 63)
        for _ in range(300)
    ]
    fingerprints = sorted(
        {rng.choice(centres) ^ mask ^ rng.choice([0, -(2**63)]) for mask in flip_masks}
    )
    edges = [
        tuple(edge)
        for edge in find_near_duplicate_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)), settings
        ).collect()
    ]
    pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if is_within_hamming_distance(*pair, settings.max_distance)
    ]
    assert pairs and find_connected_components(
        fingerprints, edges
    ) == find_connected_components(fingerprints, pairs)


@pytest.mark.parametrize("distinct", [10**6, 10**8, 10**9, 10**10, 10**11, 10**12])
def test_bucket_keys_widen_with_corpus_size_and_cover_all_near_duplicate_pairs(
    distinct,
):
    masks = [mask % 2**64 for mask in SimHashConfig().masks(distinct)]
    rng = random.Random(distinct)
    assert (
        sum(distinct / 2 ** mask.bit_count() for mask in masks)
        <= SimHashConfig().chance_meetings
        and len(masks) <= 210
    )
    for _ in range(500):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & differing_bits for mask in masks)


@pytest.mark.parametrize("distinct", [4000, 40_000, 400_000])
def test_comparisons_per_fingerprint_stay_bounded_as_corpus_grows(distinct):
    fingerprints = np.random.default_rng(distinct).integers(-(2**63), 2**63, distinct)
    masks = SimHashConfig(blocks=5, chance_meetings=8).masks(distinct)
    bucket_sizes = np.concatenate(
        [np.unique(fingerprints & mask, return_counts=True)[1] for mask in masks]
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / distinct <= 8


def test_widened_bucket_keys_find_all_edges(spark):
    rng = random.Random(6)
    settings = SimHashConfig(blocks=5, chance_meetings=1)
    originals = [rng.getrandbits(63) for _ in range(5000)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(63), 4)))
        for value in originals
    ]
    fingerprints = [value for pair in pairs for value in pair]
    assert len(settings.masks(len(fingerprints))) > len(settings.masks(0))
    edges = find_near_duplicate_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), settings
    ).collect()
    assert set(map(frozenset, edges)) == set(map(frozenset, pairs))


def test_clique_produces_far_fewer_edges_than_pairs(spark):
    fingerprints = [(1 << a) | (1 << b) for a, b in combinations(range(40), 2)]
    assert find_near_duplicate_edges(
        create_df(spark, "fingerprint long", zip(fingerprints)), SimHashConfig()
    ).count() <= 16 * len(fingerprints)


def test_path_and_star_graphs_are_connected_across_tasks(spark):
    nodes = random.Random(4).sample(range(-5000, 5000), 900)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], leaf) for leaf in nodes[401:800]),
    ]
    edges += zip(nodes[800::2], nodes[801::2])
    component_by_node = collect_by_key(
        connected_components(
            create_df(spark, "a long, b long", edges), links_per_task=150
        ),
        "node",
        "component",
    )
    assert find_connected_components(
        nodes, list(component_by_node.items())
    ) == find_connected_components(nodes, edges)
    assert len(set(component_by_node.values())) == 52


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (9, text),
        (None, other_text),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows),
        "fingerprint",
        "component_id",
        "row",
        "copy",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_key(deduplicated_df, "doc_id", "text") == {
        3: text + " more",
        None: other_text,
        5: None,
    }


def test_keeps_distinct_texts_with_null_or_duplicate_ids(spark):
    unique_rows = [
        (doc_id, generate_text(seed, 50))
        for seed, doc_id in enumerate([None, None, 1, 1, 2])
    ]
    duplicates = [
        *unique_rows[:3] * 400,
        (None, unique_rows[4][1]),
        (8, unique_rows[2][1]),
    ]
    deduplicated_df = drop_near_duplicates(
        create_df(spark, "doc_id long, text string", unique_rows + duplicates)
    )
    assert "row_number(), 1, Partial" in get_initial_plan(deduplicated_df)
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == sorted(
        unique_rows, key=str
    )


def test_empty_table(spark, tmp_path):
    assert (
        collect_rows(near_duplicate_components(spark, write_corpus(spark, tmp_path)))
        == []
    )
