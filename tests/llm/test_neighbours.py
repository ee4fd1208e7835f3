"""Tests for multi-index hashing and nearest neighbour search against brute-force Hamming and cosine baselines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from parcelflow.llm.hamming_index import CellPartitioner, MultiIndex, BinaryQuantizer
from parcelflow.llm.neighbours import (
    SearchConfig,
    VectorIndex,
    measure_recall,
    find_nearest_neighbours,
)
from parcelflow.llm.queries import embedding_neighbours
from tests.llm.support import read_sample_table, with_conflicting_columns, write_corpus
from tests.support import create_df, collect_rows

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    rows: list[dict], vectors: np.ndarray, query_ids: range
) -> float:
    """Assert that each query has five correctly ranked and scored neighbours, and return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert len(rows) == 5 * len(query_ids)
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        neighbours = sorted(
            (-row["score"], row["vec_id"], row["rank"])
            for row in rows
            if row["query_id"] == query_id
        )
        negated_scores, ids, ranks = map(list, zip(*neighbours))
        assert ranks == [1, 2, 3, 4, 5] and negated_scores == pytest.approx(
            -similarities[ids], abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-similarities, kind="stable")[:5]))
    return hits / len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, sample_data, scale):
    embedding_rows = sorted(
        read_sample_table(sample_data, "embeddings", scale),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in embedding_rows])
    rows = collect_rows(embedding_neighbours(spark, str(sample_data / scale)))
    assert validate_and_compute_recall(rows, vectors, range(0, len(vectors), 50)) >= 0.9


def test_sharded_search_handles_duplicate_vectors_and_dense_cluster(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 24))
    vectors[::3], vectors[1::3] = vectors[0], vectors[1] + 0.02 * vectors[1::3]
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    config = SearchConfig(shard_rows=100, sample_rows=200)
    rows = collect_rows(
        find_nearest_neighbours(df.where("vec_id % 7 = 0"), df, 5, config)
    )
    assert validate_and_compute_recall(rows, vectors, range(0, 900, 7)) >= 0.99
    assert sorted(row["vec_id"] for row in rows if row["query_id"] == 21) == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_measure_recall_matches_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 32))
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    low_recall_config = SearchConfig(substrings=4, substring_bits=8, margin=0)
    queries = df.where("vec_id < 30")
    recall = validate_and_compute_recall(
        collect_rows(find_nearest_neighbours(queries, df, 5, low_recall_config)),
        vectors,
        range(30),
    )
    assert recall < 0.9 and measure_recall(
        queries, df, 5, low_recall_config
    ) == pytest.approx(recall)


@pytest.mark.parametrize(
    ("length", "substring_bits", "margin"), [(72, 8, 0), (72, 6, 5), (20, 10, 40)]
)
def test_probing_retrieves_all_codes_within_radius(length, substring_bits, margin):
    codes, queries = np.split(
        np.random.default_rng(3).random((540, length)) < 0.5, [500]
    )
    distances = (queries[:, None] != codes).sum(axis=2)
    radii = np.sort(distances, axis=1)[:, 2] + margin
    index = MultiIndex(codes, substring_bits)
    for max_radii in (np.full(len(queries), length), np.arange(len(queries))):
        assert np.array_equal(
            index.search(queries, 3, margin, max_radii),
            distances <= np.minimum(radii, max_radii)[:, None],
        )


@pytest.mark.parametrize("noise", [0.0, 0.04, 0.15, 0.5])
def test_pruning_keeps_cells_with_codes_within_global_radius(noise):
    rng = np.random.default_rng(5)
    codes = (rng.random((20, 96)) < 0.5)[rng.integers(20, size=2000)] ^ (
        rng.random((2000, 96)) < noise
    )
    partitioner = CellPartitioner.fit(codes[:300], 40)
    queries = codes[-100:]
    cell_ids, centroid_distances = partitioner.homes(codes)
    cell_radii = np.array(
        [centroid_distances[cell_ids == cell].max() for cell in range(len(partitioner))]
    )
    distances = (queries[:, None] != codes).sum(axis=2)
    max_radii = partitioner.reach(queries, 6, 4)
    probed = partitioner.within(queries, max_radii, cell_radii)[:, cell_ids]
    assert (max_radii >= np.sort(distances, axis=1)[:, 5] + 4).all() and probed[
        distances <= max_radii[:, None]
    ].all()
    assert noise > 0.04 or probed.mean() < 0.1


@pytest.mark.parametrize("clusters", [8, 32])
def test_shards_probed_per_query_stay_bounded_as_cluster_count_grows(spark, clusters):
    rng = np.random.default_rng(6)
    num_vectors = 100 * clusters
    vectors = rng.normal(size=(clusters, 48)).repeat(100, axis=0) + 0.2 * rng.normal(
        size=(num_vectors, 48)
    )
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = VectorIndex.build(df, SearchConfig(shard_rows=100))
    queries = df.where("vec_id % 50 = 0")
    assert (
        validate_and_compute_recall(
            collect_rows(index.nearest(queries, 5)), vectors, range(0, num_vectors, 50)
        )
        >= 0.99
    )
    avg_shards, max_reranked = (
        index.effort(queries, 5).selectExpr("avg(shards)", "max(reranked)").first()
    )
    assert avg_shards <= 3 and 5 <= max_reranked < 100


def test_oversized_vectors_are_fully_scored_without_increasing_index_dimension(spark):
    short_vectors = np.random.default_rng(7).normal(size=(4, 8))
    long_vector = np.random.default_rng(8).normal(size=200_000)
    rows = [
        long_vector.tolist(),
        long_vector[:150_000].tolist(),
        *short_vectors.tolist(),
    ]
    df = create_df(spark, SCHEMA, enumerate(rows))
    index = VectorIndex.build(df)
    padded = np.array([np.pad(row, (0, len(long_vector) - len(row))) for row in rows])
    assert len(index.rotation.centre) == 8
    assert (
        validate_and_compute_recall(
            collect_rows(index.nearest(df, 5)), padded, range(6)
        )
        == 1
    )


def test_learned_rotation_reduces_quantization_error():
    sample = np.random.default_rng(4).normal(size=(300, 16)) * np.arange(1, 17)
    untrained, trained = (
        BinaryQuantizer.fit(sample, 16, iterations) for iterations in (0, 20)
    )
    assert np.allclose(trained.planes.T @ trained.planes, np.eye(16))
    assert (
        np.abs(sample @ trained.planes).sum() > np.abs(sample @ untrained.planes).sum()
    )


def test_handles_invalid_vectors_ties_duplicates_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (1, [-3.0, 4.0]),
        (1, [-3.0, 4.0]),
    ]
    df = create_df(
        spark,
        SCHEMA,
        [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)],
    )
    df = with_conflicting_columns(df, "score", "rank", "shard", "block", "query_id")
    result = find_nearest_neighbours(df.where("vec_id = 0 OR vec_id >= 10"), df, 5)
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]


def test_skewed_id_is_deduplicated_to_first_vector(spark):
    skewed_rows = [(1, [1.0, float(n % 500)]) for n in range(3000)]
    df = create_df(spark, SCHEMA, [(0, [1.0, 0.0]), *skewed_rows, (2, [0.0, 1.0])])
    result = find_nearest_neighbours(
        df.where("vec_id < 2"), df, 5, SearchConfig(shard_rows=500)
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, 0.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, 0.0),
    ]


@pytest.mark.parametrize(
    "embeddings", [[], [(0, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]]
)
def test_result_is_empty_without_queries_or_candidates(spark, tmp_path, embeddings):
    result = embedding_neighbours(
        spark, write_corpus(spark, tmp_path, embeddings=embeddings)
    )
    assert (
        result.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert collect_rows(result) == []
