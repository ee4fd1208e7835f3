"""Tests for product quantization against a brute-force nearest-centroid search."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from parcelflow.llm.entry_bounds import CandidateLists, assign, centroid_drifts
from parcelflow.llm.queries import embedding_codes
from parcelflow.llm.vector_codes import QuantizationConfig, compress_vectors
from parcelflow.sources.files import get_checkpoint_folder
from tests.llm.support import (
    SCHEMAS,
    read_sample_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_by_key, create_df, collect_rows


def squared_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return ((points[:, None] - codebook) ** 2).sum(axis=2)


def reference_codes(rows: list[tuple]) -> list[dict]:
    valid_rows = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    ids, vectors, labels = zip(
        *sorted(valid_rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    )
    codes, errors, codebook_values = [], 0, []
    for points in np.split(np.array(vectors), 4, axis=1):
        codebook = points[:256].copy()
        for _ in range(4):
            nearest = squared_distances(points, codebook).argmin(axis=1)
            for centroid_id in set(nearest):
                codebook[centroid_id] = (
                    points[nearest == centroid_id].sum(axis=0)
                    // (nearest == centroid_id).sum()
                )
        codes.append(squared_distances(points, codebook).argmin(axis=1).tolist())
        errors += squared_distances(points, codebook).min(axis=1)
        codebook_values += codebook.ravel().tolist()
    label_errors = Counter()
    digest = sha256(",".join(map(str, codebook_values)).encode()).hexdigest()
    for label, error in zip(labels, errors.tolist()):
        label_errors[label] += error
    return [
        dict(
            vec_id=vec_id,
            code=bytes(code).hex(),
            error=error,
            label_error=label_errors[label],
            codebooks_sha256=digest,
        )
        for vec_id, code, error, label in zip(ids, zip(*codes), errors.tolist(), labels)
    ]


def test_sample_matches_brute_force(spark, sample_data):
    rows = [
        tuple(row.values())
        for row in read_sample_table(sample_data, "embeddings", "sf0.1")
    ]
    assert_same_rows(
        embedding_codes(spark, str(sample_data / "sf0.1")), reference_codes(rows)
    )


@pytest.mark.parametrize("count", [1, 900])
def test_ties_duplicates_and_edge_case_rows_match_brute_force(spark, tmp_path, count):
    grid = np.random.default_rng(1).integers(-9, 9, (count, 8)) / 1024 - 1e-5
    rows = [(i - 5, vector, i % 3 or None) for i, vector in enumerate(grid.tolist())]
    rows += [rows[0]] * 300 + [
        (None, [0.5] * 8, 1),
        (None, [-0.0] * 8, None),
        (3, [90_000.0] * 8, 7),
    ]
    rows += [
        (-9, None, 1),
        *(
            (-8, [invalid] + [0.0] * 7, 1)
            for invalid in (None, math.nan, math.inf, -math.inf)
        ),
    ]
    assert_same_rows(
        embedding_codes(spark, write_corpus(spark, tmp_path, embeddings=rows[::-1])),
        reference_codes(rows),
    )


@pytest.mark.parametrize(
    ("centre", "spread"), [(0, 3), (0, 300), (2**28, 3), (0, 2**28)]
)
def test_bounds_stay_valid_and_sorted_as_centroids_drift_and_candidate_lists_resize(
    centre, spread
):
    rng = np.random.default_rng(spread)
    points, codebook = (
        centre + rng.integers(-spread, spread, (count, 3)) for count in (500, 40)
    )
    candidates = CandidateLists.blank(500)
    drift = np.zeros(40)
    outcomes = set()
    for num_candidates in (4, 4, 9, 2, 1, 60, 8, 8, 8):
        (centroid_ids, bounds), errors, failed = assign(
            points, codebook, drift, candidates, num_candidates
        )
        sq_distances = squared_distances(points, codebook)
        assert (
            centroid_ids[:, 0].tolist() == sq_distances.argmin(axis=1).tolist()
            and (errors == sq_distances.min(axis=1)).all()
        )
        assert (np.diff(bounds) >= 0).all()
        remaining_distances = np.sqrt(sq_distances)
        for rank in range(num_candidates + 1):
            remaining_distances[np.arange(500), centroid_ids[:, rank]] = np.inf
            assert (bounds[:, rank] <= remaining_distances.min(axis=1)).all()
        outcomes |= set(
            np.where(
                failed == candidates.bounds.shape[1],
                "searched",
                np.where(failed, "verified", "kept"),
            )
        )
        new_codebook = codebook + rng.integers(-1, 2, codebook.shape) * (
            rng.random((40, 1)) < 0.3
        ) * (1 + spread // 20)
        candidates, codebook, drift = (
            CandidateLists(centroid_ids, bounds),
            new_codebook,
            centroid_drifts(codebook, new_codebook),
        )
    assert outcomes == {"searched", "verified", "kept"}


def test_converged_clusters_skip_full_search_use_few_candidates_and_leave_one_checkpoint(
    spark,
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 1, (16, 10))[np.arange(3000) % 16] + rng.normal(
        0, 0.01, (3000, 10)
    )
    embeddings_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["embeddings"], enumerate(vectors.tolist())),
        "code",
        "row",
        "bounds",
    )
    num_checkpoints = len(get_checkpoint_folder(spark).names())
    compressed = compress_vectors(
        embeddings_df.repartition(3), QuantizationConfig(parts=3, entries=16)
    )
    assert len(get_checkpoint_folder(spark).names()) == num_checkpoints + 1
    assert [stats.searched for stats in compressed.efforts] == [1, 0, 0, 0, 0]
    assert [stats.rivals for stats in compressed.efforts] == [8, 16, 2, 2, 2]
    for vec_id, (vector, *extras) in collect_by_key(
        compressed.restored(), "vec_id", "embedding", "row", "odd.name"
    ).items():
        assert np.abs(vector - vectors[vec_id]).max() < 0.06 and extras == ["extra"] * 2


def test_unencodable_vectors_are_retained_with_null_codes(spark):
    vectors = [[1.0] * 4, [2.0] * 4, [], [1.0] * 100_000, [1e30] * 4]
    compressed = compress_vectors(
        create_df(spark, SCHEMAS["embeddings"], enumerate(vectors))
    )
    encoded = {0: (bytes(4), 0, vectors[0]), 1: (bytes([1] * 4), 0, vectors[1])}
    unencodable = dict.fromkeys((2, 3, 4), (None, None, None))
    assert (
        collect_by_key(compressed.restored(), "vec_id", "code", "error", "embedding")
        == encoded | unencodable
    )


def test_tables_without_training_data(spark, tmp_path):
    assert collect_rows(embedding_codes(spark, write_corpus(spark, tmp_path))) == []
    assert (
        collect_rows(
            embedding_codes(
                spark, write_corpus(spark, tmp_path, embeddings=[(1, None, 1)])
            )
        )
        == []
    )
    empty_vector_result = embedding_codes(
        spark, write_corpus(spark, tmp_path, embeddings=[(1, [], 1)])
    )
    assert collect_by_key(empty_vector_result, "vec_id", "code", "error") == {
        1: ("00000000", 0)
    }


def test_rejects_codebook_too_large_for_one_byte_codes():
    with pytest.raises(ValueError, match="one byte"):
        QuantizationConfig(entries=257)
