"""Assign integer points to their nearest codebook entry using the adaptive bounds of Drake and Hamerly (2012).

Each point tracks its assigned entry, the ``b`` next-closest candidates with a lower bound on each distance, and one
outer bound for all remaining entries. When entries move, the bounds are lowered using the triangle inequality. A bound
fails when it no longer exceeds the distance to the assigned entry. Distances are recomputed only for candidates whose
bound fails, and the full codebook is searched only if the outer bound fails too.

Bounds are floats that are always rounded down and used only for pruning. The remaining candidates are compared by
exact integer distance, with ties going to the lower index, so the result matches a brute-force search.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 1e-12
_PRUNED_DISTANCE = np.iinfo(np.int64).max


class CandidateLists(NamedTuple):
    """Candidate entries and their lower bounds, with one row per point.

    ``entries`` holds the assigned entry followed by the candidates. ``bounds`` holds the candidates' bounds in
    ascending order, followed by the outer bound.
    """

    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def blank(cls, num_points: int) -> CandidateLists:
        """Create initial lists whose bounds prune nothing."""
        return cls(
            np.zeros((num_points, 1), np.uint8), np.zeros((num_points, 1), np.float32)
        )

    def resized(self, num_candidates: int) -> CandidateLists:
        """Truncate or pad the lists. The first dropped bound becomes the outer bound; padding reuses the outer bound."""
        indices = np.minimum(np.arange(num_candidates + 1), self.entries.shape[1] - 1)
        return CandidateLists(self.entries[:, indices], self.bounds[:, indices])


class Assignment(NamedTuple):
    """The updated candidate lists, each point's squared distance to its entry, and its number of failed bounds."""

    shortlists: CandidateLists
    errors: np.ndarray
    failed: np.ndarray


def centroid_drifts(old_centroids: np.ndarray, new_centroids: np.ndarray) -> np.ndarray:
    """Return the distance each centroid has moved, rounded up."""
    return np.sqrt(_squared_norms(new_centroids - old_centroids)) * (
        1 + _ROUNDING_TOLERANCE
    )


def assign(
    points: np.ndarray,
    codebook: np.ndarray,
    drift: np.ndarray,
    previous: CandidateLists,
    num_candidates: int,
) -> Assignment:
    """Find each point's nearest entry and ``num_candidates`` alternatives. ``previous`` predates the ``drift``."""
    bounds = _update_lower_bounds(previous, drift)
    errors = _squared_norms(points - codebook[previous.entries[:, 0]])
    num_failed = (bounds <= np.sqrt(errors)[:, None] * (1 + _ROUNDING_TOLERANCE)).sum(
        axis=1
    )
    needs_search = num_failed == bounds.shape[1]

    entries = previous.entries.copy()
    recheck_rows = np.flatnonzero((num_failed > 0) & ~needs_search)
    verify_mask = np.arange(entries.shape[1]) <= num_failed[recheck_rows, None]
    aligned_bounds = np.roll(bounds[recheck_rows], 1, axis=1)
    (entries[recheck_rows], verified_bounds), errors[recheck_rows] = _verify_candidates(
        points[recheck_rows],
        codebook,
        entries[recheck_rows],
        aligned_bounds,
        verify_mask,
    )
    bounds[recheck_rows] = np.minimum(verified_bounds, bounds[recheck_rows, -1:])

    entries, bounds = CandidateLists(entries, bounds).resized(num_candidates)
    (entries[needs_search], bounds[needs_search]), errors[needs_search] = _full_search(
        points[needs_search], codebook, num_candidates
    )
    return Assignment(
        CandidateLists(entries, np.nextafter(bounds.astype(np.float32), np.float32(0))),
        errors,
        num_failed,
    )


def _update_lower_bounds(previous: CandidateLists, drift: np.ndarray) -> np.ndarray:
    """Lower the bounds by the drift. They stay non-decreasing, so each also holds for all later candidates."""
    bound_drifts = np.column_stack(
        (drift[previous.entries[:, 1:]], np.full(len(previous.bounds), drift.max()))
    )
    return np.minimum.accumulate((previous.bounds - bound_drifts)[:, ::-1], axis=1)[
        :, ::-1
    ].clip(min=0)


def _full_search(
    points: np.ndarray, codebook: np.ndarray, num_candidates: int
) -> tuple[CandidateLists, np.ndarray]:
    """Estimate all distances with one matrix product, then verify those within rounding error of the minimum."""
    left = points.astype(float)
    right = codebook.astype(float)
    point_sq_norms = _squared_norms(left)[:, None]
    entry_sq_norms = _squared_norms(right)
    estimates = left @ (-2 * right.T)
    tolerance = (
        (point_sq_norms + entry_sq_norms.max() + 1)
        * (points.shape[1] + 1)
        * _ROUNDING_TOLERANCE
    )
    estimates += entry_sq_norms
    estimates += point_sq_norms
    # Pack the entry index into each estimate's low byte so one sort orders both. The error is well within tolerance.
    bits = np.abs(estimates, out=estimates).view(np.int64)
    bits &= ~0xFF
    bits |= np.arange(len(codebook))
    bits.sort(axis=1)
    verify_mask = estimates <= estimates[:, :1] + 2 * tolerance
    top_k = min(max(num_candidates + 1, verify_mask.any(axis=0).sum()), len(codebook))
    lower_bounds = np.column_stack(
        (
            np.sqrt((estimates[:, : top_k + 1] - tolerance).clip(min=0)),
            np.full(len(points), np.inf),
        )
    )
    verified, errors = _verify_candidates(
        points,
        codebook,
        bits[:, :top_k] & 0xFF,
        lower_bounds[:, :top_k],
        verify_mask[:, :top_k],
    )
    return (
        CandidateLists(
            verified.entries, np.minimum(verified.bounds, lower_bounds[:, top_k, None])
        ).resized(num_candidates),
        errors,
    )


def _verify_candidates(
    points: np.ndarray,
    codebook: np.ndarray,
    entries: np.ndarray,
    bounds: np.ndarray,
    verify_mask: np.ndarray,
) -> tuple[CandidateLists, np.ndarray]:
    """Compute exact integer distances for the masked entries. Put the nearest first and sort the rest by bound."""
    sq_distances = np.full(entries.shape, _PRUNED_DISTANCE)
    sq_distances[verify_mask] = _squared_norms(
        points[np.nonzero(verify_mask)[0]] - codebook[entries[verify_mask]]
    )
    errors = sq_distances.min(axis=1)
    nearest = np.where(
        sq_distances == errors[:, None], entries, np.int64(len(codebook))
    ).argmin(axis=1)
    bounds[verify_mask] = np.sqrt(sq_distances[verify_mask])
    bounds[np.arange(len(points)), nearest] = -1
    order = bounds.argsort(axis=1)
    sorted_bounds = np.column_stack(
        (np.take_along_axis(bounds, order[:, 1:], 1), np.full(len(points), np.inf))
    )
    return CandidateLists(np.take_along_axis(entries, order, 1), sorted_bounds), errors


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)
