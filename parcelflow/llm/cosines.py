"""Exact cosine similarity between variable-length vectors within one task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from parcelflow.llm.batches import flatten_lists, parent_indices, concat_ranges


class Vectors(NamedTuple):
    """Vectors as a fixed-width ``heads`` matrix. Overflow goes in ``tails``, so a long vector does not widen it."""

    heads: np.ndarray
    tails: dict[int, np.ndarray]
    norms: np.ndarray

    @classmethod
    def of(cls, embeddings: pa.Array, width: int) -> Vectors:
        """Load non-zero vectors as doubles, each scaled by a power of two, which is exact and keeps squares in range."""
        values, offsets = flatten_lists(embeddings)
        values, lengths = values.astype(float), np.diff(offsets)
        rows = parent_indices(lengths)
        cols = concat_ranges(0, lengths)
        values = np.ldexp(
            values,
            -np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1][rows],
        )
        heads = np.zeros((len(lengths), width))
        in_head = cols < width
        heads[rows[in_head], cols[in_head]] = values[in_head]
        tails = {
            row: values[offsets[row] + width : offsets[row + 1]]
            for row in np.flatnonzero(lengths > width).tolist()
        }
        tail_sq_norms = np.bincount(
            rows[~in_head], np.square(values[~in_head]), len(lengths)
        )
        return cls(heads, tails, np.sqrt(np.square(heads).sum(axis=1) + tail_sq_norms))

    def directions(self) -> np.ndarray:
        """Return normalized vectors. Each tail is added cyclically to its head, which preserves cosines on average."""
        projected = self.heads.copy()
        for row, tail in self.tails.items():
            np.add.at(projected[row], np.arange(len(tail)) % projected.shape[1], tail)
        return projected / self.norms[:, None]

    def cosines(self, rows: np.ndarray, others: Vectors, other_row: int) -> np.ndarray:
        """Return the cosine similarity between each of ``rows`` and the vector at ``other_row`` in ``others``."""
        # Unlike a matrix product, this sum gives bit-identical scores for equal vectors.
        dot_products = (self.heads[rows] * others.heads[other_row]).sum(axis=1)
        if other_row in others.tails:
            for i in np.flatnonzero(np.isin(rows, list(self.tails))):
                tail = self.tails[rows[i]]
                other_tail = others.tails[other_row]
                dot_products[i] += (
                    tail[: len(other_tail)] * other_tail[: len(tail)]
                ).sum()
        return dot_products / (self.norms[rows] * others.norms[other_row])
