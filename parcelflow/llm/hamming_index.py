"""Binary quantization of vectors, partitioning of similar codes into cells, and per-task multi-index Hamming search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from parcelflow.llm.batches import lengths_to_offsets, concat_ranges

_UNSEEN = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class BinaryQuantizer:
    """Encodes unit vectors as binary codes, with one sign bit per learned hyperplane through ``centre``."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_bits: int, iterations: int = 20, seed: int = 0
    ) -> BinaryQuantizer:
        """Fit by iterative quantization (Gong and Lazebnik, 2011), rotating the vectors toward hypercube vertices.

        Alternates between updating the signs and the rotation. ``num_bits`` may be above or below the dimension.
        """
        centre = sample.mean(axis=0)
        centred = sample - centre
        random_projection = np.random.default_rng(seed).normal(
            size=(sample.shape[1], num_bits)
        )
        planes = _nearest_orthogonal(random_projection)
        for _ in range(iterations):
            # Adding the previous planes preserves the directions in which a small sample has no variance.
            planes = _nearest_orthogonal(centred.T @ np.sign(centred @ planes) + planes)
        return cls(centre, planes)

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of bits per unit vector."""
        return (vectors - self.centre) @ self.planes > 0


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions codes by nearest pivot. The ``pivots`` are chosen from the ``sampled`` codes of indexed rows."""

    pivots: np.ndarray
    sampled: np.ndarray

    @classmethod
    def fit(cls, bits: np.ndarray, max_cells: int) -> CellPartitioner:
        """Choose pivots by farthest-first traversal (Gonzalez, 1985), so that small clusters also get a pivot.

        Cells are numbered along a greedy nearest-neighbour tour of the pivots, which keeps a cluster's cells adjacent.
        """
        sampled = _words(bits)
        pivot_indices = []
        min_distances = np.full(len(bits), bits.shape[1])
        while len(pivot_indices) < max_cells and min_distances.any():
            pivot_indices.append(min_distances.argmax())
            min_distances = np.minimum(
                min_distances,
                _hamming_distances(sampled[:, pivot_indices[-1:]], sampled)[0],
            )
        pivots, tour = sampled[:, pivot_indices], [0]
        pivot_distances = _hamming_distances(pivots, pivots).astype(float)
        while len(tour) < len(pivot_indices):
            pivot_distances[:, tour[-1]] = np.inf
            tour.append(pivot_distances[tour[-1]].argmin())
        return cls(pivots[:, tour], sampled)

    def __len__(self) -> int:
        return self.pivots.shape[1]

    def homes(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each code's cell and its distance to that cell's pivot."""
        distances = _hamming_distances(_words(bits), self.pivots)
        return distances.argmin(axis=1), distances.min(axis=1)

    def reach(self, bits: np.ndarray, k: int, margin: int) -> np.ndarray:
        """Return each query's search radius over the sampled codes, an upper bound on its radius over all codes."""
        if k > self.sampled.shape[1]:
            return np.full(len(bits), bits.shape[1])
        distances = np.partition(
            _hamming_distances(_words(bits), self.sampled), k - 1, axis=1
        )
        return np.minimum(distances[:, k - 1].astype(int) + margin, bits.shape[1])

    def within(
        self, bits: np.ndarray, max_radii: np.ndarray, cell_radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the cells that may hold a code within each query's radius, by the triangle inequality.

        A cell's codes lie within the cell radius of its pivot, and are at least as close to it as to the query's pivot.
        """
        distances = _hamming_distances(_words(bits), self.pivots)
        max_radii = max_radii[:, None]
        return (distances - cell_radii <= max_radii) & (
            distances - distances.min(axis=1, keepdims=True) <= 2 * max_radii
        )


class MultiIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012): one hash table for each substring of the codes.

    Step ``s`` of a search probes table ``s % tables`` with ``s // tables`` bits flipped. By the pigeonhole principle,
    any code not found by the end of step ``s`` has a Hamming distance greater than ``s``.
    """

    def __init__(self, bits: np.ndarray, substring_bits: int) -> None:
        self._substring_bits = substring_bits
        self._size = len(bits)
        self._words = _words(bits)
        keys = self._keys(bits)
        self._rows = np.argsort(keys, axis=1)
        self._bounds = [
            lengths_to_offsets(np.bincount(table_keys, minlength=1 << substring_bits))
            for table_keys in keys
        ]
        self._flipped_bits = np.bitwise_count(np.arange(1 << substring_bits))

    def search(
        self, bits: np.ndarray, k: int, margin: int, max_radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the codes at most ``margin`` bits beyond each query's k-th nearest, up to ``max_radii``."""
        keys = self._keys(bits)
        words = _words(bits)
        num_bits = bits.shape[1]
        distances = np.full((len(bits), self._size), _UNSEEN, np.uint16)
        histograms = np.zeros((len(bits), num_bits + 1), np.int64)
        radii = max_radii
        for step in range(num_bits + 1):
            if step > radii.max():
                break
            query, row = self._probe(keys, np.flatnonzero(radii >= step), step)
            unseen = distances[query, row] == _UNSEEN
            query, row = query[unseen], row[unseen]
            new_distances = sum(
                np.bitwise_count(a[query] ^ b[row]).astype(np.uint16)
                for a, b in zip(words, self._words)
            )
            distances[query, row] = new_distances
            np.add.at(histograms.ravel(), query * (num_bits + 1) + new_distances, 1)
            radii = np.minimum(
                (histograms.cumsum(axis=1) < k).sum(axis=1) + margin, max_radii
            )
        return distances <= radii[:, None]

    def _probe(
        self, keys: np.ndarray, queries: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        num_flips, table = divmod(step, len(keys))
        buckets = keys[table, queries, None] ^ np.flatnonzero(
            self._flipped_bits == num_flips
        )
        starts = self._bounds[table][buckets]
        sizes = self._bounds[table][buckets + 1] - starts
        return (
            np.repeat(queries, sizes.sum(axis=1)),
            self._rows[table][concat_ranges(starts.ravel(), sizes.ravel())],
        )

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        return (
            bits.reshape(len(bits), -1, self._substring_bits)
            @ (1 << np.arange(self._substring_bits))
        ).T


def _words(bits: np.ndarray) -> np.ndarray:
    """Pack the codes into 64-bit words, with shape (word, code)."""
    padded = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1).view(np.uint64).T)


def _hamming_distances(words: np.ndarray, other_words: np.ndarray) -> np.ndarray:
    """Return pairwise Hamming distances between the codes in ``words`` (rows) and ``other_words`` (columns)."""
    return sum(
        np.bitwise_count(a[:, None] ^ b).astype(np.int16)
        for a, b in zip(words, other_words)
    )


def _nearest_orthogonal(matrix: np.ndarray) -> np.ndarray:
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt
