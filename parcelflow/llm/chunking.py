"""Count text units and locate the n-th one using content-defined chunking with cached chunk summaries.

A rolling hash of the last few bytes determines chunk boundaries, so a passage is chunked the same way at any offset. A
task scans a chunk on a cache miss. The summary stores the number of units that start inside the chunk, plus its first
and last bytes, which determine whether a unit starts at a boundary. Prefix sums locate the chunk that holds a split.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

_WINDOW_BYTES = 16
_MEAN_CHUNK_BYTES = 256
_MEMO_BYTES = 4 << 20
_GEAR_TABLE = np.random.default_rng(0).integers(1 << 16, size=256, dtype=np.uint16)
_SUMMARY_DTYPE = np.dtype(
    [("inner_starts", np.int64), ("first_byte", np.uint8), ("last_byte", np.uint8)]
)


def _is_space(byte: np.ndarray) -> np.ndarray:
    return (byte == 0x20) | ((byte >= 0x09) & (byte <= 0x0D))


# One predicate per unit type: whether a unit starts at a UTF-8 byte, given the previous byte. A word includes its
# trailing whitespace, and a line includes its newline.
UNITS = {
    "code_point": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _is_space(prev_byte) & ~_is_space(byte),
    "line": lambda prev_byte, byte: prev_byte == 0x0A,
}


def find_chunk_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets for concatenated texts, splitting at text boundaries and where the gear hash is small."""
    hashes, span = _GEAR_TABLE[data], 1
    while span < _WINDOW_BYTES:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    ends = np.flatnonzero(hashes < (1 << 16) // _MEAN_CHUNK_BYTES) + 1
    # Enforce a minimum gap, or a short repeating pattern could create a boundary at every repetition.
    return np.union1d(ends[np.diff(ends, prepend=0) >= _WINDOW_BYTES], text_offsets)


class ChunkedTexts(NamedTuple):
    """Chunked texts: chunk offsets (``bounds``) into ``data``, cumulative unit counts, and each text's first chunk."""

    unit: str
    data: np.ndarray
    bounds: np.ndarray
    units_before: np.ndarray
    starts_at_seam: np.ndarray
    first_chunks: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.units_before[self.first_chunks])

    def bytes_before(self, units: np.ndarray) -> np.ndarray:
        """Return the byte length of the first ``units`` units of each text, scanning at most one chunk per text."""
        text_offsets = self.bounds[self.first_chunks]
        split_rows = np.flatnonzero(units < self.lengths)
        target_units = (
            self.units_before[self.first_chunks[split_rows]] + units[split_rows]
        )
        chunk_indices = (
            np.searchsorted(self.units_before, target_units, side="right") - 1
        )
        sizes = self.bounds[chunk_indices + 1] - self.bounds[chunk_indices]
        byte_indices = concat_ranges(self.bounds[chunk_indices], sizes)
        chunk_starts = lengths_to_offsets(sizes)[:-1]
        is_unit_start = _inner_unit_starts(
            self.unit, self.data[byte_indices], chunk_starts
        )
        is_unit_start[chunk_starts] = self.starts_at_seam[chunk_indices]
        unit_starts = np.flatnonzero(is_unit_start)
        split_offsets = text_offsets[1:].copy()
        split_offsets[split_rows] = byte_indices[
            unit_starts[
                np.searchsorted(unit_starts, chunk_starts)
                + target_units
                - self.units_before[chunk_indices]
            ]
        ]
        return split_offsets - text_offsets[:-1]


class ChunkCache:
    """Counts the units in one task's texts, using a size-bounded cache of chunk summaries.

    Lookups compare the full chunk content, so a hash collision cannot return the wrong summary. When the cache is
    full, the least frequently used chunks are evicted.
    """

    def __init__(self, unit: str) -> None:
        self.scanned_bytes = 0
        self._unit = unit
        self._chunks = pa.array([], pa.large_binary())
        self._summaries = np.empty(0, _SUMMARY_DTYPE)
        self._uses = np.empty(0, np.int64)

    def count(self, texts: pa.Array) -> ChunkedTexts:
        """Chunk non-null texts and combine the chunk summaries into unit counts."""
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = find_chunk_boundaries(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        first_chunks = np.searchsorted(chunk_offsets, text_offsets)
        chunk_ids = chunks.indices.to_numpy()
        summaries = self._recall(chunks.dictionary, np.bincount(chunk_ids))[chunk_ids]
        starts_at_boundary = UNITS[self._unit](
            np.roll(summaries["last_byte"], 1), summaries["first_byte"]
        )
        starts_at_boundary[first_chunks[first_chunks < len(chunks)]] = True
        units_before = lengths_to_offsets(
            summaries["inner_starts"] + starts_at_boundary
        )
        return ChunkedTexts(
            self._unit,
            data,
            chunk_offsets,
            units_before,
            starts_at_boundary,
            first_chunks,
        )

    def _recall(self, unique_chunks: pa.Array, counts: np.ndarray) -> np.ndarray:
        cache_indices = (
            pc.index_in(unique_chunks, self._chunks).fill_null(-1).to_numpy()
        )
        is_cached = cache_indices >= 0
        summaries = np.empty(len(unique_chunks), _SUMMARY_DTYPE)
        new_chunks = unique_chunks.filter(~is_cached)
        summaries[is_cached], summaries[~is_cached] = self._summaries[
            cache_indices[is_cached]
        ], self._summarize(new_chunks)
        self._uses[cache_indices[is_cached]] += counts[is_cached]
        self._remember(new_chunks, summaries[~is_cached], counts[~is_cached])
        return summaries

    def _summarize(self, chunks: pa.Array) -> np.ndarray:
        (data, offsets), summaries = flatten_bytes(chunks), np.empty(
            len(chunks), _SUMMARY_DTYPE
        )
        chunk_starts = offsets[:-1]
        summaries["inner_starts"] = np.add.reduceat(
            _inner_unit_starts(self._unit, data, chunk_starts),
            chunk_starts,
            dtype=np.int64,
        )
        summaries["first_byte"], summaries["last_byte"] = (
            data[chunk_starts],
            data[offsets[1:] - 1],
        )
        self.scanned_bytes += len(data)
        return summaries

    def _remember(
        self, chunks: pa.Array, summaries: np.ndarray, counts: np.ndarray
    ) -> None:
        chunks = pa.concat_arrays([chunks, self._chunks])
        counts = np.concatenate((counts, self._uses))
        ranking = np.argsort(-counts, kind="stable")
        sizes = (
            pc.binary_length(chunks).to_numpy()
            + _SUMMARY_DTYPE.itemsize
            + 2 * counts.itemsize
        )
        retained_indices = ranking[sizes[ranking].cumsum() <= _MEMO_BYTES]
        self._chunks, self._uses = (
            chunks.take(retained_indices),
            counts[retained_indices],
        )
        self._summaries = np.concatenate((summaries, self._summaries))[retained_indices]


def _inner_unit_starts(
    unit: str, data: np.ndarray, chunk_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of unit starts in concatenated chunks, excluding each chunk's first byte."""
    is_unit_start = UNITS[unit](np.roll(data, 1), data)
    is_unit_start[chunk_starts] = False
    return is_unit_start
