"""Vectorized application of byte-pair encoding (BPE) merge rules to batches of words."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

REMOVED_TOKEN = -1
_NO_RULE = np.iinfo(np.uint32).max
_SHORT_WORD_LENGTH = 128


@dataclass(frozen=True)
class MergeRules:
    """BPE rules by rank. Rule ``r`` merges ``pairs[r]``, packed as ``left << 32 | right``, into ``joined[r]``."""

    pairs: np.ndarray
    joined: np.ndarray

    def apply(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place to the given word ranges of ``tokens``, lowest rank first and leftmost on ties.

        Each resulting token id is stored at the position of its first byte; its other positions hold ``REMOVED_TOKEN``.
        """
        is_short = lengths <= _SHORT_WORD_LENGTH
        self._merge_short(tokens, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            tokens[start : start + length] = self._merge_long(
                tokens[start : start + length].tolist()
            )

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words as a batch, with one contiguous row of token offsets and adjacent-pair ranks per word.

        Each merge shortens a row by one. Processing starts with the longest words and adds shorter ones once the rows
        shrink to their length, so words with the same token count are always merged in the same step.
        """
        max_length = lengths.max(initial=0)
        offsets = np.empty((0, max_length), np.int64)
        ranks = np.empty((0, max_length), np.uint32)
        for width in range(max_length, 1, -1):
            new_offsets = starts[lengths == width, None] + np.arange(width)
            new_ranks = np.full(new_offsets.shape, _NO_RULE, np.uint32)
            new_ranks[:, :-1] = self._ranks(
                tokens[new_offsets[:, :-1]], tokens[new_offsets[:, 1:]]
            )
            offsets, ranks = self._step(
                tokens, np.vstack((offsets, new_offsets)), np.vstack((ranks, new_ranks))
            )

    def _step(
        self, tokens: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and recompute the two adjacent ranks."""
        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_ranks != _NO_RULE
        offsets = offsets[can_merge]
        ranks = ranks[can_merge]
        merge_pos = merge_pos[can_merge]
        rows = np.arange(len(merge_pos))
        width = offsets.shape[1] - 1
        tokens[offsets[rows, merge_pos]] = self.joined[min_ranks[can_merge]]
        tokens[offsets[rows, merge_pos + 1]] = REMOVED_TOKEN

        keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
        offsets = offsets[keep_mask].reshape(-1, width)
        ranks = ranks[keep_mask].reshape(-1, width)
        ranks[rows, merge_pos] = _NO_RULE
        for left in (merge_pos - 1, merge_pos):
            in_bounds = (left >= 0) & (left < width - 1)
            row, column = rows[in_bounds], left[in_bounds]
            ranks[row, column] = self._ranks(
                tokens[offsets[row, column]], tokens[offsets[row, column + 1]]
            )
        return offsets, ranks

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge a long word using a min-heap of ranks. Equivalent to ``_merge_short``, without its quadratic scan."""
        end = len(word)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int | None:
            if pos < 0 or word[pos] == REMOVED_TOKEN or next_pos[pos] == end:
                return None
            return self._rank_by_pair.get(word[pos] << 32 | word[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                word[pos], word[next_pos[pos]] = int(self.joined[rank]), REMOVED_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return word

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair. Missing pairs get index -1, which wraps to ``_NO_RULE`` as a uint32."""
        keys = left.astype(np.int64) << 32 | right
        return (
            self._index.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}
