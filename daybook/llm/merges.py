"""BPE merging: repeatedly merge a word's lowest-ranked pair, leftmost first, until none remain."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from daybook.llm.ragged import Ragged

# Words with up to this many tokens are merged in a vectorised batch; longer ones individually.
MAX_LOCKSTEP_LENGTH = 48

_TOMBSTONE = -1


@dataclass(frozen=True)
class Merges:
    """A BPE merge table: pair ranks, as a dict and sorted arrays, and the merged id per rank."""

    rank_of: dict[tuple[int, int], int]
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, merges: Sequence[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, merged)`` token ids in rank order."""
        rank_of = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        packed = sorted(
            (left << 32 | right, rank) for (left, right), rank in rank_of.items()
        )
        pairs, ranks = np.array([*packed, (1 << 62, len(merges))]).T.copy()
        return cls(
            rank_of, pairs, ranks.astype(np.int32), np.int32([m[2] for m in merges])
        )

    def apply(self, words: Ragged) -> Ragged:
        """Return each word's token ids after applying all possible merges."""
        merged = np.full_like(words.values, _TOMBSTONE)
        lengths = words.lengths
        for start, stop in np.column_stack([words.starts, words.stops])[
            lengths > MAX_LOCKSTEP_LENGTH
        ]:
            ids = self._merge_long(words.values[start:stop].tolist())
            merged[start : start + len(ids)] = ids

        # Each merge shortens a word by one token, moving it into the batch for the next length.
        starts = np.zeros(0, np.int64)
        ids, ranks = (np.zeros((0, MAX_LOCKSTEP_LENGTH - n), np.int32) for n in (0, 1))
        for length in range(MAX_LOCKSTEP_LENGTH, 0, -1):
            new_starts = words.starts[lengths == length]
            offsets = np.arange(length)
            new_ids = words.values[new_starts[:, None] + offsets]
            starts = np.concatenate([starts, new_starts])
            ids = np.concatenate([ids, new_ids])
            ranks = np.concatenate(
                [ranks, self._ranks(new_ids[:, :-1], new_ids[:, 1:])]
            )
            done = ranks.min(axis=1, initial=len(self.results)) == len(self.results)
            merged[starts[done, None] + offsets] = ids[done]
            if length > 1:
                starts, (ids, ranks) = starts[~done], self._merge_once(
                    ids[~done], ranks[~done]
                )
        return Ragged(merged, words.bounds).where(merged != _TOMBSTONE)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank. Pairs with no merge rule get the maximum rank plus one."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return self.ranks[np.where(self.pairs[indices] == pairs, indices, -1)]

    def _merge_once(
        self, ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-ranked pair in each row and update the ranks of adjacent pairs."""
        (n_rows, length), rows, merge_pos = (
            ranks.shape,
            np.arange(len(ids)),
            ranks.argmin(axis=1),
        )
        ids[rows, merge_pos] = self.results[ranks[rows, merge_pos]]
        ids = ids[np.arange(length + 1) != merge_pos[:, None] + 1].reshape(
            n_rows, length
        )
        ranks = ranks[np.arange(length) != merge_pos[:, None]].reshape(
            n_rows, length - 1
        )
        for pos in (merge_pos - 1, merge_pos):
            valid = np.flatnonzero((pos >= 0) & (pos < length - 1))
            ranks[valid, pos[valid]] = self._ranks(
                ids[valid, pos[valid]], ids[valid, pos[valid] + 1]
            )
        return ids, ranks

    def _merge_long(self, word: list[int]) -> list[int]:
        """Merge a long word using a heap of pairs, in near-linear time even for a million ids."""
        # The trailing sentinel also precedes the first token (index -1) and never merges.
        ids, heap = [*word, _TOMBSTONE], []
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def push_candidate(left: int, right: int) -> None:
            if (pair := (ids[left], ids[right])) in self.rank_of:
                heapq.heappush(heap, (self.rank_of[pair], left))

        for pos in range(len(word)):
            push_candidate(pos, pos + 1)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self.rank_of.get((ids[pos], ids[right_pos])) == rank:
                ids[pos], ids[right_pos] = int(self.results[rank]), _TOMBSTONE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos], pos)
                push_candidate(pos, next_pos[pos])
        return [token_id for token_id in ids if token_id != _TOMBSTONE]
