"""A minimal acyclic finite-state transducer from words to token ids, stored in one flat array.

Words with a common prefix share arcs, and each arc emits the next ids common to all words that
pass through it. Equivalent states are stored once, so common suffixes are shared too.
See Mihov and Maurel, "Direct construction of minimal acyclic subsequential transducers" (2001).
"""

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np

from daybook.llm.ragged import Ragged, lengths_to_bounds

# An arc's label is either a byte or this end-of-word marker.
END = 256
NUM_LABELS = 257

_CELL_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Transducer:
    """A transducer with arcs sorted by ``keys``, computed as ``state * NUM_LABELS + label``."""

    root: int
    keys: np.ndarray
    targets: np.ndarray
    outputs: Ragged

    @classmethod
    def compile(cls, lexicon: Mapping[bytes, Sequence[int]]) -> "Transducer":
        """Build the minimal transducer that maps each word to its ids and rejects all others."""
        states = {(): 0}

        def build_state(entries: list, depth: int, n_emitted: int) -> int:
            """Return the state after a shared ``depth``-byte prefix and ``n_emitted`` ids."""
            arcs = []
            for byte, group in groupby(
                entries, lambda entry: entry[0][depth : depth + 1]
            ):
                group = list(group)
                ids = (
                    os.path.commonprefix([ids for _, ids in group])
                    if group[1:]
                    else group[0][1]
                )
                target = build_state(group, depth + 1, len(ids)) if byte else 0
                arcs.append((byte[0] if byte else END, target, ids[n_emitted:]))
            return states.setdefault(tuple(sorted(arcs)), len(states))

        root = build_state(
            sorted((word, tuple(ids)) for word, ids in lexicon.items()), 0, 0
        )
        arcs = [(state_id, *arc) for state, state_id in states.items() for arc in state]
        outputs = [ids for *_, ids in arcs]
        return cls(
            root,
            np.array(
                [state_id * NUM_LABELS + label for state_id, label, *_ in arcs],
                _CELL_DTYPE,
            ),
            np.array([target for _, _, target, _ in arcs], _CELL_DTYPE),
            Ragged(
                np.fromiter(chain(*outputs), _CELL_DTYPE),
                lengths_to_bounds([len(ids) for ids in outputs]),
            ),
        )

    @classmethod
    def map(cls, path: str) -> "Transducer":
        """Memory-map a saved transducer so that all workers on a machine share one copy."""
        cells = np.asarray(np.memmap(path, _CELL_DTYPE, "r"))
        root, n_arcs = cells[:2].tolist()
        keys, targets, bounds, ids = np.split(
            cells[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        return cls(root, keys, targets, Ragged(ids, bounds))

    def to_bytes(self) -> bytes:
        """Serialize the transducer to the file format read by ``map``."""
        parts = [self.keys, self.targets, self.outputs.bounds, self.outputs.values]
        return (
            np.concatenate([[self.root, len(self.keys)], *parts])
            .astype(_CELL_DTYPE)
            .tobytes()
        )

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Look up a batch of words, returning a match mask and token ids (empty if unmatched)."""
        found = np.zeros(len(words), bool)
        lengths = words.lengths
        active_rows = np.arange(len(words) if len(self.keys) else 0)
        states = np.full(len(active_rows), self.root, _CELL_DTYPE)
        labels = Ragged(
            np.insert(words.values.astype(_CELL_DTYPE), words.stops, END),
            lengths_to_bounds(lengths + 1),
        )
        visited_arcs = np.zeros(len(labels.values), np.int64)
        depth = 0
        while len(active_rows):
            positions = labels.starts[active_rows] + depth
            keys = states * NUM_LABELS + labels.values[positions]
            visited_arcs[positions] = arcs = np.searchsorted(self.keys[:-1], keys)
            has_arc = self.keys[arcs] == keys
            at_end = lengths[active_rows] == depth
            found[active_rows[has_arc & at_end]] = True
            active_rows = active_rows[has_arc & ~at_end]
            states = self.targets[arcs[has_arc & ~at_end]]
            depth += 1
        paths = Ragged(visited_arcs, labels.bounds).where(np.repeat(found, lengths + 1))
        return found, self.outputs.take(paths.values).joined(paths.bounds)
