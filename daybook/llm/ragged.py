"""Ragged arrays backed by flat NumPy arrays, for vectorised processing of many texts per task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class Ragged:
    """Contiguous variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array; nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array, field: str | None = None) -> "Ragged":
        """Build from numeric lists, or one field of lists of structs; nulls become empty rows."""
        values = lists.flatten() if field is None else lists.flatten().field(field)
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(values.to_numpy(zero_copy_only=False), lengths_to_bounds(lengths))

    @classmethod
    def of_slices(
        cls, values: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Ragged":
        """Build one row from each slice of ``values``."""
        return cls(
            values[concat_ranges(starts, stops)], lengths_to_bounds(stops - starts)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self):
        bounds = self.bounds.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.bounds[:-1]

    @property
    def stops(self) -> np.ndarray:
        """The exclusive end offset of each row."""
        return self.bounds[1:]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def windows(self, size: int) -> np.ndarray:
        """Return the start offsets of all sliding windows of ``size`` values within a row."""
        return concat_ranges(
            self.starts, np.maximum(self.starts, self.stops - size + 1)
        )

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index."""
        starts = self.starts[indices].astype(np.int64)
        stops = self.stops[indices].astype(np.int64)
        return Ragged.of_slices(self.values, starts, stops)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each row with a boolean mask."""
        return Ragged(self.values[mask], lengths_to_bounds(row_sums(mask, self.bounds)))

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of consecutive ``bounds`` into one row."""
        return Ragged(self.values, self.bounds[bounds])

    def to_binaries(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert rows of numbers to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, stop)``."""
    bounds = lengths_to_bounds(stops - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], stops - starts)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row along the first axis; an empty row sums to 0."""
    dtype = values.dtype if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    totals[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], axis=0, dtype=dtype
    )
    return totals


def coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def find_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of maximal runs of true values, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from their predecessor; the first is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def repeats(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicated values, and those after the first."""
    values = np.ascontiguousarray(values)
    order = np.argsort(values)
    equals_previous = ~changes(values[order])
    is_duplicated = np.empty_like(equals_previous)
    is_redundant = np.ones_like(equals_previous)
    is_duplicated[order] = equals_previous | np.roll(equals_previous, -1)
    is_redundant[np.minimum.reduceat(order, np.flatnonzero(~equals_previous))] = False
    return is_duplicated, is_redundant


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode values in order of appearance, returning the codes and distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
