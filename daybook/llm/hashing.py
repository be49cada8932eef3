"""Batch hashing of slices and n-grams, deterministic across tasks and runs."""

import numpy as np
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15

# Hash slices in batches to limit the number of live Python objects.
_SLICES_PER_BATCH = 1 << 16


def digests(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest of each slice of ``values``, as two rows of 64-bit halves.

    Slices with equal digests are treated as equal: for 10^14 slices, the probability of any
    collision is below 10^-10.
    """
    data = values.tobytes()
    itemsize = values.itemsize
    hash_fn = xxhash.xxh3_128_digest
    packed = bytearray()
    for batch_start in range(0, len(starts), _SLICES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SLICES_PER_BATCH)
        byte_ranges = zip(
            (starts[batch] * itemsize).tolist(), (stops[batch] * itemsize).tolist()
        )
        packed += b"".join([hash_fn(data[start:stop]) for start, stop in byte_ranges])
    return np.frombuffer(packed, "<i8").reshape(-1, 2).T.copy()


def ngram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Return a polynomial hash of the n-gram at each position, truncated at the array's end."""
    if size == 1:
        return values * np.uint64(_MULTIPLIER)
    # Split even-sized n-grams in half, and odd-sized ones into the first value and the rest.
    prefix_size = 1 if size % 2 else size // 2
    suffix_hashes = ngram_hashes(values, size - prefix_size)
    prefix_hashes = ngram_hashes(values, 1) if size % 2 else suffix_hashes
    hashes = prefix_hashes * np.uint64(pow(_MULTIPLIER, size - prefix_size, 1 << 64))
    hashes[:-prefix_size] += suffix_hashes[prefix_size:]
    return hashes


def sliding_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum of the window starting at each position, truncated at the array's end."""
    minima = values.copy()
    for step in _doubling_steps(size):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
    return minima


def sliding_argminima(values: np.ndarray, size: int) -> np.ndarray:
    """Return the index of each ``sliding_minima`` value, choosing the leftmost on ties."""
    minima = values.copy()
    indices = np.arange(len(values))
    for step in _doubling_steps(size):
        indices[:-step] = np.where(
            minima[step:] < minima[:-step], indices[step:], indices[:-step]
        )
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
    return indices


def _doubling_steps(size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``size`` by merging shifted copies of it."""
    return [
        min(1 << power, size - (1 << power)) for power in range((size - 1).bit_length())
    ]
