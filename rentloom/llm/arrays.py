"""NumPy idioms for ranges, runs and sliding windows, used inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 over the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15


def columns(table: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [table[name].to_numpy() for name in names]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, then where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All of ``range(start, start + length)``, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each stretch ``values[offsets[i]:offsets[i + 1]]``, which may be empty."""
    return np.diff(lengths_to_offsets(values)[offsets])


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first entry, and each that differs from the one before it in any key."""
    changed = np.zeros(len(keys[0]), dtype=bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which all keys stay the same."""
    starts = np.flatnonzero(key_change_mask(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Marks every occurrence of the values that occur more than once."""
    order = np.argsort(values)
    _, lengths = runs(values[order])
    repeated = np.empty(len(values), dtype=bool)
    repeated[order] = np.repeat(lengths > 1, lengths)
    return repeated


def sort_windows(
    ids: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the windows ``ids[start:start + width]`` so that exactly equal ones lie together.

    Returns the order, and how many times each distinct window occurs along it. The order is that
    of their hashes, unless different windows turn out to share one.
    """
    if not len(starts):
        return starts, starts
    whole = f"S{width * ids.itemsize}"
    windows = np.ndarray(len(ids) - width + 1, whole, ids, strides=ids.itemsize)
    hashes = (byte_hashes if ids.itemsize == 1 else window_hashes)(ids, width)[starts]
    order = np.argsort(hashes)
    is_new = key_change_mask(hashes[order])
    alike = np.flatnonzero(~is_new)
    if (
        windows[starts[order[alike]]].tobytes()
        != windows[starts[order[alike - 1]]].tobytes()
    ):
        order = np.argsort(windows[starts])
        is_new = key_change_mask(windows[starts[order]])
    return order, np.diff(np.flatnonzero(is_new), append=len(order))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets as byte strings, without a copy."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit values one to one onto evenly spread ones."""
    mixed = values.view(np.uint64) * np.uint64(HASH_BASE)
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(HASH_BASE)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The Karp-Rabin hash, modulo 2**64, of every window of ``width`` consecutive values."""
    if len(values) < width:
        return np.empty(0, dtype=np.uint64)
    singles = values.astype(np.uint64) * np.uint64(HASH_BASE)
    hashes, covered = singles, 1
    for digit in f"{width:b}"[1:]:
        shifted = hashes[:-covered] * np.uint64(pow(HASH_BASE, covered, 1 << 64))
        hashes = np.add(shifted, hashes[covered:], out=shifted)
        covered = 2 * covered
        if digit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + singles[covered:]
            covered = covered + 1
    return hashes


def byte_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Like :func:`window_hashes` for bytes, but faster for reading eight of them at a time."""
    if not 8 <= width <= len(data):
        return window_hashes(data, width)
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = eights[width - 8 :] * np.uint64(HASH_BASE)
    for offset in range(0, width - 8, 8):
        hashes += eights[offset : offset + len(hashes)]
        hashes *= np.uint64(HASH_BASE)
    return hashes


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
