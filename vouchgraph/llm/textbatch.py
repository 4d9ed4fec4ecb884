"""Arrow batches of texts inside Spark tasks: slices of bounded size, words and window hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice hold ``max_bytes`` at most (or one row)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts in UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def word_hashes(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in one flat array, and the number of words per text.

    Words are separated by the ASCII white space characters, as bytes.split() takes them.
    """
    flat, counts = [], []
    for text in texts:
        words = text.split()
        counts.append(len(words))
        flat.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return (np.concatenate(flat) if flat else np.zeros(0, np.uint64)), np.array(counts, np.int64)


def window_hashes(flat: np.ndarray, size: int) -> np.ndarray:
    """A hash of flat[i:i+size] for every i where that many values remain.

    The hash of a long window is put together from those of its two parts, so the work grows
    with the logarithm of ``size``.
    """
    n = len(flat) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    done, length, power, width = None, 0, flat, 1
    while True:
        if size & width:
            if done is None:
                done = power
            else:
                shift = np.uint64(pow(MULTIPLIER, width, MASK + 1))
                done = done[:len(power) - length] * shift + power[length:length + len(done)]
            length += width
        if length == size:
            break
        power = power[:-width] * np.uint64(pow(MULTIPLIER, width, MASK + 1)) + power[width:]
        width *= 2
    return mix(done[:n])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of a flat array: the row of its text and its place there."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
