"""NumPy views of Arrow text columns: words and n-grams hashed without Python strings.

The texts of a batch are laid end to end in one byte array. All white space and ASCII punctuation are single bytes in UTF-8 and never
part of a longer character, so words can be cut bytewise.

Hashes of byte or word ranges come from one running sum of powers modulo 2^64:
the sum over a range, times the inverse power of its start, depends only on the
range's content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # texts hashed at a time; a single longer text is taken alone
BORDER = pa.scalar(b" \xff ", pa.large_binary())
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or of a single longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield start, stop
        start = stop


def joined_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each followed by ``BORDER``, and each text's start (one more at the end).

    The border is a word of its own that no UTF-8 text holds, so a run of words
    that crosses from one text into the next never equals a run inside a text.
    A null text counts as empty.
    """
    closed = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(pa.large_binary()), b""), BORDER, pa.scalar(b"", pa.large_binary()))
    _, offsets, data = closed.buffers()
    starts = np.frombuffer(offsets, np.int64)[closed.offset:closed.offset + len(closed) + 1]
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_bounds(data: np.ndarray, starts: np.ndarray, in_word: np.ndarray):
    """Start and end byte of every word, and each text's first word (one more at the end).

    Each text's last word is the border.

    ``in_word`` tells for each of the 256 byte values whether it belongs to a word.
    """
    inside = np.concatenate(([False], in_word[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begin, end = edges[0::2], edges[1::2]
    return begin, end, np.searchsorted(begin, starts)


class _Powers:
    """Powers of an odd multiplier and their inverses modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate(([np.uint64(1)], np.full(size - 1, np.uint64(m)))).cumprod(dtype=np.uint64)
                for m in (_MULTIPLIER, inverse))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equal only if equal before)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each range [begin, end)."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    up, down = _POWERS.get(len(values) + 1)
    total = np.concatenate(([np.uint64(0)], np.cumsum(values * up[:-1], dtype=np.uint64)))
    return mixed((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def byte_codes(fold_case: bool) -> np.ndarray:
    """One fixed random 64-bit value per byte value; A-Z share those of a-z if ``fold_case``."""
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive word hashes."""
    first = np.arange(max(0, len(words) - n + 1))
    return range_hashes(words, first, first + n)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def listed(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """An Arrow list column whose lists take ``lengths`` values each, in order."""
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32), values)
