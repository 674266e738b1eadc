"""Words of many texts at once as numpy arrays, with position-independent hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are 64-bit polynomial sums over a running
total, so the hash of any span of words costs two array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"

# Kinds of bytes; words are runs of one kind, and kind 0 stands between words.
NOT_SPACE = np.ones(256, np.uint8)
NOT_SPACE[list(SPACES)] = 0
_ALPHANUMERIC = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
LETTERS = _ALPHANUMERIC.astype(np.uint8)
LETTERS_AND_SIGNS = np.where(_ALPHANUMERIC, 1, 2 * NOT_SPACE).astype(np.uint8)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


class Spans:
    """Hashes of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self._total[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        shift = _power(_INVERSE, len(self._total))[start]
        return mix((self._total[end] - self._total[start]) * shift + (end - start).astype(np.uint64))


class Words:
    """The words of a column of texts, as ``kinds`` tells them apart; null texts have none.

    ``first[i]`` to ``first[i + 1]`` number the words of text ``i``;
    ``start`` and ``end`` are byte positions in ``data``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, kinds: np.ndarray = NOT_SPACE):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        kind = kinds[self.data]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets] = True
        self.start = np.flatnonzero((kind > 0) & edge[:-1])
        self.end = np.flatnonzero((kind > 0) & edge[1:]) + 1
        self.first = np.searchsorted(self.start, offsets)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        return Spans(_BYTE_VALUE[self.data]).hash(self.start, self.end)

    def text_of_word(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by doubling."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    rest = width - span
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low


def text_pieces(text: str, max_bytes: int, kinds: np.ndarray = NOT_SPACE) -> Iterator[str]:
    """Cut a long text between words, into parts of about ``max_bytes``."""
    data = text.encode()
    done = 0
    while done < len(data):
        end = done + max_bytes
        while end < len(data) and kinds[data[end]]:
            end += 1
        yield data[done:end].decode()
        done = end
