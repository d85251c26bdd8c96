"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and word windows are compared by 64-bit hashes
of their bytes. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that start a code point in UTF-8.
LEAD = (np.arange(256) & 0xC0) != 0x80
#: Longer spans are hashed one by one.
LONG = 64
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: One odd multiplier for each place in a window.
PLACE = mix(np.arange(1, 65, dtype=np.uint64) * GOLDEN) | np.uint64(1)


def slices(batches, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for lo, hi in zip(cuts, cuts[1:]):
            yield batch.slice(lo, hi - lo)


class Words:
    """The words of a column of texts.

    ``start`` and ``end`` are byte offsets into ``data``; ``first[d]`` is the
    number of the first word of text d, and ``first[-1]`` the number of words.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        n = len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
        size = int(at[-1] - at[0])
        self.padded = np.zeros(size + 8, np.uint8)
        if size:
            self.padded[:size] = np.frombuffer(data, np.uint8)[at[0] : at[-1]]
        self.data = self.padded[:size]
        self.bounds = at - at[0]
        self.texts = n
        edge = np.zeros(size + 1, bool)
        edge[self.bounds] = True
        white = WHITE[self.data]
        before = np.ones(size, bool)
        before[1:] = white[:-1]
        after = np.ones(size, bool)
        after[:-1] = white[1:]
        self.start = np.flatnonzero(~white & (before | edge[:-1]))
        self.end = np.flatnonzero(~white & (after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.start, self.end)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash the bytes of each span."""
        eight = np.ndarray((len(self.padded) - 7,), "<u8", self.padded, strides=(1,))
        size = end - start
        out = mix(size.astype(np.uint64) + GOLDEN)
        for at in range(0, LONG, 8):
            live = np.flatnonzero((size > at) & (size <= LONG))
            if not len(live):
                break
            left = np.minimum(size[live] - at, 8).astype(np.uint64)
            part = eight[start[live] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - left) * np.uint64(8)))
            out[live] = mix((out[live] ^ part) * GOLDEN)
        for i in np.flatnonzero(size > LONG):
            out[i] = xxhash.xxh3_64_intdigest(self.data[start[i] : end[i]])
        return out

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``n`` words that lies within one text."""
        count = len(self) - n + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(count, np.uint64)
        for k in range(n):
            total += self.hashes[k : k + count] * PLACE[k]
        at = np.flatnonzero(self.text[:count] == self.text[n - 1 :])
        return at, mix(total[at])

    def per_text(self, words: np.ndarray) -> np.ndarray:
        """How many of the given word numbers, or marked words, each text has."""
        if words.dtype == bool:
            words = np.flatnonzero(words)
        return np.bincount(self.text[words], minlength=self.texts)


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Mark the places that lie in at least one span."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + lengths, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Mark the keys that occur twice or more."""
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out
