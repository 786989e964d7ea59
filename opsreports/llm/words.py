"""Words of whole text batches as 64-bit hashes, computed on the raw UTF-8 bytes.

Tasks that compare texts word by word (shingles, repeats, word counts, seeds)
need the same thing: the words of every text of an Arrow batch, cheaply and in
bounded memory.  :func:`find_words` works on the concatenated bytes of a batch
with a prefix-sum hash, so a batch costs a few passes over its bytes whatever
its number of words.  Equal words have equal hashes; two different words
collide with a chance of about 2**-64.

Null texts count as empty ones.  A text of any length is handled: bytes are
hashed in segments that end between words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 20
BATCH_BYTES = 2 << 20

_BYTES = np.arange(256)
#: Bytes of words that white space separates (blank, tab, line feed, vertical tab, form feed, return).
NOT_BLANK = ~(((_BYTES >= 0x09) & (_BYTES <= 0x0D)) | (_BYTES == 0x20))
#: Bytes of words made of ASCII digits, lower-case letters and anything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: The same with upper-case letters, for bytes that are not lower-cased yet.
ALPHANUMERIC_ANY_CASE = ALPHANUMERIC | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))

_random = np.random.default_rng(20240229)
#: A random value for each byte; the folded table gives A-Z the values of a-z.
EXACT = _random.integers(0, 1 << 64, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]
#: Each byte with A-Z in lower case.
LOWER_CASE = _BYTES.astype(np.uint8)
LOWER_CASE[0x41:0x5B] += 0x20
_BASE = 0x9E3779B97F4A7C15
_ORDER = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if n > len(_tables.get("up", ())):
        size = max(n, SEGMENT)
        _tables["up"] = _powers(_BASE, size)
        _tables["down"] = _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"][:n], _tables["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, one to one."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


@dataclass
class Texts:
    """The texts of a batch as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The UTF-8 bytes of a string column; nulls become empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    n, first = len(column), column.offset
    at = np.frombuffer(offsets, np.int64)[first:first + n + 1] if n else np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(flat[at[0]:at[-1]], at - at[0])


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about ``limit`` bytes together, or a single longer text."""
    if not batch.num_rows:
        return
    sizes = np.diff(text_bytes(batch.column(column)).offsets)
    part = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """Words in order: hash, first byte, byte after the last, and how many each text has."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def firsts(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.concatenate([[0], np.cumsum(self.counts)])


def find_words(texts: Texts, word_byte: np.ndarray = NOT_BLANK, table: np.ndarray = FOLDED) -> Words:
    """Every maximal run of ``word_byte`` bytes within a text, hashed by ``table`` (A-Z folded by default)."""
    data, offsets = texts.data, texts.offsets
    hashes, starts, ends = [], [], []
    lo = 0
    while lo < len(data):
        hi = min(len(data), lo + SEGMENT)
        while hi < len(data):  # back to a byte between words or to the start of a text; on, where a word is longer
            blank = np.flatnonzero(~word_byte[data[lo:hi]])
            text = offsets[np.searchsorted(offsets, hi, "right") - 1]
            cut = max(lo + blank[-1] + 1 if len(blank) else lo, text)
            if cut > lo:
                hi = int(cut)
                break
            hi = min(len(data), hi + (hi - lo))
        part = data[lo:hi]
        inside = word_byte[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, lo, "right"):np.searchsorted(offsets, hi, "left")] - lo
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        up, down = _power_tables(len(part))
        value = table[part]
        value *= up
        total = np.cumsum(value)
        hashes.append(mix((total[e] - total[s] + value[s]) * down[s]))
        starts.append(s + lo)
        ends.append(e + lo + 1)
        lo = hi
    if not hashes:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(texts), np.int64))
    start = np.concatenate(starts)
    counts = np.diff(np.searchsorted(start, offsets, "left"))
    return Words(np.concatenate(hashes), start, np.concatenate(ends), counts)


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``n`` consecutive words of one text, and the index of each window's first word."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(len(h) - n + 1, np.uint64)
    for j in range(n):
        out += h[j:len(h) - n + 1 + j] * _ORDER[j]
    text = words.text
    at = np.flatnonzero(text[:len(out)] == text[n - 1:])
    return mix(out[at]), at
