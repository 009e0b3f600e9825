"""Words of many texts at once, as numpy arrays over an Arrow string column.

A column's texts lie end to end in one UTF-8 buffer.  The functions here find words, lines and
n-grams in that buffer with array operations, so a task handles a batch of documents without a
Python loop over words.  Equal words have equal 64-bit hashes on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20

_BYTES = np.arange(256)
_LETTER = ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))

#: Class of each byte; a word is a longest run of bytes of one class other than 0.
SPACED = np.where(_SPACE, 0, 1).astype(np.uint8)  # anything between white space
PLAIN = np.where(_LETTER | _DIGIT | (_BYTES >= 128), 1, 0).astype(np.uint8)  # letters and digits
MARKED = np.where(_SPACE, 0, np.where(PLAIN == 1, 1, 2)).astype(np.uint8)  # and runs of marks
LINES = np.where(_BYTES == 10, 0, 1).astype(np.uint8)

#: Lower-cases A-Z only.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 4096), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


@dataclass
class Texts:
    """A slice of texts: their bytes end to end and where each begins and ends."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def total(self, flags: np.ndarray) -> np.ndarray:
        """Sum over each text of a value per byte."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


@dataclass
class Words:
    """Words in text order; the words of text i are first[i] .. first[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of whole texts; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1
        end = min(n, max(end, row + 1))
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span; spans are in order and don't overlap.

    A running sum of byte values times powers of an odd base gives every span's hash as a
    difference, so the cost is per byte.  Blocks of spans bound the memory for long texts.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        high = int(ends[to - 1])
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_VALUE[data[low:high]] * _powers_of(_BASE, high - low), out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[ends[at:to] - low] - sums[begin]) * _powers_of(
            _BASE_INVERSE, high - low + 1
        )[begin]
        at = to
    return mix(out)


def split(texts: Texts, kind: np.ndarray = SPACED, fold: np.ndarray | None = None) -> Words:
    """Find the words of every text; fold maps bytes (such as LOWER) before hashing."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    of = kind[data]
    change = np.empty(n + 1, dtype=bool)
    change[0] = change[n] = True
    np.not_equal(of[1:], of[:-1], out=change[1:n])
    change[texts.bounds] = True
    edges = np.flatnonzero(change)
    word = of[edges[:-1]] != 0
    starts, ends = edges[:-1][word], edges[1:][word]
    hashes = span_hashes(fold[data] if fold is not None else data, starts, ends)
    return Words(starts, ends, np.searchsorted(starts, texts.bounds), hashes)


def room(words: Words) -> np.ndarray:
    """How many words are left in its text from each word on, itself included."""
    return np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for k in range(1, n):
        out *= np.uint64(_BASE)
        out += hashes[k : k + last]
    return mix(out)


def text_grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a text has n words from there on, and the n-gram hashes there."""
    hashes = grams(words.hashes, n)
    at = np.flatnonzero(room(words)[: len(hashes)] >= n)
    return at, hashes[at]


def hashes_of(phrase: str, kind: np.ndarray = SPACED, fold: np.ndarray | None = None) -> np.ndarray:
    """Word hashes of a single text."""
    found = [split(x, kind, fold).hashes for x in slices(pa.array([phrase]))]
    return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)


def runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers first[i] .. first[i] + counts[i] - 1 of every i, end to end."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(first - before, counts)
