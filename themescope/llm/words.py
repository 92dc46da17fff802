"""Vectorised word splitting and hashing over Arrow text columns.

Texts are handled as the UTF-8 bytes of a batch laid end to end, so finding
words, hashing them and hashing runs of words are a few numpy passes instead of
a Python loop over words. A word is a maximal run of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a single longer text is still handled whole.
SLICE_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_RUN_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, np.uint64)
    out[:1] = 1
    done, step = min(1, n), base
    while done < n:
        take = min(done, n - done)
        out[done : done + take] = out[:take] * np.uint64(step)
        done, step = done + take, (step * step) & _MASK
    return out


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(21, (n - 1).bit_length())
            if size > 1 << 22:  # a rare giant text: do not keep its tables
                return _powers(_BASE, n), _powers(_INVERSE, n)
            cls.up, cls.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return cls.up, cls.down


@dataclass
class Slice:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # where each text starts in data, and the end

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column's texts as byte slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offs, data = column.buffers()
    offsets = np.frombuffer(offs, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Slice(first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a slice in order: byte ranges, and for each text its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first_word: np.ndarray  # len(texts) + 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first_word)


def find_words(s: Slice) -> Words:
    inside = ~SPACE[s.data]
    edge = np.empty(len(inside) + 1, bool)
    edge[:1], edge[-1:] = True, True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[s.offsets] = True  # a text's end also ends its last word
    at = np.flatnonzero(edge)
    starts, ends = at[:-1], at[1:]
    keep = inside[starts] if len(starts) else np.zeros(0, bool)
    starts, ends = starts[keep], ends[keep]
    return Words(starts, ends, np.searchsorted(starts, s.offsets))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range; equal bytes have equal hashes."""
    up, down = _Powers.upto(len(data) + 1)
    total = np.empty(len(data) + 1, np.uint64)
    total[0] = 0
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(hashes: np.ndarray, first_word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words, text by text.

    Returns the hashes and, for each text, where its runs start (with the end
    appended). A text with fewer words, but at least one, has one run: all of them.
    """
    counts = np.diff(first_word)
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(len(counts) + 1, np.int64)
    n_runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first_run = np.concatenate([[0], np.cumsum(n_runs)])
    at = np.arange(first_run[-1]) + np.repeat(first_word[:-1] - first_run[:-1], n_runs)
    length = np.repeat(np.minimum(counts, size), n_runs)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    short = length < size
    any_short = bool(short.any())
    for k in range(size):
        word = padded[at + k]
        if any_short:
            word = np.where(k < length, word, np.uint64(0))
        out = out * _RUN_FACTOR + word
    return mix(out + length.astype(np.uint64)), first_run


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes sorted without repeats, and where each text's set starts."""
    if not len(hashes):
        return hashes, first
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.searchsorted(owner[keep], np.arange(len(first)))


def shingle_sets(s: Slice, size: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Sets of hashed word shingles of the texts of a slice (A-Z lower-cased)."""
    data = LOWER[s.data] if lower else s.data
    words = find_words(s)
    return distinct_sets(*run_hashes(hash_ranges(data, words.starts, words.ends), words.first_word, size))


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, end to end."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
