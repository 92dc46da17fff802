"""Simple-8b word-aligned packing of non-negative integers, in numpy.

Each 64-bit word starts with a 4-bit selector that says how many values of how
many bits follow in the other 60. Values that need more than 60 bits are kept
aside, and an escape word holds their position. Values are packed in blocks whose
first words are known, so blocks decode independently and all at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 1024

# Values per word and bits per value, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_LONGEST = int(COUNTS.max())


@dataclass
class Packed:
    """``n`` values as words; ``blocks`` has each block's first word."""

    n: int
    words: np.ndarray
    blocks: np.ndarray
    escapes: np.ndarray


def pack(values: np.ndarray) -> Packed:
    """Packs values, each word taking as many of them as fit."""
    values = values.astype(np.uint64)
    n_blocks = -(-len(values) // BLOCK)
    stride = BLOCK + _LONGEST  # zeros after each block: words may run over its end
    padded = np.zeros((n_blocks, stride), np.uint64)
    sizes = np.minimum(BLOCK, len(values) - BLOCK * np.arange(n_blocks))
    inside = np.arange(stride) < sizes[:, None]
    padded[inside] = values
    flat = padded.ravel()
    bits = np.frexp(flat.astype(np.float64))[1].astype(np.uint8)

    # widest[i]: bits of the widest of the next n values, for growing n.
    selector = np.where(bits > 60, 0, 15).astype(np.uint8)
    widest, have = bits, 1
    for s in range(14, 0, -1):
        n = int(COUNTS[s])
        while have < n:
            step = min(have, n - have)
            longer = widest.copy()
            np.maximum(widest[:-step], widest[step:], out=longer[:-step])
            widest, have = longer, have + step
        selector[widest <= WIDTHS[s]] = s

    # All blocks in step: each word starts where the one before it ends.
    at = np.arange(n_blocks) * stride
    ends, taken = at + sizes, [at]
    while len(at):
        at = at + COUNTS[selector[at]]
        inside = at < ends
        at, ends = at[inside], ends[inside]
        taken.append(at)
    starts = np.sort(np.concatenate(taken))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s in range(2, 16):
        rows = np.flatnonzero(chosen == s)
        for k in range(int(COUNTS[s]) if len(rows) else 0):
            words[rows] |= flat[starts[rows] + k] << np.uint64(k * WIDTHS[s])
    aside = np.flatnonzero(chosen == 0)
    words[aside] |= np.arange(len(aside), dtype=np.uint64)
    blocks = np.searchsorted(starts, np.arange(n_blocks) * stride)
    return Packed(len(values), words, blocks.astype(np.int32), flat[starts[aside]])


def unpack(p: Packed) -> np.ndarray:
    """The values again, as unsigned 64-bit integers."""
    if not p.n:
        return np.zeros(0, np.uint64)
    selector = (p.words >> np.uint64(60)).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    block = np.searchsorted(p.blocks, np.arange(len(p.words)), side="right") - 1
    stride = BLOCK + _LONGEST
    at = before[:-1] - before[p.blocks[block]] + block * stride
    out = np.zeros(len(p.blocks) * stride, np.uint64)
    for s in range(2, 16):
        rows = np.flatnonzero(selector == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s]) if len(rows) else 0):
            out[at[rows] + k] = (p.words[rows] >> np.uint64(k * WIDTHS[s])) & mask
    aside = np.flatnonzero(selector == 0)
    out[at[aside]] = p.escapes[(p.words[aside] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out.reshape(-1, stride)[:, :BLOCK].ravel()[: p.n]
