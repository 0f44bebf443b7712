"""Words of a text and their hashes.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  ``WORD`` states that for regular expressions;
``word_hashes`` finds the same words in UTF-8 bytes and hashes them with NumPy,
so window and shingle operators never hold one Python object per word.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 16


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct stays distinct)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_TABLES = [_powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)]


def _hash_piece(data: np.ndarray) -> np.ndarray:
    if len(data) > len(_TABLES[0]):  # one word longer than a piece
        _TABLES[:] = [_powers(_BASE, len(data)), _powers(pow(_BASE, -1, 1 << 64), len(data))]
    edges = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _TABLES[0][:len(data)], out=sums[1:])
    return mix64((sums[ends] - sums[starts]) * _TABLES[1][starts])


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order; equal words hash alike.

    Each word is a polynomial in its bytes, taken from running sums over pieces
    of the text that end at white space, so memory stays near eight bytes a word.
    """
    array, parts, start = np.frombuffer(data, np.uint8), [], 0
    while len(array) - start > _PIECE:
        end = start + _PIECE
        spaces = np.flatnonzero(IS_SPACE[array[start:end]])
        while not len(spaces) and end < len(array):
            start_of_next, end = end, min(len(array), 2 * end - start)
            spaces = np.flatnonzero(IS_SPACE[array[start_of_next:end]]) + (start_of_next - start)
        if not len(spaces):
            break
        end = start + int(spaces[-1]) + 1
        parts.append(_hash_piece(array[start:end]))
        start = end
    if start < len(array):
        parts.append(_hash_piece(array[start:]))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words (none if there are fewer)."""
    n = max(0, len(words) - width + 1)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix64(total)
