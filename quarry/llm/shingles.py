"""Words and word shingles of whole Arrow columns, hashed with NumPy.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; A-Z count as a-z.  Every document's words are
hashed to 64 bits in one pass over the column's UTF-8 bytes, without making a
Python object for each word.  Every place in a word has a multiplier of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SPACES = np.array([9, 10, 11, 12, 13, 32])
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[_SPACES] = True


def _odd(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


#: Values of bytes; in ``FOLDED`` A-Z count as a-z.
EXACT = _odd(20240229, 256)
EXACT[_SPACES] = 0
FOLDED = EXACT.copy()
FOLDED[65:91] = FOLDED[97:123]
_FACTORS = _odd(11, 4096)
_PLACES = _odd(7, 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's start offset, plus the end; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(starts):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offset of every word, and for each row the index of its first word, plus the end."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = rows[:-1][rows[:-1] < len(data)]
    first[heads] = inside[heads]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, rows)


def word_hashes(data: np.ndarray, rows: np.ndarray, values: np.ndarray = FOLDED) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and for each row the index of its first word, plus the end."""
    starts, bounds = word_spans(data, rows)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    # Words of over 4,096 bytes reuse the factors, turned by how often they have wrapped.
    values = values[data[starts[0]:]] * _FACTORS[place & 4095]
    if lengths.max() > 4096:
        values ^= np.where(values != 0, (place >> 12).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), np.uint64(0))
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each row's distinct shingles of ``size`` words as ascending 64-bit hashes.

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    last = max(0, len(words) - size + 1)
    runs = np.zeros(last, np.uint64)
    for k in range(size):
        runs += words[k:k + last] * _PLACES[k]
    runs = mix(runs)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            s = np.sort(runs[a:b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            out.append(mix((words[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS, piece: int = 1 << 20) -> list[np.ndarray]:
    """``shingle_hashes`` of a whole column, worked off in pieces of about ``piece`` bytes."""
    data, rows = column_bytes(column)
    out: list[np.ndarray] = []
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(rows, rows[at] + piece, "right")) - 1)
        part = data[rows[at]:rows[to]]
        out += shingle_hashes(*word_hashes(part, rows[at:to + 1] - rows[at]), size)
        at = to
    return out
