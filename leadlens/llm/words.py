"""Vectorised word hashing for Arrow string columns.

Splitting texts into Python strings costs far more than hashing them, so the
operators that compare word sequences work on one 64-bit hash per word.  A
slice of an Arrow column is read as raw UTF-8 bytes; a 256-entry table folds
case and marks separators, and all words of the slice are hashed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts hashed at a time: few enough that the arrays of a slice stay in the processor's cache.
SLICE_BYTES = 1 << 18

_ASCII_SPACE = b" \t\n\v\f\r"


def byte_table(separators: bytes = _ASCII_SPACE) -> np.ndarray:
    """Byte table that lower-cases A-Z and maps separator bytes to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 1  # a NUL inside a text is an ordinary word byte
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table()
#: Words are runs of letters and digits; bytes of non-ASCII letters count as letters.
PLAIN = byte_table(bytes(b for b in range(1, 128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Finish a 64-bit hash so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def numbered(n: int, seed: int = 0) -> np.ndarray:
    """n pseudo-random odd 64-bit multipliers, the same in every process."""
    steps = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(steps * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_place = numbered(1 << 12)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``size`` bytes; a longer text stands alone."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    at = 0
    while at < len(column):
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield at, column.slice(at, stop - at)
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    cuts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data or b"", np.uint8)[cuts[0] : cuts[-1]]
    return raw, cuts - cuts[0]


def word_codes(
    texts: pa.Array, table: np.ndarray = SPACED, stem: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a slice of texts.

    Returns the word hashes in text order and, for each text, the index of its
    first word (one more entry than texts).  Null texts have no words.  With
    ``stem``, only the first so many bytes of a word count.
    """
    global _place
    raw, cuts = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    folded = table[raw]
    inside = folded != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = cuts[:-1][cuts[:-1] < len(raw)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    place = np.arange(len(raw)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(raw)]))
    longest = int(place.max()) + 1
    if longest > len(_place):
        _place = numbered(2 * longest)
    if stem:
        folded = np.where(place < stem, folded, 0)
    codes = np.add.reduceat(folded * _place[place], starts)
    return mix(codes), np.searchsorted(starts, cuts)


def gram_codes(codes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``k`` words; a text with fewer words gives its whole sequence as one.

    Returns the hashes and, for each text, the index of its first one.
    """
    n = np.diff(bounds)
    ends = np.repeat(bounds[1:], n)
    at = np.arange(len(codes))
    total = np.zeros(len(codes), np.uint64)
    for j, factor in enumerate(numbered(k, seed=7)):
        reach = at + j < ends
        total[reach] += codes[at[reach] + j] * factor + np.uint64(j + 1)
    keep = at + k <= ends
    short = (n > 0) & (n < k)
    keep[bounds[:-1][short]] = True
    return mix(total[keep]), np.r_[0, np.cumsum(np.where(short, 1, np.maximum(n - k + 1, 0)))]
