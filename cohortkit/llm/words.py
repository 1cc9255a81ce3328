"""Word hashes of whole Arrow batches with numpy.

Texts are joined into one byte buffer. A word is a run of bytes that are not
separators; its 64-bit hash is a polynomial over its (ASCII lower-cased)
bytes, read off prefix sums, so no Python object is made per word. Hashes
depend only on the word's bytes: every task and every run agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Bytes hashed at a time: the arrays of 64-bit values stay near 16 MB each.
_BLOCK = 1 << 21

_codes = np.arange(256)
#: Separators for words in the sense of white space: space and 0x09 to 0x0D.
WHITE_SPACE = (_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D))
#: Separators for words of letters and digits; all non-ASCII bytes count as letters.
NOT_ALPHANUMERIC = ~(((_codes >= 48) & (_codes <= 57)) | ((_codes >= 65) & (_codes <= 90))
                     | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128))
LOWER = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a fixed one-to-one mapping)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_UP, _DOWN = _powers(_BASE, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


@dataclass
class Words:
    """The words of several texts: text i owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # The texts' bytes as they were, one after the other with a line feed behind each.
    raw: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.zeros(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _BLOCK, side="right")))
        if ends[j - 1] - at > _BLOCK:  # one word longer than a block: hash it piece by piece
            value = 0
            for k in range(int(at), int(ends[i]), _BLOCK):
                piece = np.array([0]), np.array([min(_BLOCK, int(ends[i]) - k)])
                part = _hash_spans(data[k:k + _BLOCK], *piece)
                value = (value * _BASE + int(part[0])) & _MASK
            out[i] = value
            i += 1
            continue
        values = _BYTE_VALUES[data[at:ends[j - 1]]] * _UP[:ends[j - 1] - at]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        lo, hi = starts[i:j] - at, ends[i:j] - at
        out[i:j] = mix((sums[hi] - sums[lo]) * _DOWN[lo])
        i = j
    return out


def hash_words(texts: list[bytes | None], separators: np.ndarray = WHITE_SPACE,
               fold_case: bool = True) -> Words:
    """Hashes of all words of ``texts``; a null text has no words.

    Words that differ only in the case of A-Z are equal unless ``fold_case`` is off.
    """
    joined = b"\n".join(t or b"" for t in texts) + b"\n"
    raw = np.frombuffer(joined, dtype=np.uint8)
    data = LOWER[raw] if fold_case else raw
    inside = ~separators[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t or b"") + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate([[0], np.cumsum(lengths)])
    return Words(_hash_spans(data, starts, ends), np.searchsorted(starts, text_starts),
                 starts, ends, raw)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` consecutive words, by its first word."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + hashes[k:len(hashes) - n + 1 + k])
    return out


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = 1 << 22) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text each.

    A longer text gets a slice of its own; no text is ever cut.
    """
    for batch in batches:
        column = batch.column(text)
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            part = batch.slice(at, to - at)
            yield part, part.column(text).cast(pa.binary()).to_pylist()
            at = to
