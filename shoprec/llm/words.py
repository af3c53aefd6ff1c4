"""Vectorised word hashing of Arrow text batches.

Texts are cut into words and hashed with numpy on the raw UTF-8 bytes, so no
Python string exists per word.  A ``table`` for :meth:`bytes.translate` says
which bytes separate words (they map to a space) and how letters fold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

SPACE = 32
_U = np.uint64
_BLOCK = 1 << 17  # bytes hashed at a time: the temporaries, about 25 times as large, stay in the CPU cache
_STEP = 4096


def byte_table(separators: bytes, lower: bool = True) -> bytes:
    """Translation table: separators become spaces, A-Z fold to a-z if ``lower``."""
    table = bytearray(range(256))
    if lower:
        table[65:91] = range(97, 123)
    for b in separators:
        table[b] = SPACE
    return bytes(table)


BLANKS = bytes([32, *range(9, 14)])
WORDS = byte_table(BLANKS)  # words are runs of anything but blanks
EXACT_WORDS = byte_table(BLANKS, lower=False)
ALNUM_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    x = x ^ (x >> _U(32))
    x = x * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.array([pow(base, i, 1 << 64) for i in range(n)], dtype=_U)


_BASE = 0x9E3779B97F4A7C15
_LOW = _powers(_BASE, _STEP)


@dataclass
class Words:
    """Word hashes of a batch; document i owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.first[i]:self.first[i + 1]]


def text_bytes(texts: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(translated bytes, offsets): text i is ``bytes[offsets[i]:offsets[i + 1]]``; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if texts.buffers()[2] is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    raw = memoryview(texts.buffers()[2])[offsets[0]:offsets[-1]]
    return np.frombuffer(bytes(raw).translate(table), dtype=np.uint8), offsets - offsets[0]


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin; a word never crosses two texts."""
    inside = data != SPACE
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def _hash_block(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word; ``starts`` are relative to ``data``, which begins with a word."""
    inside = data != SPACE
    at = np.cumsum(inside)[starts] - 1
    letters = data[inside].astype(_U) + _U(1)
    place = np.arange(len(letters)) - np.repeat(at, np.diff(at, append=len(letters)))
    letters *= _LOW[place & (_STEP - 1)]
    if (longest := int(place.max())) >= _STEP:
        letters *= _powers(pow(_BASE, _STEP, 1 << 64), longest // _STEP + 1)[place // _STEP]
    return mix(np.add.reduceat(letters, at))


def hash_words(texts: pa.Array, table: bytes = WORDS) -> Words:
    """64-bit hashes of all words of whole texts, in order."""
    data, offsets = text_bytes(texts, table)
    starts = word_starts(data, offsets)
    out, i = [], 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        end = starts[j] if j < len(starts) else len(data)
        out.append(_hash_block(data[starts[i]:end], starts[i:j] - starts[i]))
        i = j
    hashes = np.concatenate(out) if out else np.zeros(0, _U)
    return Words(hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words of one text (none if it is shorter)."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = np.full(n, _U(width))
    for j in range(width):
        out = out * _U(0xA0761D6478BD642F | 1) + hashes[j:j + n]
    return mix(out)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a shorter text is one shingle, an empty one has none."""
    if 0 < len(hashes) < width:
        width = len(hashes)
    return np.unique(windows(hashes, width))


def text_parts(texts: pa.Array, limit: int = 2 << 20) -> Iterator[pa.Array]:
    """The array cut into parts of about ``limit`` text bytes (one text at least)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield texts.slice(at, to - at)
        at = to


def text_udf(function: Callable[[pa.Array], pa.Array], returns: str):
    """Arrow UDF of one text column that gives ``function`` a few megabytes of text at a time."""
    @F.arrow_udf(returns)
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in text_parts(texts)] or [function(texts)])
    return run


def struct_array(**columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
