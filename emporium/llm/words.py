"""Words of a whole Arrow batch as NumPy arrays, straight from its UTF-8 bytes.

A word is a run of anything but ASCII white space. Its hash is a polynomial over
its bytes, read off running sums, so no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

STEP_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        steps = [np.full(max(n, STEP_BYTES), base, np.uint64) for base in (_BASE, _INVERSE)]
        for s in steps:
            s[0] = 1
        _powers = tuple(np.cumprod(s) for s in steps)
    return _powers


@dataclass
class Words:
    """The words of ``docs`` texts: for each, its text's number, place in the bytes and hash."""

    docs: int
    data: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.doc, minlength=self.docs)


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True  # texts lie side by side
    start = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]])[:len(data)] | inside & first[:-1])
    end = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[:len(data)] | first[1:])) + 1
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * down[start])
    return Words(len(offsets) - 1, data, np.searchsorted(offsets, start, "right") - 1, start, end, hashes)


def read_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) for stretches of a string column with about STEP_BYTES of text each; a null is empty."""
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + STEP_BYTES, "right")) - 1)
        yield start, stop, _words(data[ends[start]:ends[stop]], ends[start:stop + 1] - ends[start])
        start = stop
