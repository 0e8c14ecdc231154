"""Words of many texts at once: their positions and 64-bit hashes as numpy arrays.

Everything works on the UTF-8 bytes of an Arrow array, without a Python object per word. The
hashes are polynomials in the bytes, so equal words (or word sequences) have equal hashes in every
task and run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20240601))
BYTE_CODE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32

# Blanks are the space and \t \n \v \f \r; every other byte belongs to a word.
NOT_BLANK = np.ones(256, bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False
# ASCII letters and digits, and every byte of characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
ALPHANUMERIC[128:] = True


def powers(factor: np.uint64, count: int) -> np.ndarray:
    """factor ** 0 to factor ** (count - 1), modulo 2 ** 64."""
    out = np.full(max(count, 1), factor, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)[:count]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts (large_string, no nulls) and the bounds of each text in them."""
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


class SpanHashes:
    """Hashes of any spans of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODE[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


@dataclass
class Words:
    """starts and ends: byte positions of each word. text: the number of its text. first: the
    number of each text's first word, and at the end the number of all words. hashes: one for
    each word."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and a hash of every run of `size` words within one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[self.text[at] == self.text[at + size - 1]]
        out = np.zeros(len(at), np.uint64)
        for step in range(size):
            out = out * BASE + self.hashes[at + step]
        return at, mix(out)


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray,
               hashes: SpanHashes | None = None) -> Words:
    """Maximal runs of the bytes that `in_word` marks; no word crosses a text's bounds."""
    inside = in_word[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(starts, bounds)
    return Words(starts, stops, np.repeat(np.arange(len(bounds) - 1), np.diff(first)), first,
                 (hashes or SpanHashes(data)).of(starts, stops))


def per_text(text: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sums by text number, as whole numbers."""
    return np.bincount(text, weights, count).astype(np.int64)
