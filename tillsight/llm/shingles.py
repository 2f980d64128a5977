"""Sets of word shingles, hashed for many texts at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
TEXTS_AT_ONCE = 512
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit integers

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size - 1``, modulo 2 to the 64."""
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def spread(codes: np.ndarray) -> np.ndarray:
    """Mix 64-bit codes so that close inputs end up far apart."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def word_codes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word of texts that lie end to end in ``data``, and the number of words up to each end.

    A word's code is its polynomial hash, taken from one running sum over all bytes.
    """
    size = max(CHUNK_BYTES, 1 << len(data).bit_length())
    running = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LOWER[data] * powers(BASE, size)[:len(data)], out=running[1:])
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    starting = inside[:-1].copy()
    starting[1:] &= ~inside[:-2]
    border = ends[ends < len(data)]
    starting[border] = inside[border]
    starts = np.flatnonzero(starting)
    ending = inside[:-1] & ~inside[1:]
    ending[border[border > 0] - 1] = inside[border[border > 0] - 1]
    stops = np.flatnonzero(ending) + 1
    codes = (running[stops] - running[starts]) * powers(pow(BASE, -1, 1 << 64), size)[starts]
    return spread(codes + (stops - starts).astype(np.uint64)), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The set of ``words``-word shingles of each text as a rising array of 64-bit codes.

    Words are runs of characters other than ASCII white space, with A to Z in
    lower case.  A text with fewer words has its whole sequence as one shingle;
    a null text or one without words has none.
    """
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _shingle_sets(texts.slice(start, TEXTS_AT_ONCE).fill_null("").cast(pa.large_string()), words)


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    multipliers = powers(BASE, words + 1)[1:]
    first = 0
    while first < len(texts):
        # Texts are hashed in chunks of bounded size; a longer text is a chunk of its own.
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES)) - 1)
        last = min(last, len(texts))
        codes, upto = word_codes(whole[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        n = max(len(codes) - words + 1, 0)
        shingles = np.zeros(n, np.uint64)
        for at in range(words):
            shingles += codes[at:n + at] * multipliers[at]
        shingles = spread(shingles).view(np.int64)
        for start, stop in zip(upto[:-1], upto[1:]):
            if stop - start < words:
                short = codes[start:stop]
                yield spread(np.sum(short * multipliers[:len(short)], keepdims=True) + np.uint64(len(short))).view(
                    np.int64) if len(short) else np.zeros(0, np.int64)
                continue
            found = np.sort(shingles[start:stop - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        first = last


def set_id(shingles: np.ndarray) -> int | None:
    """A 64-bit digest that names a shingle set; none for the empty set."""
    if not len(shingles):
        return None
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
