"""Sets of word shingles and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from .arrow_text import LOWER, NOT_SPACE, mix, span_hashes, text_bytes, words

#: Numbers worked on at a time for the signature of a long text.
BLOCK = 1 << 16


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct runs of `size` words, A-Z in lower case and white space aside.

    A text of fewer words has one, all of its words; a text without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets, NOT_SPACE)
    hashes = span_hashes(LOWER[data], starts, ends)
    runs = hashes.copy()
    for step in range(1, size):
        runs[: len(runs) - step] = mix(runs[: len(runs) - step] + np.uint64(step)) + hashes[step:]
    for first, last in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if last - first >= size:
            yield np.unique(runs[first : last - size + 1])
        elif last > first:
            whole = hashes[first : first + 1]
            for step in range(1, last - first):
                whole = mix(whole + np.uint64(step)) + hashes[first + step]
            yield mix(whole + np.uint64(size))
        else:
            yield np.zeros(0, np.uint64)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest product of any shingle with each factor, as 16 bits."""
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), BLOCK // len(factors)):
        np.minimum(least, (shingles[start : start + BLOCK // len(factors), None] * factors).min(axis=0), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2")


def factors(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)) | np.uint64(1)


def digest(shingles: np.ndarray) -> int:
    """A number that equal sets share and others don't."""
    twice = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else 0], np.uint64)
    return int(mix(mix(twice[:1]) + twice[1:]).view(np.int64)[0])
