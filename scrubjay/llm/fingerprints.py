"""Document fingerprints that add up: the fingerprint of a text is the sum of those of its paragraphs."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_text import LOWER, NOT_SPACE, append_columns, mix, span_hashes, text_bytes, words

#: Numbers modulo 2^64 that tell unequal texts apart, and numbers modulo 2^32 whose angle tells how alike two texts are.
EXACT, ALIKE = 4, 128
#: Words in a row that likeness looks at.
SHINGLE = 3
LAYOUT = np.dtype([("exact", "<u8", EXACT), ("alike", "<u4", ALIKE)])


def fingerprints(texts: pa.Array) -> np.ndarray:
    """The fingerprint of each text, null counting as empty.

    Each paragraph (line) is hashed to a wide vector: random numbers drawn from all of its bytes, and +1 or
    -1 in a place drawn from each run of three words that begins in it. A text's vector is their sum.
    """
    data, offsets = text_bytes(texts)
    out = np.zeros(len(texts), LAYOUT)
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    first = np.arange(len(texts)) + np.searchsorted(breaks, offsets[:-1])
    paragraph = span_hashes(data, starts, ends)
    for lane in range(EXACT):
        total = np.zeros(len(paragraph) + 1, np.uint64)
        np.cumsum(mix(paragraph + np.uint64(lane + 1)), out=total[1:])
        out["exact"][:, lane] = total[np.append(first[1:], len(paragraph))] - total[first]
    begins, stops, _ = words(data, offsets, NOT_SPACE)
    hashes = span_hashes(LOWER[data], begins, stops)
    home = np.searchsorted(starts, begins, side="right")
    run = hashes.copy()
    for step in range(1, SHINGLE):
        same = home[step:] == home[:-step]
        run[: len(same)] += mix(hashes[step:] + np.uint64(step)) * same
    run = mix(run)
    text_of = np.searchsorted(offsets, begins, side="right") - 1
    place = text_of * ALIKE + (run % np.uint64(ALIKE)).astype(np.int64)
    sign = np.where(run >> np.uint64(63), 1.0, -1.0)
    out["alike"] = np.bincount(place, sign, len(texts) * ALIKE).reshape(-1, ALIKE).astype(np.int64).astype(np.uint32)
    return out


def combine(prints: np.ndarray, others: np.ndarray, remove: bool = False) -> np.ndarray:
    """Fingerprints after the paragraphs of others are inserted, or deleted."""
    out = prints.copy()
    for part in LAYOUT.names:
        out[part] = prints[part] - others[part] if remove else prints[part] + others[part]
    return out


def likeness(prints: np.ndarray, others: np.ndarray) -> np.ndarray:
    """From 0, nothing in common, to 1, the same runs of words: the cosine of the second part. Two texts without words are alike only if equal."""
    a, b = (x["alike"].astype(np.int32).astype(np.float64) for x in (prints, others))
    length = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.where(length > 0, length, 1), 0, 1)
    return np.where((prints["exact"] == others["exact"]).all(axis=1), 1.0, cosine)


def printable(prints: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(p.tobytes()).decode() for p in prints], pa.string())


def fingerprint_texts(df: DataFrame, prints: dict[str, str], alike: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """df with a fingerprint for each text column named in prints, and the likeness of pairs of them.

    prints maps text columns to new columns; alike maps further new columns to two of the text columns.
    Fingerprints don't depend on the order of paragraphs; equal texts have equal ones. Null counts as empty.
    """
    alike = alike or {}
    fields = [*(T.StructField(c, T.StringType()) for c in prints.values()), *(T.StructField(c, T.DoubleType()) for c in alike)]

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        made = {c: fingerprints(batch.column(c)) for c in prints}
        return [*(printable(made[c]) for c in prints), *(pa.array(likeness(made[a], made[b])) for a, b in alike.values())]

    return append_columns(df, fields, next(iter(prints)), work)
