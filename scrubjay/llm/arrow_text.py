"""Texts of Arrow batches as NumPy arrays of bytes, words and hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text worked on at a time; arrays of eight bytes per text byte then stay small.
SLICE_BYTES = 1 << 18

SPACES = b"\t\n\x0b\x0c\r "


def append_columns(df: DataFrame, fields: list[T.StructField], column: str, work: Callable[[pa.RecordBatch], list[pa.Array]]) -> DataFrame:
    """df with fields, made by work from slices of batches that hold a bounded amount of text in column.

    Columns of df that have a new field's name are replaced.
    """
    names = {f.name.lower() for f in fields}
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in names or c == column])
    schema = T.StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                made = work(part)
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=schema.names)

    return kept.mapInArrow(run, schema)


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most limit text bytes; a longer text is a slice of its own.

    After the last one, memory that work on them has freed goes back to the system, as workers may stay idle for long.
    """
    _, offsets = text_bytes(batch.column(column))
    start, n = 0, batch.num_rows
    while start < n:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, min(end, n) - start)
        start = end
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, and the offset of each (one more than texts). Null counts as empty."""
    column = column.cast(pa.large_string()) if not pa.types.is_large_string(column.type) else column
    if column.null_count:
        column = column.fill_null("")
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64, len(column) + 1, column.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    return np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8), offsets - first


def byte_class(characters: bytes, negate: bool = False) -> np.ndarray:
    """A table of 256 flags for the listed bytes, or for all others."""
    table = np.full(256, negate)
    table[list(characters)] = not negate
    return table


#: Lower-cases A-Z and nothing else.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words made of digits, letters and every character beyond ASCII; any other character parts them.
ALPHANUMERIC = byte_class(bytes(range(0x30)) + bytes(range(0x3A, 0x41)) + bytes(range(0x5B, 0x61)) + bytes(range(0x7B, 0x80)), negate=True)
#: Words made of anything but white space.
NOT_SPACE = byte_class(SPACES, negate=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE and its inverse modulo 2^64 to the powers below n."""
    up = np.full(n, BASE, np.uint64)
    down = np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit polynomial hash of data[start:end] for each span, from one running sum."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(1 << max(SLICE_BYTES, len(data)).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in bytes, and the number of each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before)
    after = inside[1:].copy()
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside[:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Lists of so many successive values each."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), values)
