"""Stretches of text that repeat themselves word for word, such as the loops of a failed generator, found and collapsed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_text import NOT_SPACE, append_columns, mix, span_hashes, text_bytes, words
from .suffix_tree import runs

#: Words of the windows that must come again nearby for a stretch to be searched. In a run of SHORTEST words and TIMES
#: periods, every window of up to nine words comes again one period on or back.
WINDOW = 8
SHORTEST, TIMES = 24, 3
#: Rounds that shrink stretches before they are searched; more of them save time and change nothing else.
ROUNDS = 8

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]), False)


def stretches(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """First and last word (one more) of the stretches that can hold a run, from each word's hash and text number.

    A window that doesn't come again within a third of its stretch is in no run and parts the stretch.
    """
    count = len(hashes) - WINDOW + 1
    if count < 1:
        return np.zeros((0, 2), np.int64)
    windows = hashes[:count].copy()
    for step in range(1, WINDOW):
        windows = mix(windows + np.uint64(step)) + hashes[step : step + count]
    windows = mix(windows) + texts[:count].astype(np.uint64)
    order = np.argsort(windows, kind="stable")
    gaps = np.where(np.diff(windows[order]) == 0, np.diff(order), len(hashes))
    nearest = np.empty(count, np.int64)
    nearest[order] = np.minimum(np.append(gaps, len(hashes)), np.insert(gaps, 0, len(hashes)))
    live = np.flatnonzero((texts[:count] == texts[WINDOW - 1 :]) & (nearest < len(hashes)))
    spans = np.zeros((0, 2), np.int64)
    for _ in range(ROUNDS):
        opens = np.flatnonzero(np.diff(live, prepend=-2) != 1)
        sizes = np.diff(np.append(opens, len(live)))
        spans = np.stack([live[opens], live[opens] + sizes + WINDOW - 1], axis=1)
        length = np.repeat(sizes + WINDOW - 1, sizes)
        kept = (length >= SHORTEST) & (nearest[live] * TIMES <= length)
        if kept.all():
            break
        live = live[kept]
    return spans


def runs_of_texts(texts: pa.Array) -> list[pa.Array]:
    """The runs of each text, and the text with one period of each, its words joined by single spaces."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets, NOT_SPACE)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    hashes = span_hashes(data, starts, ends)
    found, dropped = [], np.zeros(len(starts) + 1, np.int64)
    for first, last in stretches(hashes, text_of).tolist():
        symbols = np.unique(hashes[first:last], return_inverse=True)[1] + 1
        found.append(runs(symbols.tolist(), SHORTEST, TIMES) + [first, 0, 0])
    found = np.concatenate([np.zeros((0, 3), np.int64), *found])
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    edges = np.zeros(len(data) + 2, np.int32)
    edges[starts[kept]] += 1
    edges[ends[kept]] -= 1
    chosen = np.cumsum(edges[:-1], dtype=np.int32) > 0
    spaces = ends[kept[:-1][text_of[kept[:-1]] == text_of[kept[1:]]]]
    chosen[spaces] = True
    joined = np.append(data, np.uint8(32))
    joined[spaces] = 32
    bounds = np.concatenate([[0], np.cumsum(chosen)])[offsets].astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(bounds), pa.py_buffer(joined[chosen]))
    home = text_of[found[:, 0]] if len(found) else np.zeros(0, np.int64)
    columns = [found[:, 0] - firsts[home], found[:, 1], found[:, 2]]
    counts = np.searchsorted(home, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(counts), pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])), collapsed]


def collapse_runs(df: DataFrame, text_column: str = "text") -> DataFrame:
    """df with the runs of each text and the text without their repetitions.

    Words are what white space parts. A run is a longest stretch of 24 words or more that repeats with its smallest
    period, three times at least; `runs` lists start (word number from 0), length and period in order of start, then
    period. `collapsed` has the words that no run holds after its first period, joined by single spaces.
    A null or empty text has no runs and collapses to an empty text. Columns of df with these names are replaced.

    Stretches whose windows of eight words come again nearby are searched with suffix trees of the stretch and of its
    reverse; no other stretch can hold a run.
    """
    fields = [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return append_columns(df, fields, text_column, lambda batch: runs_of_texts(batch.column(text_column)))
