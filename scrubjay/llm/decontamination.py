"""Benchmark decontamination: find test passages in training texts with an FM-index per shard."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import ALPHANUMERIC, LOWER, append_columns, list_array, span_hashes, text_bytes, words
from .fm_index import FMIndex

#: Words of a window that must match in a row; an item of fewer words must match whole.
WINDOW = 13
#: Words of benchmark text searched in one pass, so that what each task receives has a fixed size.
PASS_WORDS = 1_000_000
#: Words in a row that a place must share with a benchmark item to enter the index.
GRAM = 3

FOUND = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("removal_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
]


@dataclass
class Phrases:
    """Distinct windows of benchmark items, their words numbered from 1, and the items that hold each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: list[list[str]]
    gram: int
    grams: np.ndarray


def phrases_of(items: list[tuple[str | None, np.ndarray]], window: int) -> Phrases:
    """The windows of items, given as their word hashes."""
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *[h for _, h in items]]))
    owners: dict[tuple[int, ...], set[str]] = {}
    for name, hashes in items:
        codes = (np.searchsorted(vocabulary, hashes) + 1).tolist()
        for i in range(max(len(codes) - window + 1, min(1, len(codes)))):
            owners.setdefault(tuple(codes[i : i + window]), set()).update([] if name is None else [name])
    lengths = np.array([len(w) for w in owners], np.int64)
    table = np.zeros((len(owners), window), np.int64)
    for i, w in enumerate(owners):
        table[i, : len(w)] = w
    gram = int(min(GRAM, lengths.min(initial=GRAM)))
    keys = [gram_keys(np.array(w), gram, len(vocabulary)) for w in owners]
    return Phrases(vocabulary, table, lengths, [sorted(x) for x in owners.values()], gram, np.unique(np.concatenate([np.zeros(0, np.int64), *keys])))


def gram_keys(codes: np.ndarray, gram: int, top: int) -> np.ndarray:
    """One number for each run of so many codes; 0 if a code in it is 0."""
    n = max(0, len(codes) - gram + 1)
    key, whole = np.zeros(n, np.int64), np.ones(n, bool)
    for i in range(gram):
        key = key * (top + 1) + codes[i : i + n]
        whole &= codes[i : i + n] > 0
    return key * whole


def search_shard(data: np.ndarray, offsets: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a shard of texts, which of them are hit, and pairs of a text and the window it holds.

    Only places that share a few words in a row with a window can take part in a match. They alone are
    indexed, with a break wherever others are left out.
    """
    starts, ends, firsts = words(data, offsets, ALPHANUMERIC)
    hashes = span_hashes(LOWER[data], starts, ends)
    n, top = len(hashes), len(phrases.vocabulary)
    hit = np.zeros(n + 1, np.int64)
    nothing = np.zeros(0, np.int64)
    if not n or not top:
        return starts, ends, firsts, hit[:n] > 0, np.zeros((0, 2), np.int64)
    known = np.zeros(1 << 16, bool)
    known[phrases.vocabulary >> np.uint64(48)] = True
    maybe = np.flatnonzero(known[hashes >> np.uint64(48)])
    place = np.minimum(np.searchsorted(phrases.vocabulary, hashes[maybe]), top - 1)
    codes = np.zeros(n, np.int64)
    codes[maybe] = np.where(phrases.vocabulary[place] == hashes[maybe], place + 1, 0)
    keys = gram_keys(codes, phrases.gram, top)
    begins = np.flatnonzero(keys)
    begins = begins[np.isin(keys[begins], phrases.grams)]
    live = np.zeros(n, bool)
    for i in range(phrases.gram):
        live[begins + i] = True
    origin = np.flatnonzero(live)
    if not len(origin):
        return starts, ends, firsts, hit[:n] > 0, np.zeros((0, 2), np.int64)
    text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    breaks = np.flatnonzero((np.diff(origin) > 1) | (np.diff(text_of[origin]) > 0)) + 1
    origin = np.insert(origin, breaks, -1)
    index = FMIndex(np.where(origin < 0, 0, codes[origin]), top)
    low, high = index.search(phrases.windows, phrases.lengths)
    window, at = index.locate(low, high)
    at = origin[at] if len(at) else nothing
    np.add.at(hit, at, 1)
    np.add.at(hit, at + phrases.lengths[window], -1)
    return starts, ends, firsts, np.cumsum(hit)[:n] > 0, np.unique(np.stack([text_of[at], window], axis=1), axis=0)


def benchmark_passes(benchmark: DataFrame, item_column: str, text_column: str, window: int, pass_words: int) -> Iterator[Phrases]:
    """Phrases of successive blocks of items, each of at most pass_words words or one item."""
    block: list[tuple[str | None, np.ndarray]] = []
    size = 0
    for row in benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).alias("text")).toLocalIterator():
        data, offsets = text_bytes(pa.array([row["text"]], pa.string()))
        starts, ends, _ = words(data, offsets, ALPHANUMERIC)
        if block and size + len(starts) > pass_words:
            yield phrases_of(block, window)
            block, size = [], 0
        block.append((row["item"], span_hashes(LOWER[data], starts, ends)))
        size += len(starts)
    yield phrases_of(block, window)


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW, pass_words: int = PASS_WORDS
) -> DataFrame:
    """docs with the passages that each text shares with benchmark items.

    A passage is an occurrence of `window` consecutive words of an item, or of a whole shorter item, in
    any case of A-Z and with any punctuation between words. New columns: n_words; n_hit, the words
    inside passages; removal_spans, the merged byte ranges of the text's UTF-8 form that hold them;
    items, the ids of the items found, sorted as strings. Null and empty texts have no words and no
    passages, a null item id marks words but isn't listed, an empty benchmark finds nothing. Columns of
    docs with these names are replaced. Each shard of texts is indexed and searched in the task that
    reads it, so nothing is shuffled; a large benchmark is searched in several passes over the same rows.
    """
    out = docs.withColumns({"removal_spans": F.lit(None).cast(FOUND[2].dataType), "items": F.lit(None).cast("array<string>")})
    for phrases in benchmark_passes(benchmark, item_column, item_text_column, window, pass_words):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        earlier = out.withColumnsRenamed({"removal_spans": "_earlier_spans", "items": "_earlier_items"})
        out = append_columns(earlier, FOUND, text_column, lambda batch, shared=shared: _mark(batch, text_column, shared.value)).drop("_earlier_spans", "_earlier_items")
    return out


def _mark(batch: pa.RecordBatch, text_column: str, phrases: Phrases) -> list[pa.Array]:
    data, offsets = text_bytes(batch.column(text_column))
    starts, ends, firsts, hit, pairs = search_shard(data, offsets, phrases)
    items = [set(x or ()) for x in batch.column("_earlier_items").to_pylist()]
    for text, window in pairs.tolist():
        items[text].update(phrases.owners[window])
    for text, spans in enumerate(batch.column("_earlier_spans").to_pylist()):
        for span in spans or ():
            low, high = np.searchsorted(starts, [offsets[text] + span["start"], offsets[text] + span["end"]])
            hit[low:high] = True
    before = np.concatenate([[False], hit[:-1]])
    before[firsts[firsts < len(hit)]] = False
    after = np.concatenate([hit[1:], [False]])
    after[firsts[1:][firsts[1:] > 0] - 1] = False
    opens, closes = np.flatnonzero(hit & ~before[: len(hit)]), np.flatnonzero(hit & ~after[: len(hit)])
    text_of = np.searchsorted(firsts, opens, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts[opens] - offsets[text_of]), pa.array(ends[closes] - offsets[text_of])], names=["start", "end"])
    total = np.concatenate([[0], np.cumsum(hit)])
    return [
        pa.array(np.diff(firsts).astype(np.int64)),
        pa.array(np.diff(total[firsts]).astype(np.int64)),
        list_array(spans, np.bincount(text_of, minlength=batch.num_rows)),
        pa.array([sorted(x) for x in items], pa.list_(pa.string())),
    ]


def contaminated() -> F.Column:
    """Whether at least a twentieth of a text's words lie in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words in benchmark passages, a digest of the items found, and the verdict."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
