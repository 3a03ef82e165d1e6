"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces."""

from __future__ import annotations

import hashlib
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from .arrow_text import text_bytes, text_slices

#: Unicode's white space; letters and numbers are told by their category.
SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that are words of their own where they begin one.
ENDINGS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]
#: Bytes of successive texts that share one table of distinct words, at most; a longer text has its own.
CHUNK_BYTES = 48 << 20
PACKING = pa.Codec("zstd")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 1 for letters, 2 for numbers, 3 for white space, else 0."""
    kinds = np.array([{"L": 1, "N": 2}.get(unicodedata.category(chr(c))[0], 0) for c in range(sys.maxunicode + 1)], np.uint8)
    kinds[SPACE] = 3
    return kinds


def word_starts(data: np.ndarray, offsets: np.ndarray, special: list[str]) -> np.ndarray:
    """Where the words of byte-level vocabularies begin in UTF-8 texts; each lasts until the next one or its text's end.

    A word is a run of letters, of numbers or of other characters, with the space before it if there is one,
    or white space up to the last character before a word. Some endings after an apostrophe, and special
    tokens, are words of their own.
    """
    raw = data.tobytes()
    edges, inside = [offsets], []
    for token in map(str.encode, special):
        at = raw.find(token)
        while at >= 0:
            if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(token) - 1, side="right"):
                edges.append(np.array([at, at + len(token)]))
                inside.append((at, at + len(token)))
            at = raw.find(token, at + len(token))
    first_byte = np.flatnonzero((data & 0xC0) != 0x80)
    code = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(code)
    kind = character_kinds()[code]
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(first_byte, np.concatenate(edges))] = True
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins |= edge
    space, blank = kind == 3, code == 32
    start = begins[:n].copy()
    start[1:] &= edge[1:n] | space[1:] | ~blank[:-1]
    start[:-1] |= space[:-1] & begins[1:n] & ~edge[1:n]
    quotes = np.flatnonzero(start & (code == 39))
    for ending in ENDINGS:
        letters = [ord(c) for c in ending[1:]]
        found = quotes[quotes + len(letters) < n]
        for i, letter in enumerate(letters, 1):
            found = found[(code[found + i] == letter) & ~edge[found + i]]
        start[found + 1] = False
        after = found + len(ending)
        start[after[after < n]] = True
    starts = first_byte[start]
    for a, b in inside:
        starts = starts[(starts <= a) | (starts >= b)]
    return starts


@lru_cache(maxsize=1)
def load_tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def special_tokens(source: str) -> list[str]:
    return [t["content"] for t in json.loads(source).get("added_tokens", [])]


@lru_cache(maxsize=1)
def pieces(source: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer = load_tokenizer(source)
    alphabet = {}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for i, byte in enumerate([*plain, *(b for b in range(256) if b not in plain)]):
        alphabet[chr(byte if i < len(plain) else 256 + i - len(plain))] = byte
    special = set(special_tokens(source))
    size = tokenizer.get_vocab_size(with_added_tokens=True)
    names = [tokenizer.id_to_token(i) or "" for i in range(size)]
    return [n.encode() if n in special else bytes(alphabet[c] for c in n) for n in names]




def pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2^24, bytes of equal weight side by side, compressed."""
    return PACKING.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes(), asbytes=True)


def unpack(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(PACKING.decompress(packed, 3 * n), np.uint8).reshape(3, n).astype(np.int32) if n else np.zeros((3, 0), np.int32)
    return planes[0] | planes[1] << 8 | planes[2] << 16


def chunks(batch: pa.RecordBatch, text_column: str, special: list[str]) -> Iterator[tuple[int, pa.RecordBatch, pa.Array, np.ndarray, np.ndarray]]:
    """Parts of a batch: a key made from its distinct words, its rows, those words from the most frequent on, the places where texts begin, and each word's number."""
    for part in text_slices(batch, text_column, CHUNK_BYTES):
        data, offsets = text_bytes(part.column(text_column))
        pieces_, done = [], 0
        for piece in text_slices(part, text_column):
            own, places = text_bytes(piece.column(text_column))
            pieces_.append(word_starts(own, places, special) + done)
            done += len(own)
        starts, pieces_ = np.concatenate(pieces_), []
        begins = np.searchsorted(starts, offsets)
        words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
        del starts
        coded = words.dictionary_encode()
        del words
        indices = coded.indices.to_numpy()
        times = np.bincount(indices, minlength=len(coded.dictionary))
        order = np.argsort(-times, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        distinct = coded.dictionary.take(pa.array(order)).cast(pa.string())
        digest = hashlib.blake2b(digest_size=8)
        for buffer in (*distinct.buffers()[1:], pa.py_buffer(times[order])):
            digest.update(buffer or b"")
        yield int.from_bytes(digest.digest(), "little", signed=True), part, distinct, begins, number[indices]


def encode_texts(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """docs with token_ids, each text's ids as little-endian 32-bit numbers, and decoded, the text they stand for.

    The tokenizer is a JSON file with a byte-level BPE vocabulary. Texts are split into words, and the
    texts of a batch become numbers into the table of the batch's distinct words; these tables meet by word,
    so that each distinct word is encoded once, and go back to their texts by number. Ids become text again
    through the table of pieces, which is as long as the vocabulary. Null counts as empty. Columns of docs
    with these names are replaced. docs is read twice and must be a stored table or as stable as one: if
    its batches differ between the readings, the job stops with an error.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        source = docs.sparkSession.sparkContext.broadcast(file.read())
    special = special_tokens(source.value)
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("token_ids", "decoded", "_chunk", "_packed", "_n") and c != text_column))
    others = [f for f in docs.schema.fields if f.name != text_column]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, part, _, places, numbers in chunks(batch, text_column, special):
                packed = [pack(numbers[a:b]) for a, b in zip(places[:-1], places[1:], strict=True)]
                own = [part.column(f.name) for f in others]
                yield pa.RecordBatch.from_arrays([*own, pa.array([key] * len(packed), pa.int64()), pa.array(packed, pa.binary()), pa.array(np.diff(places), pa.int32())], names=numbered.names)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, _, distinct, _, _ in chunks(batch, text_column, special):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distinct), key)), pa.array(np.arange(len(distinct), dtype=np.int32)), distinct], names=["_chunk", "number", "word"])

    narrow = "<u2" if load_tokenizer(source.value).get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(source.value)
        last: tuple[str | None, bytes] = (None, b"")
        for batch in batches:
            coded = batch.column("word").dictionary_encode()
            names = coded.dictionary.to_pylist()
            new = [w for w in names if w != last[0]]
            ids = dict(zip(new, (np.array(e.ids, narrow).tobytes() for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True)) | dict([last])
            made = pa.array([ids[w] for w in names], pa.binary()).take(coded.indices)
            if names:
                last = (names[-1], ids[names[-1]])
            yield pa.RecordBatch.from_arrays([batch.column("_chunk"), batch.column("number"), made], names=["_chunk", "number", "ids"])

    def join(texts: pa.Table, table: pa.Table) -> pa.Table:
        numbers = table.column("number").to_numpy()
        order = np.argsort(numbers, kind="stable")
        order = order[np.diff(numbers[order], prepend=-1) > 0]
        ids = table.column("ids").take(pa.array(order)).combine_chunks()
        ends = np.cumsum(pc.binary_length(ids).to_numpy() // np.dtype(narrow).itemsize)
        flat = np.frombuffer(b"".join(ids.to_pylist()), narrow).astype("<u4")
        counts = np.diff(ends, prepend=0)
        begins = ends - counts
        pieces_ = pieces(source.value)
        encoded, decoded = [], []
        for packed, n in zip(texts.column("_packed").to_pylist(), texts.column("_n").to_pylist(), strict=True):
            words = unpack(packed, n)
            if n and words.max() >= len(order):
                raise RuntimeError("the documents changed between two readings; store them as a table first")
            each = counts[words]
            stops = np.cumsum(each)
            own = flat[np.repeat(begins[words] - stops + each, each) + np.arange(stops[-1] if n else 0)]
            encoded.append(own.tobytes())
            decoded.append(b"".join([pieces_[i] for i in own.tolist()]).decode("utf-8", "replace"))
        return texts.select([f.name for f in others]).append_column("token_ids", pa.array(encoded, pa.binary())).append_column("decoded", pa.array(decoded, pa.string()))

    numbered = T.StructType([*others, T.StructField("_chunk", T.LongType()), T.StructField("_packed", T.BinaryType()), T.StructField("_n", T.IntegerType())])
    made = T.StructType([*others, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    # Both readings take all columns, as batches are cut by the bytes of all of them.
    distinct = docs.mapInArrow(list_words, "_chunk long, number int, word string")
    encoded = distinct.repartition("word").sortWithinPartitions("word").mapInArrow(encode, "_chunk long, number int, ids binary")
    return docs.mapInArrow(number, numbered).groupBy("_chunk").cogroup(encoded.groupBy("_chunk")).applyInArrow(join, made)


def tokens_of_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document with the number of its tokens and digests of the ids and of the text decoded from them."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
