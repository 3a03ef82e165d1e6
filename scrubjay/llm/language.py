"""Language identification with hyperdimensional profiles."""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import append_columns, text_bytes

#: Length of a profile.
WIDTH = 1024
#: Letters in a row that make an n-gram.
GRAM = 3
#: Kinds of letters told apart; a letter's kind is its code point modulo this, and 0 is what parts words.
KINDS = 47
#: Labelled documents per language that a prototype is learned from, at most.
LEARNED = 2000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_kinds() -> np.ndarray:
    """The kind of every code point: 0 unless it is a letter. Capitals count as their small letter."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            kinds[code] = ord(chr(code).lower()[0]) % KINDS + 1
    return kinds


@lru_cache(maxsize=1)
def gram_vectors() -> np.ndarray:
    """A profile for every n-gram: the product of its letters' random vectors of +1 and -1, each rotated by its place."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (KINDS + 1, WIDTH))
    grams = np.ones((1, WIDTH), np.int8)
    for place in range(GRAM):
        grams = (grams[:, None, :] * np.roll(letters, GRAM - 1 - place, axis=1)[None, :, :]).reshape(-1, WIDTH)
    return grams


def profiles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sum of each text's n-gram vectors, scaled to length 1, and whether it has a letter."""
    data, offsets = text_bytes(column)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    kinds = letter_kinds()[codes].astype(np.int32)
    out = np.zeros((len(column), WIDTH), np.float32)
    lettered = np.zeros(len(column), bool)
    for i in range(len(column)):
        own = kinds[begins[i] : begins[i + 1]]
        lettered[i] = own.any()
        if lettered[i]:
            own = np.concatenate([[0], own[(own > 0) | (np.concatenate([[1], own[:-1]]) > 0)], [0]])
            keys = np.zeros(len(own) - GRAM + 1, np.int32)
            for place in range(GRAM):
                keys = keys * (KINDS + 1) + own[place : place + len(keys)]
            counts = np.bincount(keys)
            seen = np.flatnonzero(counts)
            out[i] = counts[seen].astype(np.float32) @ gram_vectors()[seen].astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    return out / np.where(length > 0, length, 1), lettered


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang", per_language: int = LEARNED) -> tuple[list[str], np.ndarray]:
    """The languages of labelled texts and the prototype of each, the scaled sum of its profiles.

    per_language bounds the texts learned from: those whose hash is smallest, so that the choice doesn't
    depend on how rows are stored. Rows without a text or language are left out. Each task sums its own
    profiles; one sum for each task and language is gathered.
    """
    text, language = F.col(text_column), F.col(language_column)
    rows = labelled.where(text.isNotNull() & language.isNotNull()).select(language.cast("string").alias("lang"), text.alias("text"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]) if counts else F.lit(None)
    chosen = rows.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)) < share[F.col("lang")]) if counts else rows

    def summed(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                made, _ = profiles(part.column("text"))
                for i, name in enumerate(part.column("lang").to_pylist()):
                    sums[name] = sums.get(name, 0) + made[i].astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], names=["lang", "sum"])

    parts = chosen.mapInArrow(summed, "lang string, sum array<double>")
    total = parts.select("lang", F.posexplode("sum")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    found = total.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias("sum")).orderBy("lang").collect()
    names = [r["lang"] for r in found]
    sums = np.array([r["sum"] for r in found], np.float32).reshape(len(names), WIDTH)
    return names, sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def identify(column: pa.Array, names: list[str], prototypes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The language whose prototype has the largest cosine with each text's profile, and that cosine."""
    made, lettered = profiles(column)
    if not names:
        return [UNKNOWN] * len(column), np.zeros(len(column))
    cosine = made @ prototypes.T
    best = cosine.argmax(axis=1)
    return [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0).astype(np.float64)


def identify_languages(docs: DataFrame, names: list[str], prototypes: np.ndarray, text_column: str = "text") -> DataFrame:
    """docs with lang_pred, the likeliest of the learned languages, and score, its cosine from 0 to 1.

    Texts that are null or have no letter get `und` and 0. Columns of docs with these names are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast((names, prototypes))

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        found, score = identify(batch.column(text_column), *model.value)
        return [pa.array(found, pa.string()), pa.array(score)]

    return append_columns(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())], text_column, work)


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents, chosen by id, is never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", held_out.alias("held_out"))
    names, prototypes = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), names, prototypes).select("doc_id", "held_out", "lang_pred", "score")
