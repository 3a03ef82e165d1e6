"""Toxicity scores from a small convolutional network over hashed word embeddings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .arrow_text import ALPHANUMERIC, LOWER, append_columns, mix, span_hashes, text_bytes, words

#: Rows of the embedding table; a word's row is its hash modulo this, and the last row, for what surrounds a text, stays 0.
ROWS = 1 << 16
#: Numbers per word, words under a filter, and filters of each width.
DEPTH, WIDTHS, FILTERS = 12, (1, 2, 3), 8
#: Bytes at a word's start that are embedded beside the whole word.
STEMS = (4, 5)
#: Labelled documents learned from, at most: the toxic ones first, up to half of these.
LEARNED = 6000
STEPS, BATCH, RATE = 500, 64, 0.05
#: The score from which a document is called toxic, in every language.
THRESHOLD = 0.3


@dataclass
class Model:
    table: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    base: float
    #: Log-likelihood of each table row in each language, and what to add to the network's output there.
    languages: np.ndarray
    shifts: np.ndarray


def embedded_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The table rows of each word, for its whole and its stems, with padding after each text; and where texts begin."""
    data, offsets = text_bytes(texts)
    starts, ends, firsts = words(data, offsets, ALPHANUMERIC)
    lower = LOWER[data]
    pad = max(WIDTHS)
    place = np.arange(len(starts)) + pad * np.repeat(np.arange(len(texts)), np.diff(firsts))
    rows = np.full((len(starts) + pad * len(texts), 1 + len(STEMS)), ROWS, np.int32)
    rows[place, 0] = span_hashes(lower, starts, ends) % np.uint64(ROWS)
    for i, stem in enumerate(STEMS, 1):
        rows[place, i] = mix(span_hashes(lower, starts, np.minimum(ends, starts + stem)) + np.uint64(i)) % np.uint64(ROWS)
    return rows, firsts[:-1] + pad * np.arange(len(texts))


def vectors_of(model: Model, rows: np.ndarray) -> np.ndarray:
    """Each word's vector, the sum of its rows."""
    total = model.table[rows[:, 0]]
    for i in range(1, rows.shape[1]):
        total += model.table[rows[:, i]]
    return total


def filtered(model: Model, vectors: np.ndarray) -> np.ndarray:
    """The output of every filter at every word."""
    out = np.empty((len(vectors), len(WIDTHS) * FILTERS), np.float32)
    for k, width in enumerate(WIDTHS):
        own = slice(k * FILTERS, (k + 1) * FILTERS)
        total = vectors @ model.filters[0][:, own]
        for step in range(1, width):
            total[:-step] += vectors[step:] @ model.filters[step][:, own]
        out[:, own] = total
    return out + model.bias


def outputs(model: Model, texts: pa.Array) -> np.ndarray:
    """The network's output for each text, moved by what calibration found for its likeliest language."""
    if not len(texts):
        return np.zeros(0)
    rows, begins = embedded_rows(texts)
    pooled = np.maximum.reduceat(filtered(model, vectors_of(model, rows)), begins)
    language = np.add.reduceat(model.languages[rows[:, 0]], begins).argmax(axis=1)
    return np.maximum(pooled, 0) @ model.weights + model.base + model.shifts[language]


def train(texts: list[str], toxic: np.ndarray, languages: list[str | None]) -> Model:
    """Fit the network by gradient descent on three quarters of the texts, and each language's threshold on the rest.

    A language's shift moves the output that parts its toxic texts best to THRESHOLD. Languages with too few
    texts to tell take the threshold of all.
    """
    rng = np.random.default_rng(5)
    n_filters = len(WIDTHS) * FILTERS
    names = sorted({x for x in languages if x})
    model = Model(
        rng.normal(0, 0.02, (ROWS + 1, DEPTH)).astype(np.float32),
        rng.normal(0, 0.3, (max(WIDTHS), DEPTH, n_filters)).astype(np.float32),
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.3, n_filters).astype(np.float32),
        -1.0,
        np.zeros((ROWS + 1, max(1, len(names))), np.float32),
        np.zeros(max(1, len(names))),
    )
    model.table[ROWS] = 0
    if len(set(toxic.tolist())) < 2:
        model.weights[:] = 0
        model.base = 20.0 if toxic.any() else -20.0
        return model
    prepared = [embedded_rows(pa.array([t]))[0] for t in texts]
    for k, name in enumerate(names):
        own = [r[:, 0] for r, x in zip(prepared, languages, strict=True) if x == name]
        counts = np.bincount(np.concatenate(own), minlength=ROWS + 1) + 0.1
        model.languages[:, k] = np.log(counts / counts.sum())
    model.languages[ROWS] = 0
    order = rng.permutation(len(texts))
    fit, rest = order[: len(order) * 3 // 4], order[len(order) * 3 // 4 :]
    yes, no = fit[toxic[fit] == 1], fit[toxic[fit] == 0]
    squares = {k: np.full_like(getattr(model, k), 1e-3) for k in ("table", "filters", "bias", "weights")}

    def move(name: str, where, gradient: np.ndarray) -> None:
        squares[name][where] += gradient * gradient
        getattr(model, name)[where] -= RATE * gradient / np.sqrt(squares[name][where])

    for _ in range(STEPS if len(yes) and len(no) else 0):
        batch = np.concatenate([rng.choice(yes, BATCH // 2), rng.choice(no, BATCH // 2)])
        rows = np.concatenate([prepared[i] for i in batch])
        begins = np.concatenate([[0], np.cumsum([len(prepared[i]) for i in batch])[:-1]])
        vectors = vectors_of(model, rows)
        out = filtered(model, vectors)
        pooled = np.maximum.reduceat(out, begins)
        chance = 1 / (1 + np.exp(-np.clip(np.maximum(pooled, 0) @ model.weights + model.base, -30, 30)))
        error = ((chance - toxic[batch]) / BATCH).astype(np.float32)
        back = error[:, None] * model.weights * (pooled > 0)
        top = np.stack([begins[i] + out[begins[i] : begins[i] + len(prepared[b])].argmax(axis=0) for i, b in enumerate(batch)])
        change = np.zeros_like(model.filters)
        moved_rows, moves = [], []
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for step in range(width):
                at = np.minimum(top[:, own] + step, len(rows) - 1)
                change[step][:, own] = np.einsum("bfd,bf->df", vectors[at], back[:, own])
                to_words = back[:, own, None] * model.filters[step][:, own].T
                for side in range(rows.shape[1]):
                    moved_rows.append(rows[at, side].ravel())
                    moves.append(to_words.reshape(-1, DEPTH))
        touched, inverse = np.unique(np.concatenate(moved_rows), return_inverse=True)
        gradient = np.zeros((len(touched), DEPTH), np.float32)
        np.add.at(gradient, inverse, np.concatenate(moves))
        gradient[touched == ROWS] = 0
        move("weights", slice(None), np.maximum(pooled, 0).T @ error)
        move("bias", slice(None), back.sum(axis=0))
        move("filters", slice(None), change)
        move("table", touched, gradient)
        model.base -= RATE * float(error.sum())
    if len(rest):
        logits = np.concatenate([outputs(model, pa.array([texts[i]], pa.string())) for i in rest])
        general = best_cut(logits, toxic[rest])
        for k in range(len(model.shifts)):
            own = [i for i, r in enumerate(rest) if names and languages[r] == names[k]]
            enough = min(sum(toxic[rest[own]] == 1), sum(toxic[rest[own]] == 0)) >= 10 if own else False
            cut = best_cut(logits[own], toxic[rest[own]]) if enough else general
            model.shifts[k] = np.log(THRESHOLD / (1 - THRESHOLD)) - cut
    return model


def best_cut(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The output with the fewest errors on either side, in the middle of the gap; 0 if only one kind is there."""
    if len(set(toxic.tolist())) < 2:
        return 0.0
    order = np.argsort(logits)
    ordered, labels = logits[order], toxic[order]
    wrong = np.concatenate([[0], np.cumsum(labels)]) + (len(labels) - labels.sum()) - np.concatenate([[0], np.cumsum(1 - labels)])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[ordered[0] - 1], ordered, [ordered[-1] + 1]])
    return float(np.mean([(edges[i] + edges[i + 1]) / 2 for i in best]))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", language_column: str = "lang", learned: int = LEARNED
) -> Model:
    """A model from labelled texts; language_column only groups them for calibration.

    At most `learned` labels are used, half of them toxic at most, chosen by a hash of the id; their few ids
    are sent to the documents, so that texts stay where they are. Labels other than 0 and 1, and documents
    without a text, are left out.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where(F.col("id").isNotNull())
    toxic, clean = (known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(learned // 2) for k in (1, 0))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang")).where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(toxic.union(clean)), "id").orderBy("id", "text").select("text", "toxic", "lang").toArrow()
    return train(sample.column("text").to_pylist(), sample.column("toxic").to_numpy().astype(np.int64), sample.column("lang").to_pylist())


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """docs with score, from 0 to 1 and higher the likelier a text is toxic, and predicted, 1 from THRESHOLD on.

    Null and empty texts get the score of a text without words. Columns of docs with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        score = 1 / (1 + np.exp(-np.clip(outputs(shared.value, batch.column(text_column)), -30, 30)))
        return [pa.array(score.astype(np.float64)), pa.array((score >= THRESHOLD).astype(np.int32))]

    return append_columns(docs, [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())], text_column, work)


def toxicity_model(spark: SparkSession, folder: str) -> tuple[Model, F.Column]:
    """A model of the labels table, and which documents were held out from learning: a quarter, by id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return learn_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), labels), held_out


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score and verdict."""
    model, held_out = toxicity_model(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
