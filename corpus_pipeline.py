"""A corpus pipeline: from raw documents to clean, distinct, encoded ones.

Every stage takes (spark, docs, folder), where folder holds the tables `labels` and `benchmark`, and returns a
table that the next stage reads. All stages but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubjay.llm.bpe import encode_texts
from scrubjay.llm.decontamination import contaminated, find_passages
from scrubjay.llm.line_dedup import drop_shared_lines
from scrubjay.llm.links import without
from scrubjay.llm.near_duplicates import near_duplicates
from scrubjay.llm.toxicity import score_toxicity, toxicity_model
from scrubjay.session import cut_lineage, run_dir, write_and_read


def packed(docs: DataFrame) -> DataFrame:
    """doc_id, text, and the other columns as one, so that no stage replaces a column that has the name of its figures."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("_others"))


def unpacked(found: DataFrame, docs: DataFrame, *more: str) -> DataFrame:
    """found with the columns of docs again, and more."""
    return found.select(*(F.col(c if c in ("doc_id", "text") else f"_others.`{c}`") for c in docs.columns if c not in more), *more)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier learned from the labels doesn't call toxic."""
    model, _ = toxicity_model(spark, folder)
    return unpacked(score_toxicity(packed(docs), model).where("predicted = 0"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without long lines that many of them share; n_chars follows the text."""
    kept = unpacked(drop_shared_lines(packed(docs)), docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*(f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts.

    Rows that repeat an id and its text count once. If an id has several texts, each is judged on its own.
    """
    columns, key = docs.columns, "doc_id"
    if not docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        known = docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).orderBy("doc_id", "text")
        numbered = known.withColumn("_row", F.monotonically_increasing_id())
        docs, key = cut_lineage(numbered.unionByName(docs.where("doc_id is null"), allowMissingColumns=True)), "_row"
    copies = near_duplicates(docs, key).where(~F.col("kept")).select(key)
    return without(docs, cut_lineage(copies), key).select([f"`{c}`" for c in columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    found = find_passages(packed(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return unpacked(found.where(~contaminated()), docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, and the text as the ids give it back."""
    encoded = encode_texts(packed(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = encoded.withColumnRenamed("decoded", "text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
    return unpacked(encoded, docs, "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in folder, each stored under the shared folder for the next."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, folder), f"{path}/{number}")
    return docs
