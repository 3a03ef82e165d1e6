"""Near-duplicate texts: a multi-index join of b-bit MinHash signatures, confirmed on whole shingle sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .arrow_text import text_slices
from .links import components, confirmed, marked
from .overlap_join import all_links, rare_shingles
from .shingles import digest, factors, shingle_sets, signature

#: A signature has CHUNKS chunks of CHUNK numbers of 16 bits. Two signatures that differ in fewer than 2 * CHUNKS
#: numbers differ in at most one number of some chunk, so leaving out one number at a time finds them all.
CHUNKS, CHUNK = 6, 4


def text_signatures(texts: DataFrame, words: int) -> DataFrame:
    """For each text: the size of its shingle set, a digest of the set, and its signature."""
    multipliers = factors(CHUNKS * CHUNK)

    def sign(batches):
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part.column("text"), words))
                numbers = pa.array([signature(s, multipliers).astype(np.int32) for s in sets], pa.list_(pa.int32()))
                columns = [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([digest(s) for s in sets], pa.int64()), numbers]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "set", "signature"])

    return texts.mapInArrow(sign, "id long, n long, set long, signature array<int>")


def chunk_keys(numbers: Column) -> Column:
    """For each chunk and each number left out of it, a hash of the others."""
    chunks = [range(chunk * CHUNK, (chunk + 1) * CHUNK) for chunk in range(CHUNKS)]
    return F.explode(F.array(*(F.xxhash64(F.lit(out), *(numbers[p] for p in chunk if p != out)) for chunk in chunks for out in chunk)))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Each text's class: the smallest id it reaches over pairs of similar texts.

    Texts are similar if their sets of `words`-word shingles share at least `similarity` of their union.
    Returns id_column, n_shingles, component_id and kept, true for the one text of each class that has its
    smallest id. Texts without words, or null, form classes of their own, and rows without an id have a null
    class. Equal sets are compared as one. Texts whose signatures agree in a chunk but for one number form a
    group, and each is compared with the group's first text. If the others of a group are then in several classes, they
    are compared with those of other classes that share one of their rarest shingles. Every link is confirmed on whole sets.
    """
    percent = round(100 * similarity)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = cut_lineage(text_signatures(texts, words))
    worded = signed.where(F.col("id").isNotNull() & (F.col("n") > 0))
    sets = cut_lineage(worded.groupBy("set").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("signature").alias("signature")))
    sets = sets.withColumn("number", F.col("id"))
    keyed = sets.select("number", "n", chunk_keys(F.col("signature")).alias("key"))
    groups = keyed.groupBy("key").agg(F.min(F.struct("number", "n")).alias("first"), F.count("*").alias("size")).where("size > 1")
    grouped = cut_lineage(keyed.join(groups.hint("merge"), "key").select("key", "number", "n", "first"))
    alike = F.least("n", "first.n") * 100 >= percent * F.greatest("n", "first.n")
    star = grouped.where((F.col("first.number") != F.col("number")) & alike).select(F.col("first.number").alias("a"), F.col("number").alias("b")).distinct()
    links = confirmed(cut_lineage(star), sets, texts, words, percent)
    classes = components(links).withColumnRenamed("id", "number")
    others = grouped.where(F.col("first.number") != F.col("number"))
    placed = others.join(classes.hint("merge"), "number", "left").select("key", "number", F.coalesce("class", "number").alias("class"))
    mixed = placed.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high").select("key")
    apart = cut_lineage(placed.join(mixed.hint("merge"), "key", "left_semi").select("number").distinct())
    asked = apart.select(F.col("number").alias("id"))
    rare = rare_shingles(marked(texts, asked, "id").join(asked.hint("merge"), "id"), words, percent)
    again = cut_lineage(rare.select("set", "n", "counts", "rare").dropDuplicates(["set"]).join(sets.select("set", "id", "number").hint("merge"), "set"))
    classes = components(all_links(again, texts, words, percent, links))
    named = sets.join(classes.hint("merge"), "id", "left").select("set", F.coalesce("class", "id").alias("class"))
    own = signed.drop("signature").join(named.hint("merge"), "set", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("class", "id"))
    return own.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class among texts that share four fifths of their word pairs."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=2)
