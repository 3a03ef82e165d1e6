"""Token counts of documents in flat token files that have no index: a scan for separators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SUMMARY = "file string, block long, ids array<long>, n long, ends array<int>"


def count_document_tokens(blocks: DataFrame, separator: int, width: int = 2, ids_column: str | None = None) -> DataFrame:
    """The tokens of each document in files that hold nothing but token ids, a separator after each document.

    blocks has file, block (its place in the file) and tokens, the block's bytes: unsigned little-endian
    numbers of `width` bytes. Each block is searched on its own for separators; running totals over the
    blocks of a file then give the documents that cross from one block to the next. Returns file; document,
    its number in the file from 0; first_token, the place of its first token; n_tokens without the
    separator; closed, false for what stands after a file's last separator. Null or empty blocks hold
    nothing, and documents without tokens count 0. ids_column may name a column of blocks with an id for
    each document that ends in the block; the result then has it as doc_id (null where not closed).
    """
    kept = ids_column or "ids"
    rows = blocks.select("file", F.col("block").cast("long").alias("block"), "tokens", F.coalesce(F.col(ids_column) if ids_column else F.lit(None), F.array()).cast("array<long>").alias(kept))

    def scan(batches):
        for batch in batches:
            sizes, ends = [], []
            for content in batch.column("tokens"):
                tokens = np.frombuffer(content.as_buffer() or b"", f"<u{width}") if content.is_valid else np.zeros(0, np.uint8)
                sizes.append(len(tokens))
                ends.append(np.flatnonzero(tokens == separator).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("block"), batch.column(kept), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int32()))], names=["file", "block", "ids", "n", "ends"])

    found = cut_lineage(rows.mapInArrow(scan, SUMMARY))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.size("ends").cast("long")
    totals = found.select("file", "block", "n", size.alias("closes"), F.when(size > 0, F.element_at("ends", -1)).alias("last"))
    totals = totals.withColumn("base", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    totals = totals.select("file", "block", "base", (F.col("base") + F.col("last") + 1).alias("open"), F.coalesce(F.sum("closes").over(earlier), F.lit(0)).alias("before"))
    totals = totals.withColumn("start", F.coalesce(F.max("open").over(earlier), F.lit(0))).drop("open")
    ends = F.transform("ends", lambda e: e + F.col("base"))
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + F.col("base") + 1))
    whole = found.join(totals, ["file", "block"]).where(F.size("ends") > 0)
    whole = whole.select("file", "before", F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(starts, F.lit(1), F.size("ends")).alias("start"), F.col("ids").alias("id"))).alias("i", "d"))
    whole = whole.select("file", (F.col("before") + F.col("i")).alias("document"), F.col("d.start").alias("first_token"), (F.col("d.end") - F.col("d.start")).alias("n_tokens"), F.lit(True).alias("closed"), F.col("d.id").alias("doc_id"))
    rest = found.groupBy("file").agg(F.sum("n").alias("n"), F.sum(size).alias("document")).join(
        found.join(totals, ["file", "block"]).groupBy("file").agg(F.max(F.greatest("start", F.when(size > 0, F.element_at("ends", -1) + F.col("base") + 1))).alias("start")), "file"
    )
    rest = rest.where(F.col("n") > F.col("start")).select("file", "document", F.col("start").alias("first_token"), (F.col("n") - F.col("start")).alias("n_tokens"), F.lit(False).alias("closed"), F.lit(None).cast("long").alias("doc_id"))
    out = whole.unionByName(rest)
    return out if ids_column else out.drop("doc_id")
