"""Line dedup: drop lines that many documents share, with DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters stripped from both ends of a line before lines are compared.
STRIPPED = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Groups that the documents holding a line are dealt to, so that a line which a third of all documents hold isn't sorted by one task.
DEALT = 64


def stripped(line: Column) -> Column:
    """The line without white space at its ends; most lines have none there and are passed on as they are."""
    ends = F.substring(line, 1, 1).isin(*STRIPPED) | F.substring(line, -1, 1).isin(*STRIPPED)
    return F.when(ends, F.btrim(line, F.lit(STRIPPED))).otherwise(line)


def line_key(line: Column) -> Column:
    """What must be equal for two stripped lines to count as the same: the line with A-Z in lower case."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, UPPER, LOWER))


def lines_of(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def shared_line_bitmaps(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """For each text that loses lines, a bitmap of the lines to keep, coded by its gaps.

    A line of at least min_chars characters that at least min_docs documents hold is kept only in the one
    with the largest id. Returns id_column, gaps: for each lost line the number of kept lines since the
    one lost before it; and text_hash, as rows that share an id can differ in text. The hashes of lines are partitioned by range and sorted by document and position,
    so that one pass over each group sees the first line of each document; text never moves. Documents
    without an id keep their lines and aren't counted; rows that repeat an id count as one document.
    """
    lines = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_hash"), F.posexplode(lines_of(F.col(text_column))).alias("place", "line"))
    long = lines.where(F.char_length("line") >= min_chars).select("doc", "text_hash", "place", stripped(F.col("line")).alias("line")).where(F.char_length("line") >= min_chars)
    keyed = long.select("doc", "text_hash", "place", line_key(F.col("line")).alias("key"))
    hashed = keyed.select(F.xxhash64("key").alias("h"), F.hash("key").alias("g"), "doc", "text_hash", "place", F.pmod(F.xxhash64("doc"), F.lit(DEALT)).alias("part"))
    in_order = Window.partitionBy("h", "g", "part").orderBy(F.desc("doc"), "place")
    streamed = hashed.repartitionByRange("h", "part").withColumn("opens", F.coalesce(F.lag("doc").over(in_order) != F.col("doc"), F.lit(True)))
    parts = streamed.groupBy("h", "g", "part").agg(F.count_if("opens").alias("holders"), F.max("doc").alias("keeper"))
    # Each line has one row per part here, and meets its places part by part, so that no task gets all copies of a line.
    line = Window.partitionBy("h", "g")
    shared = parts.select("h", "g", "part", F.sum("holders").over(line).alias("holders"), F.max("keeper").over(line).alias("keeper")).where(F.col("holders") >= min_docs)
    lost = hashed.join(shared, ["h", "g", "part"]).where(F.col("doc") < F.col("keeper"))
    places = lost.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_set("place")).alias("lost"))
    before = F.concat(F.array(F.lit(-1)), F.slice("lost", F.lit(1), F.size("lost") - 1))
    return places.select(F.col("doc").alias(id_column), "text_hash", F.zip_with("lost", before, lambda a, b: a - b - 1).alias("gaps"))


def kept_text(text: Column, gaps: Column) -> Column:
    """The text's kept lines, joined again."""
    flags = F.flatten(F.transform(gaps, lambda n: F.concat(F.array_repeat(F.lit(True), n), F.array(F.lit(False)))))
    marked = F.filter(F.arrays_zip(lines_of(text).alias("line"), flags.alias("keep")), lambda x: F.coalesce(x["keep"], F.lit(True)))
    return F.when(gaps.isNull(), text).otherwise(F.array_join(F.transform(marked, lambda x: x["line"]), "\n"))


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """docs without the lines that shared_line_bitmaps gives up; other lines stay as they are.

    New columns, which replace any of the same name: n_lines, counted before, and n_dropped.
    """
    docs = docs.drop(*(c for c in docs.columns if c.lower() in ("n_lines", "n_dropped", "_gaps", "_text_hash")))
    gaps = shared_line_bitmaps(docs, id_column, text_column, min_chars, min_docs).withColumnsRenamed({"gaps": "_gaps", "text_hash": "_text_hash"})
    text = F.col(text_column)
    return docs.withColumn("_text_hash", F.xxhash64(text_column)).join(gaps.hint("merge"), [id_column, "_text_hash"], "left").select(
        *(kept_text(text, F.col("_gaps")).alias(c) if c == text_column else F.col(f"`{c}`") for c in docs.columns),
        F.size(lines_of(text)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_gaps"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its lines, of those dropped, and a digest of the text that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
