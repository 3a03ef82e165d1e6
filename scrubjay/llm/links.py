"""Links between similar texts: pairs confirmed on whole shingle sets, and the classes that links make."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .arrow_text import text_slices
from .shingles import digest, shingle_sets

#: Texts compared with one text, or held by one tree, in one task; more are dealt to several tasks.
DEALT = 1 << 11
#: Bits of a map of wanted ids that goes to every task, to leave other texts out before a join.
MARKS = 1 << 23


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches. Labels spread over links and jump to their own label until they stay."""
    both = cut_lineage(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("class")))
    while True:
        spread = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("class").alias("least")).withColumnRenamed("a", "id")
        nearer = labels.join(spread, "id").select("id", F.col("class").alias("was"), F.least("class", "least").alias("via"))
        own = labels.select(F.col("id").alias("via"), F.col("class").alias("on"))
        moved = cut_lineage(nearer.join(own, "via", "left").select("id", "was", F.least("via", "on").alias("class")))
        labels = moved.drop("was")
        if moved.where(F.col("was") != F.col("class")).isEmpty():
            return labels


def _marks(rows: DataFrame, wanted: DataFrame, column: str, how: str) -> tuple[DataFrame, Column]:
    """The rows joined with a bitmap of the wanted values, and whether a row's value in column may be one of them."""
    place = F.pmod(F.xxhash64(column), F.lit(MARKS))
    word, bit = F.shiftright(place, 6), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({column}), {MARKS}) % 64 as int))")
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    return rows.withColumn("_word", word).join(F.broadcast(marks), "_word", how), F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))


def marked(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """The rows that may have one of the wanted values in column, by a bitmap of fixed size that goes to every task."""
    joined, likely = _marks(rows, wanted, column, "inner")
    return joined.where(likely).select([f"`{c}`" for c in rows.columns])


def without(rows: DataFrame, unwanted: DataFrame, column: str) -> DataFrame:
    """The rows that have none of the unwanted values in column. Only rows that may have one are shuffled."""
    joined, likely = _marks(rows, unwanted, column, "left")
    names = [f"`{c}`" for c in rows.columns]
    return joined.where(~likely).select(names).union(joined.where(likely).select(names).join(unwanted.hint("merge"), column, "left_anti").select(names))


def whole_sets(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The whole sets of the wanted texts: number, n, and the n shingles in two parts, of which some has about a quarter.

    wanted: number, id and set, the digest that tells texts of an id apart. Few other texts are shuffled. A shingle that
    two sets share is in the same part of both.
    """

    def build(batches):
        last = None
        for batch in batches:
            for part in text_slices(batch, "text"):
                numbers, sizes, some, rest = [], [], [], []
                for number, asked, found in zip(part.column("number").to_pylist(), part.column("set").to_pylist(), shingle_sets(part.column("text"), words), strict=True):
                    if digest(found) == asked and number != last:
                        last = number
                        cut = np.searchsorted(found, np.uint64(1 << 62))
                        numbers.append(number)
                        sizes.append(len(found))
                        some.append(found[:cut].view(np.int64))
                        rest.append(found[cut:].view(np.int64))
                longs = pa.list_(pa.int64())
                columns = [pa.array(numbers, pa.int64()), pa.array(sizes, pa.int64()), pa.array(some, longs), pa.array(rest, longs)]
                yield pa.RecordBatch.from_arrays(columns, names=["number", "n", "some", "rest"])

    likely = marked(texts.select("id", "text"), wanted, "id")
    return likely.join(wanted.hint("merge"), "id").mapInArrow(build, "number long, n long, some array<long>, rest array<long>")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share percent of their union, or may do so if only a part of each set is given.

    sets: number, n, and longs, all n shingles or a part of them. The partners of a text in many pairs are dealt to several tasks.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / DEALT).alias("parts"))
    hubs = sets.withColumnsRenamed({"number": "a", "n": "n_a", "longs": "x"}).join(parts.hint("merge"), "a")
    hubs = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    dealt = pairs.join(parts.hint("merge"), "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    sides = dealt.join(sets.withColumnsRenamed({"number": "b", "n": "n_b", "longs": "y"}).hint("merge"), "b").join(hubs.hint("merge"), ["a", "part"])
    shared = F.size(F.array_intersect("x", "y")) + F.least(F.col("n_a") - F.size("x"), F.col("n_b") - F.size("y"))
    return sides.where(100 * shared >= percent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def confirmed(pairs: DataFrame, named: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of numbers whose whole sets share percent of their union. named: number, id and set of the texts (id, text).

    A part of each set rules out most pairs of unlike texts, so that few whole sets are shuffled for nothing.
    """
    asked = pairs.select(F.explode(F.array("a", "b")).alias("number")).distinct()
    wanted = cut_lineage(named.select("number", "id", "set").join(asked.hint("merge"), "number", "left_semi"))
    sets = cut_lineage(whole_sets(texts, wanted, words))
    likely = cut_lineage(linked(pairs, sets.select("number", "n", F.col("some").alias("longs")), percent))
    whole = marked(sets, likely.select(F.explode(F.array("a", "b")).alias("number")), "number")
    return cut_lineage(linked(likely, whole.select("number", "n", F.concat("some", "rest").alias("longs")), percent))
