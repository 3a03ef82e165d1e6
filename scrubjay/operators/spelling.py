"""Misspelt categories and what they should read.

Rare values are joined to frequent ones within a small edit distance.  The join
does not compare all values: if two strings are at most ``k`` edits apart and
one is cut into ``k + 1`` pieces, the other holds one of the pieces unchanged,
moved by fewer places than there are pieces before it.  So values meet by
length and piece, and only those pairs have their distance worked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_start(length: Column, edits: Column, piece: Column) -> Column:
    return F.floor(piece * length / (edits + 1)).cast("int")


def _pieces(value: Column, share: int) -> Column:
    """The pieces of a value that may hold one edit for each ``share`` characters."""
    n = F.char_length(value)
    edits = F.floor(n / share).cast("int")

    def cut(i: Column) -> Column:
        start = _piece_start(n, edits, i)
        return F.struct(n.alias("length"), i.alias("piece"), F.substring(value, start + 1, _piece_start(n, edits, i + 1) - start).alias("part"))

    return F.transform(F.sequence(F.lit(0), edits), cut)


def _windows(value: Column, share: int) -> Column:
    """Every part of a value that could be a piece of a value within its edit distance."""
    n = F.char_length(value)
    lengths = F.sequence(F.ceil(n * share / (share + 1)).cast("int"), F.floor(n * share / (share - 1)).cast("int"))

    def of_length(length: Column) -> Column:
        edits = F.floor(length / share).cast("int")

        def of_piece(i: Column) -> Column:
            start = _piece_start(length, edits, i)
            size = _piece_start(length, edits, i + 1) - start
            moves = F.filter(F.sequence(-i, i), lambda d: (start + d >= 0) & (start + d + size <= n))
            return F.transform(moves, lambda d: F.struct(length.alias("length"), i.alias("piece"), F.substring(value, start + d + 1, size).alias("part")))

        return F.flatten(F.transform(F.sequence(F.lit(0), edits), of_piece))

    return F.flatten(F.transform(lengths, of_length))


def spelling_fixes(counts: DataFrame, times: int = 10, share: int = 4) -> DataFrame:
    """For each value that a much more frequent one resembles: the value it should read.

    ``counts`` holds ``column_name``, ``value`` and ``cells``.  A fix is at least
    ``times`` as frequent and at most one edit for each ``share`` characters of
    the value away (an edit inserts, deletes or replaces one code point).  Of
    several, the nearest wins, then the most frequent, then the smallest.
    """
    if share < 2:
        raise ValueError("share must be 2 or more")
    counts = counts.where(F.char_length("value") > 0)
    rare = counts.where(F.char_length("value") >= share).select("*", F.inline(_pieces(F.col("value"), share)))
    frequent = counts.where(F.col("cells") >= times).select("column_name", F.col("value").alias("fix"), F.col("cells").alias("fix_cells"))
    frequent = frequent.select("*", F.inline(_windows(F.col("fix"), share)))
    met = rare.join(frequent, ["column_name", "length", "piece", "part"]).where(F.col("fix_cells") >= times * F.col("cells"))
    near = met.select("column_name", "value", "cells", "fix", "fix_cells").distinct().withColumn("distance", F.levenshtein("value", "fix"))
    near = near.where((F.col("distance") > 0) & (share * F.col("distance") <= F.char_length("value")))
    best = F.min(F.struct("distance", (-F.col("fix_cells")).alias("rank"), "fix", "fix_cells")).alias("best")
    return near.groupBy("column_name", "value", "cells").agg(best).select("column_name", "value", "cells", "best.fix", "best.fix_cells", "best.distance")
