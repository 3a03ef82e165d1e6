"""Duplicate counting and removal, with null equal to null.

Grouping on the compared columns treats nulls as equal, unlike
``count_distinct(a, b)``, and the keep-first rule takes the smallest order key
per group with a partial aggregate, so a group that holds a large share of
all rows is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` over ``cols`` and ``duplicates``."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("cnt"))
    return groups.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_rows"))


def keep_first(df: DataFrame, cols: list[str], order: list[str], carry: list[str] | None = None) -> DataFrame:
    """Keep, of each set of rows equal in ``cols``, the one first by ``order``.

    ``carry`` columns (such as a record id) come from the kept row.  Returns
    ``carry``, ``order`` and ``cols``.
    """
    carry = carry or []
    first = F.min(F.struct(*[F.col(c) for c in order + carry])).alias("_first")
    out = df.groupBy(*cols).agg(first)
    return out.select(*[F.col(f"_first.{c}").alias(c) for c in carry + order], *cols)


def duplicate_groups(df: DataFrame, cols: list[str], order: list[str], id_col: str) -> DataFrame:
    """Groups of two or more rows equal in ``cols``: kept id, size and removed ids ascending."""
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(id_col))).alias("_first")
    g = df.groupBy(*cols).agg(
        first,
        F.count(F.lit(1)).alias("size"),
        F.sort_array(F.collect_list(id_col)).alias("_ids"),
    ).where(F.col("size") >= 2)
    kept = F.col(f"_first.{id_col}")
    return g.select(
        kept.alias(f"kept_{id_col}"),
        F.col("size").cast("long").alias("size"),
        F.array_remove(F.col("_ids"), kept).alias(f"removed_{id_col}s"),
    )
