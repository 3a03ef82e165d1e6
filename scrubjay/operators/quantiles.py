"""Exact quantiles and modes that stay distributed at any scale.

``F.percentile`` and ``F.median`` keep a value -> count map per group and merge
it in one task, which does not hold when a column has billions of distinct
values.  :func:`quantile_table` counts each distinct value, puts the counted
values in order over many parts, and adds up the rows of the parts to find
those that hold the wanted places.  Only these parts are ranked value by value.
The same steps run at every size.  Hot values are harmless, because they are
combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping one copy of each key column."""
    if not keys:
        return left.join(right, how=how) if how != "inner" else left.join(right)
    lk = left.alias("_l")
    rk = right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return lk.join(rk, cond, how).select(*[F.col(f"_l.{c}") for c in left.columns], *rest)


def _lerp(v0: Column, v1: Column, frac: Column) -> Column:
    """Linear interpolation between neighbouring order statistics."""
    return (
        F.when(v0 == v1, v0)
        .when(frac == 0.5, (v0 + v1) / 2)
        .when(frac >= 0.5, v1 - (v1 - v0) * (1 - frac))
        .otherwise(v0 + (v1 - v0) * frac)
    )


def quantile_table(values: DataFrame, keys: list[str], probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``keys``: ``keys, n, <name>...``.

    ``values`` holds ``keys`` and a numeric ``value``; nulls and NaN are ignored,
    and keys without other values have no row.  The place of quantile ``q`` is
    ``q * (n - 1)`` counting from 0, so the 0.5 quantile of an even count is the
    mean of the two middle values.
    """
    value = F.col("value").cast("double")
    counted = values.where(value.isNotNull() & ~F.isnan(value)).groupBy(*keys, value.alias("value")).agg(F.count(F.lit(1)).alias("cnt"))
    # The part is stored with each value, so that a task run again cannot change it.
    placed = cut_lineage(counted.repartitionByRange(*keys, "value").withColumn("_part", F.spark_partition_id()))
    per_key = Window.partitionBy(*keys)
    parts = placed.groupBy(*keys, "_part").agg(F.sum("cnt").alias("_rows")).select(
        *keys,
        "_part",
        F.sum("_rows").over(per_key).alias("n"),
        (F.sum("_rows").over(per_key.orderBy("_part")) - F.col("_rows")).alias("_before"),
        "_rows",
    )
    places = {name: F.lit(float(q)) * (F.col("n") - 1) for name, q in probs.items()}
    wanted = F.lit(False)
    for place in places.values():
        wanted |= (F.ceil(place) >= F.col("_before")) & (F.floor(place) < F.col("_before") + F.col("_rows"))
    ranked = join_keys(placed, parts.where(wanted), [*keys, "_part"])
    upto = F.col("_before") + F.sum("cnt").over(Window.partitionBy(*keys, "_part").orderBy("value"))
    ranked = ranked.withColumn("_upto", upto)

    def at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("_upto") - F.col("cnt")) & (place < F.col("_upto")), F.col("value")))

    ends = [F.struct(at(F.floor(place)).alias("low"), at(F.ceil(place)).alias("high")).alias(name) for name, place in places.items()]
    found = ranked.groupBy(*keys, "n").agg(*ends)
    between = [_lerp(F.col(f"{name}.low"), F.col(f"{name}.high"), place - F.floor(place)).alias(name) for name, place in places.items()]
    return found.select(*keys, "n", *between)


def value_counts(values: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, value, num, cnt``: rows per non-null value.  ``num`` is a numeric sort key or null."""
    cols = values.columns
    num = F.col("num") if "num" in cols else F.lit(None).cast("double")
    return (
        values.where(F.col("value").isNotNull())
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("cnt"), F.first(num, ignorenulls=True).alias("num"))
    )


def modes(values: DataFrame, keys: list[str]) -> DataFrame:
    """Most frequent non-null value per ``keys``; the smallest wins a tie.

    ``values`` holds ``keys``, a string ``value`` and optionally a double
    ``num`` by which ties are ordered (numerically for codes).  Returns
    ``keys, mode, frequency, count, unique``.  Both shuffles carry combined
    (value, count) pairs, so a hot value costs nothing extra.
    """
    vc = value_counts(values, keys)
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("num"), F.col("value")))
    return vc.groupBy(*keys).agg(
        best.alias("best"),
        F.sum("cnt").alias("count"),
        F.count(F.lit(1)).alias("unique"),
    ).select(
        *keys,
        F.col("best.value").alias("mode"),
        (-F.col("best.neg")).alias("frequency"),
        F.col("count").cast("long").alias("count"),
        F.col("unique").cast("long").alias("unique"),
    )
