"""Column profiles: one row per column, so every statistic keeps its own type.

Whole-table statistics run as one aggregate over the wide table (partial
aggregates per task, then one small merge); per-column value statistics go
through a long form and group by (column, value) first, so that skewed values
are combined map-side.  A column without values still gets its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import CleaningSpec
from .impute import _names_frame, long_categorical, long_numeric
from ..functions.cells import in_range, nan_to_null
from .quantiles import join_keys, modes, quantile_table
from .transforms import type_columns, unpivot_values

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def type_name(dt: T.DataType) -> str:
    """Spark's lower-case SQL name of a type ('bigint', 'double', 'string', 'timestamp')."""
    return dt.simpleString()


def wide_to_long(row_df: DataFrame, names: list[str], value_cast: str, value_name: str = "value") -> DataFrame:
    """Turn a one-row table of per-column statistics into ``column_name, value`` rows."""
    return row_df.select(*[F.col(c).cast(value_cast).alias(c) for c in names]).unpivot(
        [], names, "column_name", value_name
    )


def _with_names(spark: SparkSession, names: list[str], stats: DataFrame) -> DataFrame:
    base = _names_frame(spark, names)
    return join_keys(base, stats, ["column_name"], "left").orderBy("ordinal").drop("ordinal")


def column_info(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """``position, column_name, data_type, non_null`` for every column of ``df``."""
    names = df.columns if names is None else names
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in names])
    long = wide_to_long(counts, names, "long", "non_null")
    types = {f.name: type_name(f.dataType) for f in df.schema.fields}
    meta = df.sparkSession.createDataFrame(
        [(i + 1, c, types[c]) for i, c in enumerate(names)], "position int, column_name string, data_type string"
    )
    return meta.join(long, "column_name").select("position", "column_name", "data_type", "non_null").orderBy("position")


def null_counts(df: DataFrame, names: list[str]) -> DataFrame:
    """``column_name, nulls`` for each of ``names``; an empty table gives zeros."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    return wide_to_long(counts, names, "long", "nulls")


def numeric_summary(df: DataFrame, names: list[str]) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max of each numeric column, one row per column.

    Quantiles interpolate linearly at ``q * (count - 1)``; std is the sample
    deviation and null below two values.  All statistics are null without values.
    """
    return _with_names(df.sparkSession, names, grouped_numeric_summary(df, names, []).drop("rows"))


def grouped_numeric_summary(df: DataFrame, names: list[str], groups: list[str]) -> DataFrame:
    """rows, count, mean, std, min, p25, p50, p75, max per group and numeric column, exact.

    ``rows`` counts the rows of the group and ``count`` those with a value; a
    column without values in a group keeps its row, with null statistics.
    """
    cols = df.select(*groups, *[nan_to_null(c).alias(c) for c in names])
    stats = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(c).alias("count"),
            F.avg(c).alias("mean"),
            F.when(F.count(c) >= 2, F.stddev_samp(c)).alias("std"),
            F.min(c).alias("min"),
            F.max(c).alias("max"),
        ).alias(c)
        for c in names
    ]
    wide = cols.groupBy(*groups).agg(*stats)
    moments = wide.select(*groups, F.explode(F.array(*[F.col(c) for c in names])).alias("x")).select(*groups, "x.*")
    keys = [*groups, "column_name"]
    out = join_keys(moments, quantile_table(long_numeric(df, names, ids=groups), keys, QUARTILES), keys, "left")
    return out.select(*keys, "rows", "count", "mean", "std", "min", *QUARTILES, "max")


def category_summary(df: DataFrame, spec: CleaningSpec, names: list[str]) -> DataFrame:
    """count, unique, top, freq of each binary or text column; the smallest value wins a tie."""
    m = modes(long_categorical(df, spec, names), ["column_name"])
    out = _with_names(df.sparkSession, names, m)
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("unique"), F.lit(0)).cast("long").alias("unique"),
        F.col("mode").alias("top"),
        F.col("frequency").cast("long").alias("freq"),
    )


def category_frequencies(df: DataFrame, spec: CleaningSpec, names: list[str]) -> DataFrame:
    """``column_name, value, count, share, rank`` of every value of binary and text columns."""
    long = long_categorical(df, spec, names).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("count"), F.first("num").alias("num")
    )
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("total"))
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("num"), F.asc("value"))
    return (
        counts.join(totals, "column_name")
        .withColumn("rank", F.row_number().over(w))
        .select(
            "column_name",
            "value",
            F.col("count").cast("long"),
            (F.col("count") / F.col("total")).alias("share"),
            F.col("rank").cast("int"),
        )
    )


def head_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``, showing rows that share the order key once.

    Only the distinct order keys are shuffled and ranked; the ``n`` keys found
    then pick their rows in a second scan.
    """
    keys = df.select(*order).distinct().orderBy(*order).limit(n)
    picked = join_keys(df, F.broadcast(keys), order, "left_semi")
    return picked.dropDuplicates(order).orderBy(*order)


def first_appearances(cells: DataFrame, groups: list[str], values: list[str], order: list[str], k: int) -> DataFrame:
    """The first ``k`` distinct ``values`` of each group by first appearance, with their ``rank``; null is a value.

    The first ``k`` values are found within all order columns but the last (in
    each file, say), where a hash aggregate takes in the bulk of the rows.  Any
    value among the first ``k`` overall is one of them where it first appears.
    """
    *lead, last = order
    nearest = cells.groupBy(*groups, *values, *lead).agg(F.min(last).alias(last))
    ranked = nearest.withColumn("rank", F.row_number().over(Window.partitionBy(*groups, *lead).orderBy(last)))
    firsts = ranked.where(F.col("rank") <= k).groupBy(*groups, *values).agg(F.min(F.struct(*order)).alias("_first"))
    ranked = firsts.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy("_first")))
    return ranked.where(F.col("rank") <= k).drop("_first")


def distinct_sample(df: DataFrame, names: list[str], order: list[str], k: int = 20) -> DataFrame:
    """The first ``k`` distinct values of each column by first appearance; null is a value."""
    places = [f"_place_{i}" for i in range(len(order))]
    placed = df.select(*[F.col(o).alias(p) for o, p in zip(order, places)], *names)
    cells = unpivot_values(placed, places, names, "string")
    return first_appearances(cells, ["column_name"], ["value"], places, k).select("column_name", "rank", "value")


def cleaned_distinct_sample(records: DataFrame, spec: CleaningSpec, k: int = 20) -> DataFrame:
    """The first ``k`` distinct values of each column after typing, and of numeric ones after range masking.

    ``stage`` is 'typed' or 'masked'.  Numbers and yes/no codes are in
    ``number``, text is in ``text``; both are null for the null value.
    """
    places = [f"_place_{i}" for i in range(len(spec.order_columns))]
    typed = type_columns(records, spec, keep=list(spec.order_columns), ranges=False)

    def cell(stage: str, c: str, value: Column):
        is_text = spec.role_of(c) == "text"
        number, text = (F.lit(None), value) if is_text else (value, F.lit(None))
        return F.struct(F.lit(stage).alias("stage"), F.lit(c).alias("column_name"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    stages = [cell("typed", c, F.col(c)) for c in spec.kept]
    stages += [cell("masked", c, in_range(c, *spec.bounds(c))) for c in spec.numeric]
    placed = [F.col(o).alias(p) for o, p in zip(spec.order_columns, places)]
    cells = typed.select(*placed, F.explode(F.array(*stages)).alias("cell")).select(*places, "cell.*")
    found = first_appearances(cells, ["stage", "column_name"], ["number", "text"], places, k)
    return found.select("stage", "column_name", "rank", "number", "text")
