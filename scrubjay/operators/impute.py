"""Fitting and applying fill values.

Fitting (exact medians of numeric columns, modes of binary and text columns)
is kept apart from filling, so the fill values form a one-row table that a
user can inspect, store and reuse on later data without refitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import CleaningSpec
from .quantiles import join_keys, modes, quantile_table
from .transforms import numeric_nan_to_null, unpivot_values


def _names_frame(spark: SparkSession, names: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField("column_name", T.StringType()), T.StructField("ordinal", T.IntegerType())])
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], schema)


def long_numeric(df: DataFrame, names: list[str], ids: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, value double) over ``names``, NaN treated as null."""
    ids = ids or []
    return unpivot_values(numeric_nan_to_null(df.select(*ids, *names), names), ids, names, "double")


def long_categorical(df: DataFrame, spec: CleaningSpec, names: list[str], ids: list[str] | None = None) -> DataFrame:
    """(ids..., column_name, value string, num double) for binary and text columns.

    Binary codes are written as text ('0', '1') and keep their number in
    ``num`` so that ties break numerically.
    """
    ids = ids or []
    structs = []
    for c in names:
        numeric = spec.role_of(c) == "binary"
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            )
        )
    if not structs:
        schema = ", ".join([*(f"`{i}` string" for i in ids), "column_name string, value string, num double"])
        return df.sparkSession.createDataFrame([], schema)
    return df.select(*ids, F.explode(F.array(*structs)).alias("_c")).select(*ids, "_c.*")


def column_medians(df: DataFrame, spec: CleaningSpec, names: list[str] | None = None) -> DataFrame:
    """``column_name, median, non_null`` for each numeric column; median null without values."""
    names = spec.numeric if names is None else names
    q = quantile_table(long_numeric(df, names), ["column_name"], {"median": 0.5})
    base = _names_frame(df.sparkSession, names)
    return (
        join_keys(base, q, ["column_name"], "left")
        .select(
            "column_name",
            "median",
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("non_null"),
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def column_modes(df: DataFrame, spec: CleaningSpec, names: list[str] | None = None) -> DataFrame:
    """``column_name, mode, frequency`` of binary and text columns; the smallest value wins a tie."""
    names = spec.categorical if names is None else names
    m = modes(long_categorical(df, spec, names), ["column_name"])
    base = _names_frame(df.sparkSession, names)
    return (
        join_keys(base, m, ["column_name"], "left")
        .select(
            "column_name",
            "mode",
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def fit_fills(df: DataFrame, spec: CleaningSpec) -> dict:
    """Fill value of every kept column: exact median or smallest most frequent value.

    Only one small row per column reaches the driver.
    """
    fills: dict = {}
    if spec.numeric:
        for r in column_medians(df, spec).collect():
            fills[r["column_name"]] = r["median"]
    if spec.categorical:
        for r in column_modes(df, spec).collect():
            v = r["mode"]
            if v is not None and spec.role_of(r["column_name"]) == "binary":
                v = int(v)
            fills[r["column_name"]] = v
    return {c: fills.get(c) for c in spec.kept}


def fills_frame(spark: SparkSession, spec: CleaningSpec, fills: dict) -> DataFrame:
    """The fill values as a one-row table typed like the clean table."""
    schema = spec.clean_schema(with_key=False)
    return spark.createDataFrame([tuple(fills.get(c) for c in spec.kept)], schema)


def read_fills(fills_table: DataFrame, spec: CleaningSpec) -> dict:
    """Fill values from a stored one-row table."""
    rows = fills_table.limit(2).collect()
    if len(rows) != 1:
        raise ValueError("a fill-value table holds exactly one row")
    row = rows[0].asDict()
    return {c: row.get(c) for c in spec.kept}


def apply_fills(df: DataFrame, spec: CleaningSpec, fills: dict, names: list[str] | None = None) -> DataFrame:
    """Replace the nulls of each kept column by its fill value; a null fill leaves nulls."""
    names = spec.kept if names is None else names
    exprs = {}
    for c in names:
        v = fills.get(c)
        if v is None:
            continue
        exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(spec.clean_type(c)))
    return df.withColumns(exprs) if exprs else df


def fit_group_fills(df: DataFrame, spec: CleaningSpec, by: list[str], names: list[str] | None = None) -> DataFrame:
    """The fill values of each group of rows equal in ``by``: ``by`` and one column per name, null without values.

    Rows with a null in ``by`` are in no group.  Medians and modes are exact and
    computed for all groups at once, so a group may hold most of the rows.
    """
    names = spec.kept if names is None else names
    keys = {c: f"_by_{c}" for c in by}
    grouped = df.dropna(subset=by).select(*[F.col(c).alias(k) for c, k in keys.items()], *names)
    ids = list(keys.values())
    numeric = [c for c in names if spec.role_of(c) == "numeric"]
    categorical = [c for c in names if c not in numeric]
    found = quantile_table(long_numeric(grouped, numeric, ids), [*ids, "column_name"], {"fill": 0.5}).select(*ids, "column_name", F.col("fill").cast("string"))
    found = found.unionByName(modes(long_categorical(grouped, spec, categorical, ids), [*ids, "column_name"]).select(*ids, "column_name", F.col("mode").alias("fill")))
    wide = found.groupBy(*ids).agg(*[F.max(F.when(F.col("column_name") == c, F.col("fill"))).cast(spec.clean_type(c)).alias(f"_fill_{c}") for c in names])
    return wide.withColumnsRenamed({k: c for c, k in keys.items()})


def apply_group_fills(df: DataFrame, spec: CleaningSpec, group_fills: DataFrame, by: list[str], fills: dict) -> DataFrame:
    """Replace nulls by the fill value of the row's group; where there is none, by the general one in ``fills``."""
    names = [c.removeprefix("_fill_") for c in group_fills.columns if c.startswith("_fill_")]
    joined = df.join(group_fills.withColumnsRenamed({c: f"_by_{c}" for c in by}), [F.col(c) == F.col(f"_by_{c}") for c in by], "left")
    filled = {c: F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(fills.get(c)).cast(spec.clean_type(c))) for c in names}
    return joined.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
