"""How strongly columns go with a label, from counts and sums that merge across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..spec import CleaningSpec
from .impute import long_categorical, long_numeric


def variance_shares(df: DataFrame, names: list[str], label: str) -> DataFrame:
    """``column_name, strength``: the share of each number's variance that lies between the labels (eta squared)."""
    long = long_numeric(df.where(F.col(label).isNotNull()), names, ids=[label]).where("value is not null")
    levels = long.groupBy("column_name", label).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.var_pop("value").alias("spread"), F.min("value").alias("low"), F.max("value").alias("high")
    )
    whole = Window.partitionBy("column_name")
    mean = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    apart = levels.withColumn("apart", F.col("n") * F.pow(F.col("mean") - mean, 2))
    between, within = F.sum("apart"), F.sum(F.col("n") * F.col("spread"))
    varies = (F.min("low") < F.max("high")) & (F.count("*") > 1)
    return apart.groupBy("column_name").agg(F.when(varies, between / (between + within)).alias("strength"))


def contingency_strengths(df: DataFrame, spec: CleaningSpec, names: list[str], label: str) -> DataFrame:
    """``column_name, strength``: Cramer's V, without correction, of each category against the labels."""
    long = long_categorical(df.where(F.col(label).isNotNull()), spec, names, ids=[label]).where("value is not null")
    cells = long.groupBy("column_name", "value", label).agg(F.count("*").alias("n"))
    by_value, by_label = (Window.partitionBy("column_name", c) for c in ("value", label))
    share = F.col("n") / F.sum("n").over(by_value) * F.col("n") / F.sum("n").over(by_label)
    table = cells.select("column_name", "value", label, share.alias("share")).groupBy("column_name").agg(
        F.sum("share").alias("shares"), F.least(F.count_distinct("value"), F.count_distinct(label)).alias("least")
    )
    strength = F.sqrt(F.greatest(F.col("shares") - 1, F.lit(0.0)) / (F.col("least") - 1))
    return table.select("column_name", F.when(F.col("least") > 1, F.least(strength, F.lit(1.0))).alias("strength"))
