"""Fill values as of every day: exact medians and modes over all values up to that day.

Both functions take counted values, so that counts stored per day give the
fill values of a new day without the answers behind them:

* :func:`cumulative_medians` puts the values in order over many parts.  Sums
  per part and day, added up over days and then over parts, tell which part
  holds the middle of each day's values; only these parts are looked into.
* :func:`cumulative_modes` keeps, per value, the running count over days.  The
  mode as of a day is the smallest (-count, value) over all earlier updates,
  a running minimum over days.

Windows run over days or parts, never over rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .quantiles import _lerp

UP_TO_NOW = (Window.unboundedPreceding, Window.currentRow)


def day_grid(days: DataFrame, names: list[str]) -> DataFrame:
    """``column_name, day`` for every day and column (no join: the names are exploded)."""
    return days.select("day", F.explode(F.array(*[F.lit(n) for n in names])).alias("column_name"))


def _counted(values: DataFrame, *more) -> DataFrame:
    """``column_name, day, value, cnt`` with each value once per day; rows without a ``cnt`` count once."""
    rows = F.sum("cnt") if "cnt" in values.columns else F.count(F.lit(1))
    return values.where(F.col("value").isNotNull()).groupBy("column_name", "day", "value").agg(rows.alias("cnt"), *more)


def cumulative_modes(values: DataFrame, days: DataFrame, names: list[str]) -> DataFrame:
    """``column_name, day, mode, frequency`` over all non-null values up to each of ``days``.

    ``values`` holds ``column_name, day, value`` (string), ``num`` (numeric tie
    order or null) and optionally ``cnt``, the rows that each stands for.  The
    smallest value wins a tie; null before any value.
    """
    counts = _counted(values, F.first("num", ignorenulls=True).alias("num"))
    per_value = Window.partitionBy("column_name", "value").orderBy("day").rowsBetween(*UP_TO_NOW)
    best = F.min(F.struct((-F.col("cum")).alias("neg"), F.col("num"), F.col("value"))).alias("best")
    updates = counts.withColumn("cum", F.sum("cnt").over(per_value)).groupBy("column_name", "day").agg(best)
    asked = day_grid(days, names).withColumn("asked", F.lit(True))
    running = Window.partitionBy("column_name").orderBy("day", "asked").rowsBetween(*UP_TO_NOW)
    seen = updates.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True).withColumn("run", F.min("best").over(running))
    return seen.where("asked").select("column_name", "day", F.col("run.value").alias("mode"), (-F.col("run.neg")).alias("frequency"))


def _middle_values(held: pa.Table, asked: pa.Table) -> pa.Table:
    """The values at the places ``low`` and ``high`` as of each asked day, null where another part holds them."""
    values, codes = np.unique(held.column("value").to_numpy(), return_inverse=True)
    days, counts = held.column("day").cast(pa.int32()).to_numpy(), held.column("cnt").to_numpy()
    in_order = np.argsort(days, kind="stable")
    asked = asked.sort_by("day")
    ends = np.searchsorted(days[in_order], asked.column("day").cast(pa.int32()).to_numpy(), side="right")
    places = {name: asked.column(name).to_numpy() - asked.column("before").to_numpy() for name in ("low", "high")}
    found = {name: np.full(len(ends), np.nan) for name in places}
    rows, start = np.zeros(len(values), np.int64), 0
    for i, end in enumerate(ends):
        np.add.at(rows, codes[in_order[start:end]], counts[in_order[start:end]])
        start = end
        upto = np.cumsum(rows)
        for name, place in places.items():
            if 0 <= place[i] < upto[-1]:
                found[name][i] = values[np.searchsorted(upto, place[i], side="right")]
    columns = [asked.column("column_name"), asked.column("day"), asked.column("n"), *(pa.array(found[name], from_pandas=True) for name in places)]
    return pa.table(columns, names=["column_name", "day", "n", "low", "high"])


def cumulative_medians(values: DataFrame, days: DataFrame, names: list[str]) -> DataFrame:
    """``column_name, day, n, median`` over all values up to each of ``days``; rows only where n > 0.

    ``values`` holds ``column_name, day, value`` (double) and optionally
    ``cnt``, the rows that each stands for; nulls and NaN are ignored.
    """
    counts = _counted(values.withColumn("value", F.nanvl(F.col("value").cast("double"), F.lit(None))))
    # The part is stored with each value, so that a task run again cannot change it.
    placed = cut_lineage(counts.repartitionByRange("column_name", "value").withColumn("part", F.spark_partition_id()))
    sums = placed.groupBy("column_name", "part", "day").agg(F.sum("cnt").alias("cnt")).withColumn("asked", F.lit(False))
    parts = placed.select("column_name", "part").distinct()
    asked = day_grid(days, names).join(parts, "column_name").withColumns({"cnt": F.lit(0).cast("long"), "asked": F.lit(True)})
    over_days = Window.partitionBy("column_name", "part").orderBy("day", "asked").rowsBetween(*UP_TO_NOW)
    held = sums.unionByName(asked).withColumn("held", F.sum("cnt").over(over_days)).where("asked")
    of_day = Window.partitionBy("column_name", "day")
    totals = held.select(
        "column_name", "part", "day", "held",
        F.sum("held").over(of_day).alias("n"),
        (F.sum("held").over(of_day.orderBy("part")) - F.col("held")).alias("before"),
    )
    middle = (F.col("n") - 1) / 2
    places = totals.withColumns({"low": F.floor(middle), "high": F.ceil(middle)})
    wanted = places.where((F.col("n") > 0) & (F.col("high") >= F.col("before")) & (F.col("low") < F.col("before") + F.col("held"))).drop("held")
    wanted = cut_lineage(wanted)
    keys = ["column_name", "part"]
    within = placed.join(wanted.select(*keys).distinct(), keys, "left_semi").groupBy(*keys)
    schema = "column_name string, day date, n long, low double, high double"
    found = within.cogroup(wanted.groupBy(*keys)).applyInArrow(_middle_values, schema)
    ends = found.groupBy("column_name", "day", "n").agg(F.max("low").alias("low"), F.max("high").alias("high"))
    return ends.select("column_name", "day", "n", _lerp(F.col("low"), F.col("high"), F.lit(0.5)).alias("median"))
