"""Day-by-day fill values and cleaning of arriving uploads, without reading older answers again.

Batch day d is the date of ``received_at``.  A day is finished once a later one
has begun, so each run begins again with the newest day it has stored, reads
only the answers received since, and replaces that day with whatever has come.

``daily_fills`` stores how often each value was given on each day.  These
counts, not the answers, give the fill values over everything received so far.

``incremental_clean`` fills the nulls of a day's records with the fill values
as of that day, and drops a record whose kept columns (nulls equal) repeat a
row kept on an earlier day or an earlier record of the day in file order.
Because kept rows never change, that is the same as keeping, of each set of
equal filled rows, the first by (day, file, line).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cumulative import UP_TO_NOW, cumulative_medians, cumulative_modes
from ..operators.dedup import keep_first
from ..operators.impute import long_categorical, long_numeric
from ..operators.quantiles import join_keys
from ..session import cut_lineage, run_dir
from ..sources.tables import SurveyInput, load_survey
from ..spec import CleaningSpec
from . import pipeline

DAY = "batch_day"


def newest_day(spark: SparkSession, table: str) -> dt.date | None:
    """The newest batch day stored in ``table``; none if there is no table yet."""
    try:
        return spark.read.parquet(table).agg(F.max(DAY)).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def records_since(inp: SurveyInput, day: dt.date | None) -> DataFrame:
    """Typed records received on or after ``day``, with their batch day; the scan skips older ones."""
    if day is not None:
        start = F.lit(day).cast(inp.raw.schema["received_at"].dataType)
        inp = SurveyInput(inp.raw.where(F.col("received_at") >= start), inp.spec)
    return pipeline.typed_records(inp).withColumn(DAY, F.to_date("received_at"))


def received_since(records: DataFrame, day: dt.date | None) -> DataFrame:
    """Those of ``records`` that have this batch day or a later one; all without a ``day``."""
    return records if day is None else records.where(F.col(DAY) >= F.lit(day))


def replace_days(df: DataFrame, table: str) -> None:
    """Write ``df`` to ``table``, replacing the batch days it holds and no others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(table)


def value_counts_by_day(records: DataFrame, spec: CleaningSpec) -> DataFrame:
    """``batch_day, column_name, number, text, cnt``: how often each day's records give each value, nulls included."""
    numbers = long_numeric(records, spec.numeric, [DAY]).withColumnRenamed("value", "number").withColumn("text", F.lit(None).cast("string"))
    categories = long_categorical(records, spec, spec.categorical, [DAY]).withColumnRenamed("num", "number")
    categories = categories.withColumn("text", F.when(F.col("number").isNull(), F.col("value"))).drop("value")
    parts = [part for part, names in ((numbers, spec.numeric), (categories, spec.categorical)) if names]
    values = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return values.groupBy(DAY, "column_name", "number", "text").agg(F.count("*").alias("cnt"))


def fills_from_counts(counts: DataFrame, spec: CleaningSpec, since: dt.date | None = None) -> DataFrame:
    """For each batch day from ``since`` on and each kept column: its values, all values so far and the fill value as of that day."""
    day = F.col(DAY) if since is None else F.greatest(F.col(DAY), F.lit(since - dt.timedelta(days=1)))
    # Days before the first one wanted only matter as a whole.
    known = counts.groupBy(day.alias("day"), "column_name", "number", "text").agg(F.sum("cnt").alias("cnt"))
    given = F.col("number").isNotNull() | F.col("text").isNotNull()
    over_days = Window.partitionBy("column_name").orderBy("day").rowsBetween(*UP_TO_NOW)
    totals = known.groupBy("day", "column_name").agg(F.coalesce(F.sum(F.when(given, F.col("cnt"))), F.lit(0)).alias("day_values"))
    totals = totals.withColumn("values_so_far", F.sum("day_values").over(over_days))
    if since is not None:
        totals = totals.where(F.col("day") >= F.lit(since))
    days = totals.select("day").distinct()
    numbers = known.where(F.col("column_name").isin(spec.numeric)).select("column_name", "day", F.col("number").alias("value"), "cnt")
    as_text = F.coalesce("text", F.col("number").cast("long").cast("string"))
    categories = known.where(F.col("column_name").isin(spec.categorical)).select("column_name", "day", as_text.alias("value"), F.col("number").alias("num"), "cnt")
    parts = []
    if spec.numeric:
        parts.append(cumulative_medians(numbers, days, spec.numeric).select("column_name", "day", F.col("median").alias("number"), F.lit(None).cast("string").alias("text")))
    if spec.categorical:
        binary = F.col("column_name").isin(spec.binary)
        modes = cumulative_modes(categories, days, spec.categorical)
        parts.append(modes.select("column_name", "day", F.when(binary, F.col("mode")).cast("double").alias("number"), F.when(~binary, F.col("mode")).alias("text")))
    fills = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return totals.join(fills, ["day", "column_name"], "left").select(F.col("day").alias(DAY), "column_name", "day_values", "values_so_far", "number", "text")


def daily_fills(inp: SurveyInput, folder: str, records: DataFrame | None = None) -> DataFrame:
    """Bring the value counts and fill values stored in ``folder`` up to date; return the fill values of all days.

    ``records`` may be a stored copy of :func:`records_since` that reaches back to the newest stored day.
    The counts of a day are stored before its fill values, so a run that was
    stopped between the two begins with the same day again.
    """
    spark = inp.spark
    newest = newest_day(spark, f"{folder}/fills")
    records = records_since(inp, newest) if records is None else received_since(records, newest)
    counts = value_counts_by_day(records, inp.spec)
    replace_days(counts.repartitionByRange(DAY, "column_name", "number", "text"), f"{folder}/value_counts")
    fills = fills_from_counts(spark.read.parquet(f"{folder}/value_counts"), inp.spec, newest)
    replace_days(fills.repartition(DAY), f"{folder}/fills")
    return spark.read.parquet(f"{folder}/fills").select(DAY, "column_name", "day_values", "values_so_far", "number", "text")


def incremental_clean(inp: SurveyInput, table: str, fills_folder: str) -> DataFrame:
    """Write the clean rows of every unfinished batch day to ``table``; return the table.

    If nothing is left of the newest stored day, because it now repeats older
    rows, a row without a key takes the place of what was stored for it;
    readers skip such rows.
    """
    spark, spec = inp.spark, inp.spec
    key = spec.key_column
    newest = newest_day(spark, table)
    days = [newest, newest_day(spark, f"{fills_folder}/fills")]
    # Typed once, for the fill values and for the clean rows.
    records = records_since(inp, None if None in days else min(days)).persist()
    fills = daily_fills(inp, fills_folder, records)
    if newest is not None:
        fills = fills.where(F.col(DAY) >= F.lit(newest))
    as_of_day = fills.groupBy(DAY).agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("text" if c in spec.text else "number"))).cast(spec.clean_type(c)).alias(f"_fill_{c}") for c in spec.kept
    ])
    # One small row per batch day; the time span of the uploads bounds it.
    filled = received_since(records, newest).join(F.broadcast(as_of_day), DAY).select(
        key, DAY, *spec.order_columns, *[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) for c in spec.kept]
    )
    new = keep_first(filled, spec.kept, order=[DAY, *spec.order_columns], carry=[key]).select(key, DAY, *spec.kept)
    if newest is not None:
        kept_before = spark.read.parquet(table).where((F.col(DAY) < F.lit(newest)) & F.col(key).isNotNull()).select(*spec.kept).distinct()
        new = join_keys(new, kept_before.withColumn("_seen", F.lit(True)), spec.kept, "left").where(
            F.col("_seen").isNull()
        ).drop("_seen")
    new = cut_lineage(new)
    records.unpersist()
    if newest is not None and new.where(F.col(DAY) == F.lit(newest)).isEmpty():
        new = new.unionByName(spark.createDataFrame([(newest,)], f"{DAY} date"), allowMissingColumns=True)
    # In order of days each task writes few of them, so that files don't multiply as tasks do.
    replace_days(new.repartitionByRange(DAY, key), table)
    out = spark.read.parquet(table).where(F.col(key).isNotNull())
    return out.select(key, DAY, *spec.kept)


def stored_survey(spark: SparkSession, folder: str) -> SurveyInput:
    """The survey with its times as stored, so that no session's time zone moves a record to another day."""
    return SurveyInput(spark.read.parquet(f"{folder}/survey_raw.parquet"), load_survey(spark, folder).spec)


def incremental_clean_by_day(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the survey day by day as uploads arrive, fitting fills on everything received so far."""
    base = out_dir or run_dir(spark, "incremental_clean_by_day")
    return incremental_clean(stored_survey(spark, folder), f"{base}/clean_by_day", f"{base}/fills_by_day")


def daily_fill_values(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per batch day and kept column: the fill value over everything received so far, from value counts kept per day."""
    return daily_fills(stored_survey(spark, folder), out_dir or run_dir(spark, "daily_fill_values"))
