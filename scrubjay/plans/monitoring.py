"""Monitoring jobs: how fill values and data quality move over time.

Stored fill values (see ``apply_saved_fills``) go stale as answers drift, and
collection sites can degrade; these jobs show both, per period, from the raw
survey.  Both group by small keys (month and column, or site and week) after
per-cell work that needs no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cells
from ..operators import profile, transforms
from ..operators.impute import long_categorical
from ..operators.quantiles import modes
from ..sources.tables import SurveyInput, load_survey
from . import pipeline


def fill_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of receipt and kept column: the fill value fitted on that month's records alone.

    ``month`` is the first day of the month of ``received_at``; ``median`` is
    the exact median of a numeric column and ``mode`` the smallest most
    frequent value of a binary (as '0' or '1') or text column, over the
    month's typed records; ``values`` counts the non-null values fitted on.
    Months where a column has no value are left out.
    """
    inp = load_survey(spark, folder)
    spec = inp.spec
    typed = pipeline.typed_records(inp).withColumn("month", F.trunc("received_at", "month")).persist()
    nums = profile.grouped_numeric_summary(typed, spec.numeric, ["month"]).where(F.col("count") > 0).select(
        "month", "column_name", F.col("p50").alias("median"), F.lit(None).cast("string").alias("mode"),
        F.col("count").alias("values"),
    )
    cats = modes(long_categorical(typed, spec, spec.categorical, ids=["month"]), ["month", "column_name"]).select(
        "month", "column_name", F.lit(None).cast("double").alias("median"), "mode", F.col("count").alias("values")
    )
    return nums.unionByName(cats).select("month", "column_name", "median", "mode", F.col("values").cast("long"))


def site_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection site and week of receipt: records and the share of kept cells found missing or invalid.

    ``site`` is ``site_code`` trimmed and upper-cased (null stays a group);
    ``week`` is the Monday of the week of ``received_at``.  ``missing`` counts
    cells with issue 'scan_missing', ``invalid`` those typing nulls for another
    reason, and ``bad_share`` is their sum over the record count times the kept
    columns.
    """
    inp = load_survey(spark, folder)
    spec = inp.spec
    keep = [spec.key_column, "site_code", "received_at"]
    rec = pipeline.unique_records(inp, ["site_code", "received_at", *spec.kept])
    judged = transforms.judge_cells(rec, spec, spec.kept, keep)
    missing = sum((F.col(f"{c}.issue") == "scan_missing").cast("long") for c in spec.kept)
    invalid = sum(F.col(f"{c}.issue").isin(list(cells.INVALID_ISSUES)).cast("long") for c in spec.kept)
    per_record = judged.select(
        pipeline.site_of("site_code").alias("site"),
        F.date_trunc("week", "received_at").cast("date").alias("week"),
        missing.alias("m"),
        invalid.alias("i"),
    )
    n = len(spec.kept)
    out = per_record.groupBy("site", "week").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.sum("m").cast("long").alias("missing"),
        F.sum("i").cast("long").alias("invalid"),
    )
    return out.withColumn("bad_share", (F.col("missing") + F.col("invalid")) / (F.col("records") * n))


def late_answer_quality(spark: SparkSession, folder: str, late_hours: int = 48) -> DataFrame:
    """Per collection site: invalid cells of records that arrive late beside those of records on time.

    A record is late if it was received more than ``late_hours`` after it was
    answered; one without an answer time is neither late nor on time.  Missing
    cells are not invalid.  A share is null where a site has no such records.
    """
    spec = load_survey(spark, folder).spec
    # Lags are taken from the times as stored, so that no time zone moves them.
    inp = SurveyInput(spark.read.parquet(f"{folder}/survey_raw.parquet"), spec)
    times = ["site_code", "answered_at", "received_at"]
    judged = transforms.judge_cells(pipeline.unique_records(inp, [*times, *spec.kept]), spec, spec.kept, times)
    invalid = sum(F.col(f"{c}.issue").isin(list(cells.INVALID_ISSUES)).cast("long") for c in spec.kept)
    per_record = judged.select(pipeline.site_of("site_code").alias("site"), (cells.lag_hours() > late_hours).alias("late"), invalid.alias("invalid"))
    totals = []
    for name, chosen in (("late", F.col("late")), ("on_time", ~F.col("late"))):
        totals += [F.count_if(chosen).alias(f"{name}_records"), F.coalesce(F.sum(F.when(chosen, F.col("invalid"))), F.lit(0)).cast("long").alias(f"{name}_invalid")]
    out = per_record.groupBy("site").agg(*totals)
    share = {n: F.when(F.col(f"{n}_records") > 0, F.col(f"{n}_invalid") / (len(spec.kept) * F.col(f"{n}_records"))).alias(f"{n}_share") for n in ("late", "on_time")}
    return out.select("site", "late_records", "late_invalid", share["late"], "on_time_records", "on_time_invalid", share["on_time"])
