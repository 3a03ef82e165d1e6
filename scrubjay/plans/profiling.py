"""Survey profiling jobs: shapes, column overviews, summaries and frequency tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import profile
from ..sources.csv import null_scan_tokens
from ..sources.tables import load_survey
from . import pipeline


def _cleaned(spark: SparkSession, folder: str):
    inp = load_survey(spark, folder)
    return inp, pipeline.clean(inp)


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the raw lines and of the clean table."""
    inp, c = _cleaned(spark, folder)
    raw = inp.raw.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw").alias("stage"), F.col("rows").cast("long"), F.lit(len(inp.raw.columns)).alias("columns")
    )
    clean = c.clean.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("clean").alias("stage"), F.col("rows").cast("long"), F.lit(len(inp.spec.kept)).alias("columns")
    )
    return raw.unionByName(clean)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every typed column, record id first."""
    inp = load_survey(spark, folder)
    return profile.column_info(pipeline.typed_survey(inp))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per kept column after typing and in the clean table."""
    inp, c = _cleaned(spark, folder)
    kept = inp.spec.kept
    typed = profile.null_counts(c.typed, kept).withColumn("stage", F.lit("typed"))
    clean = profile.null_counts(c.clean, kept).withColumn("stage", F.lit("clean"))
    return typed.unionByName(clean).select("column_name", "stage", "nulls")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum of numeric clean columns."""
    inp, c = _cleaned(spark, folder)
    return profile.numeric_summary(c.clean, inp.spec.numeric)


def describe_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of yes/no clean columns."""
    inp, c = _cleaned(spark, folder)
    return profile.category_summary(c.clean, inp.spec, inp.spec.binary)


def describe_text(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values, top value and its frequency of text clean columns."""
    inp, c = _cleaned(spark, folder)
    return profile.category_summary(c.clean, inp.spec, inp.spec.text)


def head_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in file order, scan tokens null."""
    inp = load_survey(spark, folder)
    raw = null_scan_tokens(inp.raw, inp.spec)
    return profile.head_rows(raw, list(inp.spec.order_columns), n)


def distinct_sample(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The first ``k`` distinct raw values of each survey column, in order of first appearance."""
    inp = load_survey(spark, folder)
    raw = null_scan_tokens(inp.raw, inp.spec)
    return profile.distinct_sample(raw, inp.spec.survey, list(inp.spec.order_columns), k)


def cleaned_distinct_sample(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The first ``k`` distinct values of each survey column after typing and after range masking."""
    inp = load_survey(spark, folder)
    records = pipeline.unique_records(inp, [*inp.spec.order_columns, *inp.spec.kept])
    return profile.cleaned_distinct_sample(records, inp.spec, k)


def raw_survey_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and per-column position, type and non-null count of the raw lines."""
    inp = load_survey(spark, folder)
    raw = null_scan_tokens(inp.raw, inp.spec)
    names = raw.columns
    counts = raw.agg(F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(c) for c in names])
    long = counts.unpivot(["_total"], names, "column_name", "non_null")
    meta = spark.createDataFrame(
        [(i + 1, f.name, profile.type_name(f.dataType)) for i, f in enumerate(raw.schema.fields)],
        "position int, column_name string, data_type string",
    )
    return meta.join(long, "column_name").select(
        "position",
        "column_name",
        "data_type",
        F.col("non_null").cast("long"),
        F.col("_total").cast("long").alias("total_rows"),
        F.lit(len(names)).alias("total_columns"),
    )


def profile_clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    """One row per clean column: role, counts, numeric statistics or category counts."""
    inp, c = _cleaned(spark, folder)
    spec = inp.spec
    clean = c.clean
    nums = profile.numeric_summary(clean, spec.numeric).select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max",
        F.lit(None).cast("long").alias("unique"), F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("freq"),
    )
    cats = profile.category_summary(clean, spec, spec.categorical).select(
        "column_name", "count",
        *[F.lit(None).cast("double").alias(x) for x in ["mean", "std", "min", "p25", "p50", "p75", "max"]],
        "unique", "top", "freq",
    )
    nulls = profile.null_counts(clean, spec.kept)
    roles = spark.createDataFrame([(n, spec.role_of(n)) for n in spec.kept], "column_name string, role string")
    body = nums.unionByName(cats)
    return (
        roles.join(body, "column_name")
        .join(nulls, "column_name")
        .select(
            "column_name", "role", "count", "nulls", "mean", "std", "min", "p25", "p50", "p75", "max",
            "unique", "top", "freq",
        )
    )


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count, share and rank of every value of the binary and text clean columns."""
    inp, c = _cleaned(spark, folder)
    return profile.category_frequencies(c.clean, inp.spec, inp.spec.categorical)


def row_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Records by how many of their kept answers are null before filling."""
    inp = load_survey(spark, folder)
    typed = pipeline.typed_records(inp)
    nulls = sum((F.col(c).isNull().cast("int") for c in inp.spec.kept), F.lit(0))
    per = typed.select(nulls.alias("null_cells")).groupBy("null_cells").agg(F.count(F.lit(1)).alias("records"))
    # At most one row per possible null count: a tiny table, totalled in one task.
    total = F.sum("records").over(Window.partitionBy())
    return per.select(
        F.col("null_cells").cast("int"),
        F.col("records").cast("long"),
        (F.col("records") / total).alias("share"),
    )


def profile_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection site and numeric column: count, mean and exact quartiles of clean rows."""
    inp, c = _cleaned(spark, folder)
    rows = c.rows.withColumn("site", pipeline.site_of("site_code"))
    out = profile.grouped_numeric_summary(rows, inp.spec.numeric, ["site"])
    return out.select("site", "column_name", F.col("rows").alias("count"), "mean", "p25", "p50", "p75")
