"""Audit jobs: what cleaning finds in each cell, file and stage, and why.

Per-cell judgements are computed once per record in a single projection and
counted with conditional aggregates over the wide table, so the audit of
17 columns costs one pass and one small merge rather than a long-form shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..operators import dedup, impute, transforms, validate
from ..operators.quantiles import join_keys, quantile_table
from ..session import run_dir
from ..sources.tables import load_survey, read_spec, read_table
from . import pipeline


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the cleaning rules against the raw table; empty when the rules are sound."""
    raw = read_table(spark, folder, "survey_raw")
    spec = read_spec(spark, folder)
    probs = spec.problems(raw.columns)
    return spark.createDataFrame(probs, "column_name string, problem string")


def _issues(inp) -> DataFrame:
    """Each record once with, per kept column, the raw text and the first issue found."""
    spec = inp.spec
    rec = pipeline.unique_records(inp, [*spec.order_columns, *spec.kept])
    return transforms.judge_cells(rec, spec, spec.kept, [spec.key_column, *spec.order_columns])


def _issue_long(inp, names: list[str], issues: tuple[str, ...]) -> DataFrame:
    """One row per cell of ``names`` whose issue is in ``issues``."""
    spec = inp.spec
    rec = _issues(inp)
    arr = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}.raw").alias("raw_value"), F.col(f"{c}.issue").alias("issue")) for c in names]
    )
    # A plain explode then filter stays in generated code; a lambda filter would not.
    out = rec.select(spec.key_column, *spec.order_columns, F.explode(arr).alias("x")).select(
        spec.key_column, "x.column_name", *spec.order_columns, "x.raw_value", "x.issue"
    )
    return out if set(issues) >= set(cells.ISSUES) else out.where(F.col("issue").isin(list(issues)))


def cell_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept column and issue, how many cells typing judged that way."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    # Each cell is judged once; the (column, issue) pairs are combined map-side.
    long = _issue_long(inp, spec.kept, cells.ISSUES)
    return long.groupBy("column_name", "issue").agg(F.count(F.lit(1)).cast("long").alias("cells"))


def quarantined_cells(inp) -> DataFrame:
    """Cells of kept columns that held text but that typing turns into null, with the reason."""
    return _issue_long(inp, inp.spec.kept, cells.INVALID_ISSUES)


def quarantine_invalid_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell that held text but typing turned into null, with its reason; stored as a table."""
    inp = load_survey(spark, folder)
    out = quarantined_cells(inp)
    path = f"{run_dir(spark, 'quarantine')}/quarantined_cells"
    out.write.parquet(path)
    return spark.read.parquet(path)


def numeric_parse_failures(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most common unparsable raw spellings of each numeric column."""
    inp = load_survey(spark, folder)
    bad = _issue_long(inp, inp.spec.numeric, ("sentinel", "unparsable"))
    counts = bad.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("cells"))
    w = Window.partitionBy("column_name").orderBy(F.desc("cells"), F.asc("raw_value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "raw_value", F.col("cells").cast("long"))
    )


def range_violation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: parsed values, how many fall below or above the range, and the extremes."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    rec = pipeline.unique_records(inp, spec.numeric)
    parsed = rec.select(*[cells.parse_number(cells.strip_edges(cells.scan_null(c, spec))).alias(c) for c in spec.numeric])
    aggs = []
    for c in spec.numeric:
        lo, hi = spec.bounds(c)
        v = F.col(c)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("parsed"),
                F.count_if(v < F.lit(lo)).alias("below"),
                F.count_if(v > F.lit(hi)).alias("above"),
                F.min(F.when(v < F.lit(lo), v)).alias("lowest_below"),
                F.max(F.when(v > F.lit(hi), v)).alias("highest_above"),
            ).alias(c)
        )
    wide = parsed.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in spec.numeric])).alias("x")).select(
        "x.column_name",
        *[F.col(f"x.{n}").cast("long").alias(n) for n in ("parsed", "below", "above")],
        "x.lowest_below",
        "x.highest_above",
    )


def text_variant_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Which raw spellings collapse into each normalised category of text and yes/no columns."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    rec = pipeline.unique_records(inp, spec.categorical)
    names = spec.categorical
    arr = F.array(
        *[F.struct(F.lit(c).alias("column_name"), cells.scan_null(c, spec).alias("raw")) for c in names]
    )
    long = rec.select(F.explode(arr).alias("x")).select("x.column_name", "x.raw").where(F.col("raw").isNotNull())
    long = long.withColumn("normalised", cells.normalise("raw")).where(~F.col("normalised").isin(list(spec.sentinels)))
    per_raw = long.groupBy("column_name", "normalised", "raw").agg(F.count(F.lit(1)).alias("cnt"))
    return per_raw.groupBy("column_name", "normalised").agg(
        F.count(F.lit(1)).cast("long").alias("variants"),
        F.sum("cnt").cast("long").alias("cells"),
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("raw"))).getField("raw").alias("most_common_raw"),
    )


def duplicate_counts_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated records at each stage: raw cells, kept cells, typed values and filled values.

    Each stage only merges values, so the distinct rows of one stage are counted from those of the stage before. Once
    equal raw rows are combined, rows that are equal when filled are brought together, which serves all later stages.
    """
    inp = load_survey(spark, folder)
    spec = inp.spec
    raw = {c: f"_raw_{c}" for c in spec.survey}
    records = pipeline.unique_records(inp, spec.survey)
    cells_and_values = records.select(*[F.col(c).alias(r) for c, r in raw.items()], *spec.kept)
    typed = transforms.type_columns(cells_and_values, spec, keep=list(raw.values())).persist()
    fills = impute.fit_fills(typed, spec)

    merged = typed.groupBy(*raw.values(), *spec.kept).agg(F.count(F.lit(1)).alias("records"))
    # Adding zero gives both zeros one hash, as they are one value.
    values = [F.coalesce(F.col(c), F.lit(fills[c]).cast(spec.clean_type(c))) for c in spec.kept]
    together = F.xxhash64(*[v + F.lit(0.0) if spec.role_of(c) == "numeric" else v for c, v in zip(spec.kept, values, strict=True)])
    rows = merged.withColumns({"_together": together, "raw": F.lit(1)}).repartition("_together")
    sums = ["records", "raw"]
    for stage, columns in (("dropped", [*(raw[c] for c in spec.kept), *spec.kept]), ("typed", spec.kept), ("filled", spec.kept)):
        rows = impute.apply_fills(rows, spec, fills) if stage == "filled" else rows
        rows = rows.groupBy("_together", *columns).agg(*[F.sum(s).alias(s) for s in sums]).withColumn(stage, F.lit(1))
        sums.append(stage)
    total = rows.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("long").alias(s) for s in sums])
    return total.unpivot(["records"], sums[1:], "stage", "distinct_rows").select("stage", "records", (F.col("records") - F.col("distinct_rows")).alias("duplicates"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each set of filled records merged as duplicates: the record kept, the size and those removed."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    c = pipeline.clean(inp)
    filled = pipeline.filled_records(inp, c)
    return dedup.duplicate_groups(filled, spec.kept, list(spec.order_columns), spec.key_column)


def replayed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, distinct records and lines that repeat a record delivered before."""
    raw = read_table(spark, folder, "survey_raw")
    per_record = raw.groupBy("source_file", "record_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_record.groupBy("source_file").agg(
        F.sum("copies").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("distinct_records"),
    ).withColumn("replayed_lines", F.col("lines") - F.col("distinct_records"))


def quality_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    """Files ranked by the share of their kept cells that cleaning finds missing or invalid."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    issues = [F.col(f"{c}.issue") for c in spec.kept]
    missing = sum(((i == "scan_missing").cast("int") for i in issues), F.lit(0))
    invalid = sum((i.isin(list(cells.INVALID_ISSUES)).cast("int") for i in issues), F.lit(0))
    # Bad cells are added up within each record, which then counts once.
    per = _issues(inp).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(missing).cast("long").alias("missing"),
        F.sum(invalid).cast("long").alias("invalid"),
    )
    n = len(spec.kept)
    return per.select(
        "source_file",
        "records",
        (F.col("records") * n).cast("long").alias("cells"),
        "missing",
        "invalid",
        ((F.col("missing") + F.col("invalid")) / (F.col("records") * n)).alias("bad_share"),
    )


def arrival_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per collection site: records, lags, late and early arrivals, median and largest lag."""
    raw = spark.read.parquet(f"{folder}/survey_raw.parquet")
    rec = raw.select("record_id", "site_code", "answered_at", "received_at").dropDuplicates(["record_id"])
    rec = rec.select(pipeline.site_of("site_code").alias("site"), cells.lag_hours().alias("lag"))
    per = rec.groupBy("site").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count("lag").cast("long").alias("with_lag"),
        F.count_if(F.col("lag") > 48).cast("long").alias("late"),
        F.count_if(F.col("lag") < 0).cast("long").alias("early"),
        F.max("lag").alias("max_lag_hours"),
    )
    med = quantile_table(rec.select("site", F.col("lag").alias("value")), ["site"], {"median_lag_hours": 0.5})
    out = join_keys(per, med, ["site"], "left")
    return out.select("site", "records", "with_lag", "late", "early", "median_lag_hours", "max_lag_hours")


def validate_clean_output(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the clean table against the rules: nulls, ranges, codes, duplicates, schema."""
    inp = load_survey(spark, folder)
    c = pipeline.clean(inp)
    return validate.validation_checks(c.clean, inp.spec)
