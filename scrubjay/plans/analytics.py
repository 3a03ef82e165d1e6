"""Exploratory statistics of the clean survey, sketches for very large inputs, and repairs.

Statistics over several columns are taken in one aggregate over the wide
table; per-value statistics group by (column, value) first.  The approximate
jobs bound their error and their memory, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cells
from ..operators import profile
from ..operators.impute import fit_fills, long_categorical, long_numeric
from ..operators.quantiles import join_keys
from ..sources.tables import load_survey, read_table
from . import pipeline

LEVEL = "NObeyesdad"


def _cleaned(spark: SparkSession, folder: str):
    inp = load_survey(spark, folder)
    return inp, pipeline.clean(inp)


def describe_numeric_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Per obesity level and numeric column: count, mean, sample deviation and exact median."""
    inp, c = _cleaned(spark, folder)
    out = profile.grouped_numeric_summary(c.clean, inp.spec.numeric, [LEVEL])
    return out.select(
        LEVEL, "column_name", F.col("rows").alias("count"), "mean", "std", F.col("p50").alias("median")
    )


def level_by_gender_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per (category value, obesity level) and their share among rows with that value."""
    inp, c = _cleaned(spark, folder)
    names = [n for n in inp.spec.categorical if n != LEVEL]
    long = long_categorical(c.clean, inp.spec, names, ids=[LEVEL]).where(F.col("value").isNotNull())
    cells_ = long.groupBy("column_name", "value", LEVEL).agg(F.count(F.lit(1)).alias("rows"))
    per_value = cells_.groupBy("column_name", "value").agg(F.sum("rows").alias("value_rows"))
    out = join_keys(cells_, per_value, ["column_name", "value"])
    return out.select(
        "column_name", "value", LEVEL, F.col("rows").cast("long"), (F.col("rows") / F.col("value_rows")).alias("share_of_value")
    )


def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, in one aggregate."""
    inp, c = _cleaned(spark, folder)
    names = inp.spec.numeric
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.stddev_samp(a).alias(f"sd_{i}") for i, a in enumerate(names)]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1, len(names))]
    aggs += [F.corr(names[i], names[j]).alias(f"r_{i}_{j}") for i, j in pairs]
    wide = c.clean.agg(*aggs)

    def value(i: int, j: int):
        if i == j:
            return F.when((F.col("_n") >= 2) & (F.col(f"sd_{i}") > 0), F.lit(1.0))
        a, b = min(i, j), max(i, j)
        r = F.col(f"r_{a}_{b}")
        ok = (F.col("_n") >= 2) & (F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0)
        return F.when(ok, F.nanvl(r, F.lit(None).cast("double")))

    arr = F.array(
        *[
            F.struct(F.lit(names[i]).alias("column_a"), F.lit(names[j]).alias("column_b"), value(i, j).cast("double").alias("correlation"))
            for i in range(len(names))
            for j in range(len(names))
        ]
    )
    return wide.select(F.explode(arr).alias("x")).select("x.*")


def _bin_expr(v, lo: float, hi: float, bins: int):
    width = (hi - lo) / bins
    b0 = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    up = F.when((b0 < bins - 1) & (v >= F.lit(lo) + (b0 + 1) * F.lit(width)), b0 + 1).otherwise(b0)
    return F.when((up > 0) & (v < F.lit(lo) + up * F.lit(width)), up - 1).otherwise(up)


def numeric_histograms(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Row counts in ten equal-width bins over each numeric column's valid range."""
    inp, c = _cleaned(spark, folder)
    spec = inp.spec
    names = spec.numeric
    arr = F.array(
        *[F.struct(F.lit(n).alias("column_name"), _bin_expr(F.col(n), *spec.bounds(n), bins).alias("bin")) for n in names]
    )
    counts = (
        c.clean.select(F.explode(arr).alias("x"))
        .where(F.col("x.bin").isNotNull())
        .groupBy("x.column_name", "x.bin")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    grid_rows = []
    for n in names:
        lo, hi = spec.bounds(n)
        width = (hi - lo) / bins
        for b in range(bins):
            grid_rows.append((n, b, lo + b * width, hi if b == bins - 1 else lo + (b + 1) * width))
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, bin_low double, bin_high double")
    return join_keys(grid, counts, ["column_name", "bin"], "left").select(
        "column_name", "bin", "bin_low", "bin_high", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


NEAR_EPS = 0.01


def _cells_near(name: str, reach: float, size: float):
    """The grid cells of width ``size`` that lie within ``reach`` of a number."""
    return F.sequence(*[F.floor((F.col(name) + F.lit(d)) / F.lit(size)) for d in (-reach, reach)])


def near_duplicate_pairs(spark: SparkSession, folder: str, eps: float = NEAR_EPS) -> DataFrame:
    """Unordered pairs of clean rows equal in every category and within ``eps`` in every number.

    A band join: rows are blocked on the nine categories and on grid cells of
    width ``4 * eps`` over Age and Weight, the other side goes to each cell
    that lies within ``eps`` of it, mostly one or two per column, and only
    candidates in the same cell are compared in full.
    """
    inp, c = _cleaned(spark, folder)
    spec = inp.spec
    key = spec.key_column
    cats = spec.categorical
    nums = spec.numeric
    band = [n for n in ("Age", "Weight") if n in nums] or nums[:1]
    size, reach = 4 * eps, 1.001 * eps  # a little more than eps, for rounding
    rows = c.clean.select(key, *cats, *nums, *[F.floor(F.col(b) / F.lit(size)).alias(f"_g{i}") for i, b in enumerate(band)])
    right = rows
    for i, b in enumerate(band):
        right = right.withColumn(f"_g{i}", F.explode(_cells_near(b, reach, size)))
    left = rows.alias("l")
    right = right.alias("r")
    cond = [F.col(f"l.{x}").eqNullSafe(F.col(f"r.{x}")) for x in cats]
    cond += [F.col(f"l._g{i}") == F.col(f"r._g{i}") for i in range(len(band))]
    cond += [F.col(f"l.{key}") < F.col(f"r.{key}")]
    cond += [F.abs(F.col(f"l.{n}") - F.col(f"r.{n}")) <= F.lit(eps) for n in nums]
    pairs = left.join(right, cond).select(F.col(f"l.{LEVEL}").alias(LEVEL), F.col(f"l.{key}").alias("a"), F.col(f"r.{key}").alias("b"))
    pairs = pairs.persist()
    counts = pairs.groupBy(LEVEL).agg(F.count(F.lit(1)).alias("pairs"))
    ids = pairs.select(LEVEL, F.col("a").alias("id")).unionByName(pairs.select(LEVEL, F.col("b").alias("id")))
    involved = ids.distinct().groupBy(LEVEL).agg(F.count(F.lit(1)).alias("rows_involved"))
    levels = c.clean.select(LEVEL).distinct()
    out = join_keys(join_keys(levels, counts, [LEVEL], "left"), involved, [LEVEL], "left")
    return out.select(
        LEVEL,
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
        F.coalesce(F.col("rows_involved"), F.lit(0)).cast("long").alias("rows_involved"),
    )


def _clean_form(original, role: str, spec):
    """An original answer in clean form: text lower-cased, yes/no coded, numbers as stored."""
    if role == "text":
        return F.lower(original)
    return cells.binary_code(F.lower(original), spec) if role == "binary" else original.cast("double")


def _same(a, b, role: str):
    if role == "numeric":
        return F.abs(a - b) <= F.lit(1e-9)
    return a == b


def repair_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per kept column: records whose typed or filled value matches the original answer."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    typed = pipeline.typed_records(inp).persist()
    fills = fit_fills(typed, spec)
    orig = read_table(spark, folder, "survey_original")
    o = {n: f"o_{n}" for n in spec.kept}
    joined = typed.select(spec.key_column, *spec.kept).join(
        orig.select(spec.key_column, *[_clean_form(F.col(n), spec.role_of(n), spec).alias(o[n]) for n in spec.kept]), spec.key_column
    )
    structs = []
    for n in spec.kept:
        role = spec.role_of(n)
        t, ov = F.col(n), F.col(o[n])
        fill = F.lit(fills.get(n)).cast(spec.clean_type(n))
        structs.append(
            F.struct(
                F.lit(n).alias("column_name"),
                F.count(F.lit(1)).alias("records"),
                F.count_if(t.isNotNull() & _same(t, ov, role)).alias("kept"),
                F.count_if(t.isNull()).alias("filled"),
                F.count_if(t.isNull() & F.coalesce(_same(fill, ov, role), F.lit(False))).alias("filled_right"),
                F.count_if(t.isNotNull() & ~F.coalesce(_same(t, ov, role), F.lit(False))).alias("wrong"),
            ).alias(n)
        )
    wide = joined.agg(*structs)
    long = wide.select(F.explode(F.array(*[F.col(n) for n in spec.kept])).alias("x")).select("x.*")
    return long.select(
        "column_name",
        *[F.col(x).cast("long").alias(x) for x in ("records", "kept", "filled", "filled_right", "wrong")],
        ((F.col("kept") + F.col("filled_right")) / F.col("records")).alias("accuracy"),
    )


def injected_dirt_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: raw cells equal to the original, only cosmetically different, or damaged."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    rec = pipeline.unique_records(inp, spec.kept)
    orig = read_table(spark, folder, "survey_original")
    stored = orig.select(spec.key_column, *[F.col(n).alias(f"s_{n}") for n in spec.kept])
    joined = rec.join(stored, spec.key_column)
    arr = []
    for n in spec.kept:
        role = spec.role_of(n)
        raw = F.col(n)
        typed = cells.typed_cell(n, n, spec)
        if role == "numeric":
            plain = (
                (raw == cells.strip_edges(raw))
                & ~raw.startswith("+")
                & ~raw.startswith("-")
                & ~raw.rlike("^0[0-9]")
            )
            parsed = cells.parse_number(cells.scan_null(raw, spec))
            exact = plain & (parsed == F.col(f"s_{n}"))
        else:
            exact = raw == F.col(f"s_{n}")
        cosmetic = _same(typed, _clean_form(F.col(f"s_{n}"), role, spec), role)
        cls = (
            F.when(F.coalesce(exact, F.lit(False)), F.lit("exact"))
            .when(F.coalesce(cosmetic, F.lit(False)), F.lit("cosmetic"))
            .otherwise(F.lit("damaged"))
        )
        arr.append(F.struct(F.lit(n).alias("column_name"), cls.alias("class")))
    long = joined.select(F.explode(F.array(*arr)).alias("x")).select("x.*")
    return long.groupBy("column_name", "class").agg(F.count(F.lit(1)).cast("long").alias("cells"))


def approx_column_medians(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Medians of the numeric columns from bounded-memory sketches; rank error at most n / accuracy."""
    inp = load_survey(spark, folder)
    long = long_numeric(pipeline.typed_records(inp), inp.spec.numeric)
    got = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("non_null"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )
    base = spark.createDataFrame([(n,) for n in inp.spec.numeric], "column_name string")
    return join_keys(base, got, ["column_name"], "left").select(
        "column_name", F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"), "median"
    )


def approx_distinct_values(spark: SparkSession, folder: str, log_size: int = 14) -> DataFrame:
    """Distinct typed values per kept column from HyperLogLog sketches of 2 ** log_size registers.

    A sketch lists its values while they are few, so small counts are exact; larger ones are within about 1 %.
    """
    inp = load_survey(spark, folder)
    kept = inp.spec.kept
    # Sketches skip empty text, so every value gets a mark in front.
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(n).cast("string")), log_size)).alias(n) for n in kept]
    return profile.wide_to_long(pipeline.typed_records(inp).agg(*sketches), kept, "long", "distinct_estimate")


def approx_quartiles_by_site(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each numeric clean column per site from bounded-memory sketches."""
    inp, c = _cleaned(spark, folder)
    rows = c.rows.withColumn("site", pipeline.site_of("site_code"))
    long = long_numeric(rows, inp.spec.numeric, ids=["site"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("site", "column_name").agg(F.count("value").cast("long").alias("count"), q.alias("_q")).select(
        "site", "column_name", "count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")
    )


TOP_VALUES = 10
HEAVY_ERROR = 0.001
HEAVY_FLOOR = 0.005


def _local_heavy(names: list[str], error: float):
    """Per batch of rows: every value whose count in the batch exceeds ``error`` times its rows.

    Summing these counts over all batches under-counts each value by at most
    ``error`` times the total rows, the classic frequent-items bound, and no
    task holds more than one batch, however many values there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(None, None, False, batch.num_rows)]
            for name, cells_ in zip(names, batch.columns, strict=True):
                values, counts = pc.value_counts(cells_).flatten()
                heavy = pc.greater(counts, error * batch.num_rows)
                pairs = zip(values.filter(heavy).to_pylist(), counts.filter(heavy).to_pylist(), strict=True)
                found += [(name, value, value is None, count) for value, count in pairs]
            types = pa.string(), pa.string(), pa.bool_(), pa.int64()
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["column_name", "value", "is_null", "cnt"])

    return run


def approx_top_values(spark: SparkSession, folder: str, k: int = TOP_VALUES) -> DataFrame:
    """The most frequent raw spellings of every survey column, from frequent items per batch of rows.

    Estimates are within 0.1 % of the records of the true counts; values above
    1 % always appear and values below 0.5 % never do.  Only the frequent items
    of each batch are shuffled.
    """
    inp = load_survey(spark, folder)
    spec = inp.spec
    rec = pipeline.unique_records(inp, spec.survey).select(*spec.survey)
    schema = "column_name string, value string, is_null boolean, cnt long"
    local = rec.mapInArrow(_local_heavy(spec.survey, HEAVY_ERROR), schema)
    est = local.groupBy("column_name", "value", "is_null").agg(F.sum("cnt").alias("est_count"))
    est = est.persist()
    total = est.where(F.col("column_name").isNull()).agg(F.sum("est_count")).first()[0] or 0
    kept = est.where(F.col("column_name").isNotNull() & (F.col("est_count") >= F.lit(total * HEAVY_FLOOR)))
    w = Window.partitionBy("column_name").orderBy(F.desc("est_count"), F.asc_nulls_last("value"))
    return (
        kept.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("est_count").cast("long"))
    )


def sampled_profile(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Numeric profile of a Bernoulli sample of the clean rows, for a quick look at huge uploads."""
    inp, c = _cleaned(spark, folder)
    sample = c.clean.sample(withReplacement=False, fraction=fraction, seed=seed)
    return profile.numeric_summary(sample, inp.spec.numeric).withColumn("fraction", F.lit(fraction))


def clean_any_table(spark: SparkSession, folder: str) -> DataFrame:
    """The whole recipe on a raw text table under the rule set stored beside it."""
    inp = load_survey(spark, folder)
    return pipeline.clean_table(inp.raw, inp.spec)

