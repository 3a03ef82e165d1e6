"""Survey cleaning jobs: each takes a session and a folder of tables.

The folder holds ``survey_raw`` and the rule tables ``column_spec``,
``null_tokens`` and ``binary_codes`` as Parquet.  Every job validates the rules
against the raw schema before any data is read.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dedup, impute, transforms
from ..session import run_dir
from ..sources.tables import load_survey, read_table
from ..spec import CleaningSpec
from . import pipeline
from .clean_job import run_clean_job


def _records(spark: SparkSession, folder: str, role: str):
    inp = load_survey(spark, folder)
    return inp, pipeline.unique_records(inp, inp.spec.columns(role))


def typed_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Every record once with its clean types; bad cells are null, nothing is filled."""
    return pipeline.typed_survey(load_survey(spark, folder))


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line without the columns the rules drop; a missing column fails first."""
    inp = load_survey(spark, folder)
    return transforms.drop_spec_columns(inp.raw, inp.spec)


def select_column_group(spark: SparkSession, folder: str, role: str = "numeric") -> DataFrame:
    """Every raw line's record id and the raw columns of one role, in position order."""
    inp = load_survey(spark, folder)
    return transforms.select_column_group(inp.raw, inp.spec, role)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric cells as doubles, padding allowed, anything unparsable null; no range check."""
    inp, rec = _records(spark, folder, "numeric")
    return transforms.coerce_numeric(rec, inp.spec).select(inp.spec.key_column, *inp.spec.numeric)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text cells stripped and lower-cased; placeholders are still present."""
    inp, rec = _records(spark, folder, "text")
    return transforms.normalize_text(rec, inp.spec).select(inp.spec.key_column, *inp.spec.text)


def encode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Yes/no cells as 1/0 bigints, anything else null."""
    inp, rec = _records(spark, folder, "binary")
    return transforms.encode_binary(rec, inp.spec).select(inp.spec.key_column, *inp.spec.binary)


def sentinels_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised text cells with placeholders such as 'nan' or '?' turned into null."""
    inp, rec = _records(spark, folder, "text")
    spec = inp.spec
    norm = transforms.normalize_text(rec, spec)
    return transforms.sentinels_to_null(norm, spec).select(spec.key_column, *spec.text)


def mask_out_of_range(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed numeric cells with values outside the closed valid range turned into null."""
    inp, rec = _records(spark, folder, "numeric")
    spec = inp.spec
    parsed = transforms.coerce_numeric(rec, spec)
    return transforms.mask_out_of_range(parsed, spec).select(spec.key_column, *spec.numeric)


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and count of valid values of each numeric column."""
    inp = load_survey(spark, folder)
    return impute.column_medians(pipeline.typed_records(inp).persist(), inp.spec)


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent valid value of each binary and text column; the smallest wins a tie."""
    inp = load_survey(spark, folder)
    return impute.column_modes(pipeline.typed_records(inp), inp.spec)


def _fit_and_store(spark: SparkSession, inp, typed: DataFrame, job: str) -> tuple[dict, DataFrame]:
    fills = impute.fit_fills(typed, inp.spec)
    path = f"{run_dir(spark, job)}/fill_values"
    impute.fills_frame(spark, inp.spec, fills).write.parquet(path)
    stored = spark.read.parquet(path)
    return impute.read_fills(stored, inp.spec), stored


def fill_values(spark: SparkSession, folder: str) -> DataFrame:
    """Fit every kept column's fill value once and store it as a one-row table."""
    inp = load_survey(spark, folder)
    _, stored = _fit_and_store(spark, inp, pipeline.typed_records(inp).persist(), "fill_values")
    return stored


def _impute_role(spark: SparkSession, folder: str, role: str) -> DataFrame:
    inp = load_survey(spark, folder)
    spec = inp.spec
    names = spec.columns(role)
    typed = pipeline.typed_records(inp).select(spec.key_column, *names).persist()
    if role == "numeric":
        fills = {r["column_name"]: r["median"] for r in impute.column_medians(typed, spec, names).collect()}
    else:
        fills = {}
        for r in impute.column_modes(typed, spec, names).collect():
            v = r["mode"]
            fills[r["column_name"]] = int(v) if (v is not None and role == "binary") else v
    return impute.apply_fills(typed, spec, fills, names)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric nulls filled with the column's exact median."""
    return _impute_role(spark, folder, "numeric")


def impute_mode_text(spark: SparkSession, folder: str) -> DataFrame:
    """Text nulls filled with the column's most frequent value."""
    return _impute_role(spark, folder, "text")


def impute_mode_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Yes/no nulls filled with the column's most frequent code, 0 winning a tie."""
    return _impute_role(spark, folder, "binary")


def count_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Filled records that repeat an earlier record in every kept column."""
    inp = load_survey(spark, folder)
    c = pipeline.clean(inp)
    return dedup.count_duplicates(pipeline.filled_records(inp, c), inp.spec.kept)


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """First raw line in file order of each set of lines identical in every survey cell."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    out = dedup.keep_first(inp.raw, spec.survey, order=list(spec.order_columns), carry=[spec.key_column])
    return out.select(spec.key_column, *spec.order_columns, *spec.survey)


def clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: type, fill, deduplicate and publish; returns the clean table."""
    inp = load_survey(spark, folder)
    out = run_clean_job(spark, inp, run_dir(spark, "clean_survey"))
    return out.clean


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The published CSV folder of the clean survey, read back under the clean schema."""
    inp = load_survey(spark, folder)
    out = run_clean_job(spark, inp, run_dir(spark, "csv_sink"))
    return out.read_published()


#: How a parts list is cleaned: name, role, valid range and fill of each column, and its position.
PARTS_RULES = [
    ("p_name", "text", None, None, "mode", 1),
    ("p_brand", "text", None, None, "mode", 2),
    ("p_type", "text", None, None, "mode", 3),
    ("p_size", "numeric", 1.0, 40.0, "median", 4),
    ("p_retailprice", "drop", None, None, None, 5),
]


def clean_parts_list(spark: SparkSession, folder: str) -> DataFrame:
    """The recipe on a parts list: parts that are equal once cleaned and filled become the one with the smallest key."""
    rules = spark.createDataFrame(PARTS_RULES, "column_name string, role string, min_value double, max_value double, fill string, position int")
    spec = CleaningSpec.from_tables(rules, read_table(spark, folder, "null_tokens"))
    spec = replace(spec, key_column="p_partkey", order_columns=("p_partkey",))
    return pipeline.clean_table(read_table(spark, folder, "part"), spec)


APPLY_CUTOFF = "2026-01-01 00:00:00"


def apply_saved_fills(spark: SparkSession, folder: str, cutoff: str = APPLY_CUTOFF) -> DataFrame:
    """Fill records received from ``cutoff`` on with fills fitted, and stored, on older records."""
    since = F.lit(cutoff).cast("timestamp")
    inp = load_survey(spark, folder)
    spec = inp.spec
    typed = pipeline.typed_records(inp).persist()
    old = typed.where(F.col("received_at") < since)
    fills, _ = _fit_and_store(spark, inp, old, "apply_saved_fills")
    new = typed.where(F.col("received_at") >= since)
    return impute.apply_fills(new, spec, fills).select(spec.key_column, *spec.kept)

