"""The batch clean-and-publish job, runnable from the command line.

    python -m scrubjay.plans.clean_job --input IN --output OUT [--rules RULES]

``IN`` holds ``survey_raw.parquet``; ``RULES`` (default ``IN``) holds
``column_spec``, ``null_tokens`` and ``binary_codes``.  Each run writes to a
new folder ``OUT/run-...``, so a job can be repeated with the same output:

* ``typed/``: the typed records, written once so that fitting and filling read
  compact typed columns instead of parsing text again;
* ``fill_values/``: the one-row table of fill values used;
* ``clean_table/``: the clean rows with their record id (Parquet);
* ``clean_csv/``: the published CSV folder (header, no index column);
* ``quarantined_cells/``: every cell typing turned into null, with its raw
  text and the reason (``--no-quarantine`` leaves it out).

A run is published by its line in ``OUT/versions/``, a log of each published
table's path, rows, bytes and content digest, with the time taken.  The rules
are checked against the raw schema before any data is read, and a clean table
that breaks them is not published.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..functions.serial import fingerprint_aggs
from ..operators import impute
from ..operators.validate import ValidationError, validation_counts
from ..sources.csv import read_csv_typed, text_schema, write_csv
from ..sources.tables import SurveyInput, load_survey, read_spec, read_table
from . import pipeline


@dataclass
class CleanOutputs:
    """Locations and tables written by one run of the clean job; ``out_dir`` is the folder of the run."""

    spark: SparkSession
    spec: object
    out_dir: str
    fills: dict
    version: dict

    @property
    def clean(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/clean_table")

    @property
    def fill_values(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/fill_values")

    def read_published(self) -> DataFrame:
        return read_csv_typed(self.spark, f"{self.out_dir}/clean_csv", self.spec.clean_schema(with_key=False))


def csv_fingerprint(spark: SparkSession, path: str, columns: list[str]) -> dict:
    """Rows, bytes and content digest of a published CSV folder, read back as text; empty text is not null."""
    row = read_csv_typed(spark, path, text_schema(columns)).agg(*fingerprint_aggs(columns)).first()
    return {"rows": int(row["rows"]), "bytes": int(row["bytes"]), "digest": row["digest"]}


def run_clean_job(
    spark: SparkSession, inp: SurveyInput, out_dir: str, materialize: bool = True, quarantine: bool = False
) -> CleanOutputs:
    """Type, fit, fill, deduplicate, validate and publish the survey in a new folder under ``out_dir``.

    With ``quarantine`` the cells that typing turned into null, with their raw
    text and reason, are also written to ``quarantined_cells/`` beside the
    clean table, for review.
    """
    spec = inp.spec.check(inp.raw.columns)
    versions = f"{out_dir.rstrip('/')}/versions"
    out_dir = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    typed = pipeline.typed_records(inp)
    if materialize:
        typed.write.parquet(f"{out_dir}/typed")
        typed = spark.read.parquet(f"{out_dir}/typed")
    fills = impute.fit_fills(typed, spec)
    impute.fills_frame(spark, spec, fills).write.parquet(f"{out_dir}/fill_values")
    fills = impute.read_fills(spark.read.parquet(f"{out_dir}/fill_values"), spec)
    cleaned = pipeline.clean(inp, typed=typed, fills=fills)
    cleaned.clean.write.parquet(f"{out_dir}/clean_table")
    cleaned.rows.unpersist()
    clean = spark.read.parquet(f"{out_dir}/clean_table")
    failed = {k: v for k, v in validation_counts(clean, spec).items() if v}
    # A column without any value stays null; that is the only accepted failure.
    empty = [c for c, v in fills.items() if v is None]
    if failed and not (set(failed) == {"no_nulls"} and empty):
        raise ValidationError(f"clean table breaks its rules: {failed}")
    write_csv(clean.select(*spec.kept), f"{out_dir}/clean_csv")
    version = csv_fingerprint(spark, f"{out_dir}/clean_csv", spec.kept)
    log = spark.createDataFrame(
        [(f"{out_dir}/clean_csv", version["rows"], version["bytes"], version["digest"], dt.datetime.now())],
        "path string, rows bigint, bytes bigint, digest decimal(38,0), taken_at timestamp",
    )
    if quarantine:
        from .auditing import quarantined_cells

        quarantined_cells(inp).write.parquet(f"{out_dir}/quarantined_cells")
    log.write.mode("append").parquet(versions)
    return CleanOutputs(spark, spec, out_dir, fills, version)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Clean a raw survey table and publish it as CSV.")
    ap.add_argument("--input", required=True, help="folder with survey_raw.parquet")
    ap.add_argument("--rules", help="folder with the rule tables (default: --input)")
    ap.add_argument("--output", required=True, help="folder to write the outputs to")
    ap.add_argument("--no-quarantine", action="store_true", help="do not write the quarantined cells")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("scrubjay-clean").getOrCreate()
    if args.rules:
        raw = read_table(spark, args.input, "survey_raw")
        inp = SurveyInput(raw, read_spec(spark, args.rules).check(raw.columns))
    else:
        inp = load_survey(spark, args.input)
    out = run_clean_job(spark, inp, args.output, quarantine=not args.no_quarantine)
    print({"output": out.out_dir, **out.version, "fills": out.fills})


if __name__ == "__main__":
    main()
