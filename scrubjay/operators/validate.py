"""Checks that a clean table obeys its rules before it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cells import EDGE_SPACE
from ..spec import CleaningSpec

CHECKS = (
    "no_nulls",
    "in_range",
    "binary_codes",
    "no_duplicates",
    "text_normalised",
    "dropped_absent",
    "columns_present",
)


def _any(conds):
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def validation_counts(df: DataFrame, spec: CleaningSpec) -> dict[str, int]:
    """Rows breaking each rule of the clean table, as a dict keyed by check name.

    All checks share one grouping; only its one-row result reaches the driver.
    """
    present = [c for c in spec.kept if c in df.columns]
    numeric = [c for c in spec.numeric if c in present]
    binary = [c for c in spec.binary if c in present]
    text = [c for c in spec.text if c in present]
    codes = [code for _, code in spec.binary_codes]
    row_checks = {
        "no_nulls": _any([F.col(c).isNull() for c in present]),
        "in_range": _any([~F.col(c).between(*spec.bounds(c)) for c in numeric]),
        "binary_codes": _any([~F.col(c).isin(codes) for c in binary]),
        "text_normalised": _any([F.col(c).rlike(EDGE_SPACE) | (F.col(c) != F.lower(F.col(c))) for c in text]),
    }
    # One grouping on the kept columns serves every check: the row checks only
    # read the grouped columns, so each group is judged once and weighted by its rows.
    groups = df.groupBy(*present).agg(F.count(F.lit(1)).alias("cnt"))
    row = groups.agg(
        F.sum("cnt").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.sum(F.when(cond, F.col("cnt")).otherwise(0)).alias(name) for name, cond in row_checks.items()],
    ).first()
    out = {name: int(row[name] or 0) for name in row_checks}
    out["no_duplicates"] = int((row["_rows"] or 0) - (row["_distinct"] or 0))
    out["dropped_absent"] = 1 if any(c in df.columns for c in spec.dropped) else 0
    out["columns_present"] = len(spec.kept) - len(present)
    return {name: out[name] for name in CHECKS}


def validation_checks(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """``check_name, failed, passed``: one row per rule of the clean table."""
    counts = validation_counts(df, spec)
    rows = [(name, counts[name], counts[name] == 0) for name in CHECKS]
    return df.sparkSession.createDataFrame(rows, "check_name string, failed bigint, passed boolean")


class ValidationError(RuntimeError):
    """The clean table broke a rule; nothing was published."""
