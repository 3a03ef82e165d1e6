"""Unambiguous serial form of a row and a digest that ignores row order.

A row is serialised as, per cell, its UTF-8 byte length in decimal, a colon
and the cell text, or ``~`` for a null cell, with nothing between cells.  The
length prefix makes the form unambiguous without escaping.  The row digest is
the integer of the first 15 hex digits of the MD5 of that form; summing it over
rows gives a content digest that does not depend on row order or on how the
table is split, and that changes almost surely when any cell changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def serial_form(cols: list[str]) -> Column:
    """The serial form of the string columns ``cols``, in that order."""
    parts = [
        F.coalesce(F.concat(F.octet_length(F.col(c)).cast("string"), F.lit(":"), F.col(c)), F.lit("~"))
        for c in cols
    ]
    return F.concat(*parts) if parts else F.lit("")


def row_digest(serial: Column) -> Column:
    """First 15 hex digits of the MD5 of ``serial`` as a non-negative bigint."""
    return F.conv(F.substring(F.md5(serial), 1, 15), 16, 10).cast("bigint")


def fingerprint_aggs(cols: list[str]) -> list[Column]:
    """Aggregates giving rows, bytes and digest of a table's ``cols``."""
    s = serial_form(cols)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(s).cast("bigint")), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(row_digest(s).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("digest"),
    ]
