"""Cell-level rules: scan tokens, stripping, numbers, codes, sentinels and ranges."""

import math

from pyspark.sql import functions as F

from scrubjay.functions import cells
from scrubjay.spec import SURVEY_PRESET as SPEC


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    return [r["out"] for r in df.select("i", expr(F.col("raw")).alias("out")).orderBy("i").collect()]


def test_scan_tokens_exact_and_case_sensitive(spark):
    vals = ["", "NA", "None", "N/A", "null", " NA ", "none", "?", "x"]
    got = one_col(spark, vals, lambda c: cells.scan_null(c, SPEC))
    assert got == [None, None, None, None, None, " NA ", "none", "?", "x"]


def test_numbers_parse_with_padding_and_reject_junk(spark):
    vals = [" 3.0 ", "1e2", ".5", "+4", "023.0", " 18.5\t", "invalid", " NAN ", "?", "1d", "0x1p3", "1,5", "inf", "1e999", "١٢", None]
    got = one_col(spark, vals, lambda c: cells.parse_number(cells.strip_edges(cells.scan_null(c, SPEC))))
    assert got[:6] == [3.0, 100.0, 0.5, 4.0, 23.0, 18.5]
    assert got[6:] == [None] * 10
    assert all(v is None or not math.isnan(v) for v in got)


def test_normalise_strips_unicode_space(spark):
    vals = [" MALE ", "\tMale ", "　female ", "Sometímes", "  ", None]
    got = one_col(spark, vals, lambda c: cells.normalise(c))
    assert got == ["male", "male", "female", "sometímes", "", None]


def test_text_sentinels_and_kept_placeholders(spark):
    vals = [" NAN ", "ERROR", "Invalid", " N/A ", " null ", "?", None, " NA ", "errors", "  "]
    got = one_col(spark, vals, lambda c: cells.typed_cell(c, "Gender", SPEC))
    assert got == [None] * 7 + ["na", "errors", ""]


def test_binary_codes(spark):
    vals = [" YES ", "No", "1", "true", "y", "maybe", None, "\tyes "]
    got = one_col(spark, vals, lambda c: cells.typed_cell(c, "SMOKE", SPEC))
    assert got == [1, 0, None, None, None, None, None, 1]


def test_range_bounds_are_valid(spark):
    vals = ["4.99", "5", "120", "120.01", "-1", "9999"]
    got = one_col(spark, vals, lambda c: cells.typed_cell(c, "Age", SPEC))
    assert got == [None, 5.0, 120.0, None, None, None]


def test_issue_order(spark):
    vals = ["NA", " nan ", "abc", "500", "30"]
    got = one_col(spark, vals, lambda c: cells.issue(c, "Age", SPEC))
    assert got == ["scan_missing", "sentinel", "unparsable", "out_of_range", "valid"]
    got = one_col(spark, ["maybe", "YES"], lambda c: cells.issue(c, "FAVC", SPEC))
    assert got == ["not_yes_no", "valid"]
