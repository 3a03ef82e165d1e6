"""The recipe's stage order, ties and degenerate inputs on small tables built here."""

import pytest
from pyspark.sql import functions as F

from scrubjay.operators.dedup import count_duplicates, keep_first
from scrubjay.plans import pipeline
from scrubjay.sources.tables import SurveyInput
from scrubjay.spec import SURVEY_PRESET, SpecError
from scrubjay.operators.impute import fit_fills

SURVEY = SURVEY_PRESET.survey


def raw_table(spark, rows):
    """Rows of (record_id, line_no, {column: cell}); other cells are valid defaults."""
    default = {c: "1" for c in SURVEY_PRESET.numeric}
    default.update({"Age": "30", "Height": "1.7", "Weight": "70"})
    default.update({c: "no" for c in SURVEY_PRESET.binary})
    default.update({c: "x" for c in SURVEY_PRESET.text})
    default["mixed_type_col"] = "note"
    data = []
    for rid, line, cells in rows:
        row = dict(default, **cells)
        data.append((rid, "f.csv", line, *[row[c] for c in SURVEY]))
    schema = "record_id bigint, source_file string, line_no bigint, " + ", ".join(f"`{c}` string" for c in SURVEY)
    return spark.createDataFrame(data, schema)


def test_fill_before_dedup_ties_and_order(spark):
    rows = [
        (10, 2, {"Age": "20", "SMOKE": "no", "Gender": "Male"}),
        (11, 3, {"Age": " 20.0 ", "SMOKE": " NO ", "Gender": "MALE "}),
        (12, 4, {"Age": "30", "SMOKE": "yes", "Gender": "Female"}),
        (13, 5, {"Age": "41", "SMOKE": "YES", "Gender": "female"}),
        (14, 6, {"Age": "999", "SMOKE": "maybe", "Gender": "?"}),
        (15, 7, {"Age": " NAN ", "SMOKE": None, "Gender": "ERROR"}),
    ]
    inp = SurveyInput(raw_table(spark, rows), SURVEY_PRESET)
    c = pipeline.clean(inp)
    assert c.fills["Age"] == 25.0
    assert c.fills["SMOKE"] == 0
    assert c.fills["Gender"] == "female"
    got = {r["record_id"]: (r["Age"], r["SMOKE"], r["Gender"]) for r in c.clean.collect()}
    assert got == {10: (20.0, 0, "male"), 12: (30.0, 1, "female"), 13: (41.0, 1, "female"), 14: (25.0, 0, "female")}


def test_replayed_lines_count_once(spark):
    rows = [(1, 2, {"Age": "10"}), (2, 3, {"Age": "20"}), (2, 3, {"Age": "20"}), (2, 3, {"Age": "20"}), (3, 4, {"Age": "90"})]
    inp = SurveyInput(raw_table(spark, rows), SURVEY_PRESET)
    typed = pipeline.typed_records(inp)
    assert typed.count() == 3
    assert fit_fills(typed, SURVEY_PRESET)["Age"] == 20.0


def test_all_null_column_stays_null(spark):
    rows = [(1, 2, {"CAEC": None}), (2, 3, {"CAEC": "?"})]
    inp = SurveyInput(raw_table(spark, rows), SURVEY_PRESET)
    c = pipeline.clean(inp)
    assert c.fills["CAEC"] is None
    assert [r["CAEC"] for r in c.clean.collect()] == [None]


def test_empty_table(spark):
    inp = SurveyInput(raw_table(spark, []), SURVEY_PRESET)
    c = pipeline.clean(inp)
    assert c.clean.count() == 0
    assert all(v is None for v in c.fills.values())


def test_nulls_are_equal_when_counting_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (None, None)], "a int, b string")
    row = count_duplicates(df, ["a", "b"]).first()
    assert (row["rows"], row["distinct_rows"], row["duplicates"]) == (4, 3, 1)
    kept = keep_first(df.withColumn("o", F.monotonically_increasing_id()), ["a", "b"], ["o"])
    assert kept.count() == 3


def test_missing_rule_column_fails_before_work(spark):
    raw = raw_table(spark, [(1, 2, {})]).drop("mixed_type_col")
    with pytest.raises(SpecError):
        pipeline.clean_table(raw, SURVEY_PRESET)


def test_spec_problems():
    from scrubjay.spec import CleaningSpec, ColumnRule

    spec = CleaningSpec(rules=(
        ColumnRule("a", "numeric", None, 1.0), ColumnRule("b", "numeric", 3.0, 1.0), ColumnRule("c", "text", 1.0, None),
        ColumnRule("d", "weird"), ColumnRule("d", "text"), ColumnRule("e", "binary"),
    ), binary_codes=())
    got = set(spec.problems(["a", "b", "c", "d"]))
    assert got == {("a", "missing_range"), ("b", "empty_range"), ("c", "range_on_non_numeric"), ("d", "bad_role"),
                   ("d", "duplicate_column"), ("e", "missing_column"), (None, "no_codes")}


def test_fills_match_pandas(spark, sf0001):
    from scrubjay.sources.tables import load_survey

    inp = load_survey(spark, sf0001)
    typed = pipeline.typed_records(inp)
    fills, table = fit_fills(typed, inp.spec), typed.select(*inp.spec.kept).toPandas()
    assert list(fills) == inp.spec.kept
    for c in inp.spec.kept:
        want = table[c].median() if c in inp.spec.numeric else table[c].mode().min()
        assert fills[c] == (pytest.approx(want, rel=1e-12) if c in inp.spec.numeric else want)


def test_recipe_on_a_table_with_other_key_and_order_columns(spark):
    from scrubjay.spec import CleaningSpec, ColumnRule

    spec = CleaningSpec(
        rules=(ColumnRule("price", "numeric", 0.0, 100.0), ColumnRule("site_code", "text", position=1)),
        key_column="id", order_columns=("seq",),
    )
    rows = [("p3", 3, " 10 ", "A"), ("p1", 1, "10", "a"), ("p2", 2, "900", "b"), ("p4", 4, "20", None)]
    raw = spark.createDataFrame(rows, "id string, seq int, price string, site_code string")
    clean = pipeline.clean_table(raw, spec)
    assert clean.columns == ["id", "price", "site_code"]
    assert sorted(map(tuple, clean.collect())) == [("p1", 10.0, "a"), ("p2", 10.0, "b"), ("p4", 20.0, "a")]


def test_distinct_estimates_keep_their_bound(spark, sf0001):
    from scrubjay.plans.analytics import approx_distinct_values
    from scrubjay.sources.tables import load_survey

    inp = load_survey(spark, sf0001)
    exact = pipeline.typed_records(inp).agg(*[F.count_distinct(c).alias(c) for c in inp.spec.kept]).first()
    found = {r["column_name"]: r["distinct_estimate"] for r in approx_distinct_values(spark, sf0001).collect()}
    assert found.keys() == set(inp.spec.kept)
    for c, n in found.items():
        assert n == exact[c] if exact[c] <= 100 else abs(n - exact[c]) <= 0.05 * exact[c]


def test_incremental_clean_drops_a_day_that_comes_to_repeat_older_rows(spark, tmp_path):
    from scrubjay.plans.incremental import incremental_clean

    rows = [(1, 1, {"Age": "30"}), (2, 2, {"Age": "40"}), (3, 3, {"Age": None}), (4, 4, {"Age": "30"})]
    day = F.when(F.col("record_id") < 3, "2025-03-01 10:00:00").otherwise("2025-03-02 10:00:00").cast("timestamp")
    raw = raw_table(spark, rows).withColumn("received_at", day)
    paths = str(tmp_path / "clean"), str(tmp_path / "fills")
    # With record 3 alone the missing age is 35; record 4 makes it 30, as in record 1.
    first = incremental_clean(SurveyInput(raw.where("record_id < 4"), SURVEY_PRESET), *paths)
    assert {r["record_id"]: r["Age"] for r in first.collect()} == {1: 30.0, 2: 40.0, 3: 35.0}
    for _ in range(2):
        again = incremental_clean(SurveyInput(raw, SURVEY_PRESET), *paths)
        assert {r["record_id"]: r["Age"] for r in again.collect()} == {1: 30.0, 2: 40.0}
