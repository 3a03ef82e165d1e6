"""Profiles and sketches against brute force on small tables and on the test tables."""


import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scrubjay.operators import profile
from scrubjay.plans import analytics
from scrubjay.sources.tables import read_table
from scrubjay.spec import SURVEY_PRESET


def test_numeric_summary_matches_pandas(spark):
    vals = [1.0, 2.0, 3.0, 10.0, None]
    df = spark.createDataFrame([(v, None) for v in vals], "Age double, Height double")
    got = {r["column_name"]: r for r in profile.numeric_summary(df, ["Age", "Height"]).collect()}
    s = pd.Series([1.0, 2.0, 3.0, 10.0])
    age = got["Age"]
    assert age["count"] == 4
    assert age["mean"] == pytest.approx(s.mean())
    assert age["std"] == pytest.approx(s.std())
    assert (age["p25"], age["p50"], age["p75"]) == (1.75, 2.5, 4.75)
    assert got["Height"]["count"] == 0 and got["Height"]["p50"] is None


def test_distinct_sample_first_appearance(spark):
    rows = [("f1", i, v) for i, v in enumerate(["b", "a", "b", None, "c", "a", "d"])]
    rows += [("f0", 9, "z")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, x string").repartition(3)
    got = [(r["rank"], r["value"]) for r in profile.distinct_sample(df, ["x"], ["source_file", "line_no"], k=4).orderBy("rank").collect()]
    assert got == [(1, "z"), (2, "b"), (3, "a"), (4, None)]


def test_head_rows_shows_copies_once(spark):
    rows = [("f", 2, "a"), ("f", 2, "a"), ("f", 2, "a"), ("f", 3, "b"), ("f", 4, "c"), ("g", 2, "d")]
    df = spark.createDataFrame(rows, "source_file string, line_no long, x string")
    got = [r["x"] for r in profile.head_rows(df, ["source_file", "line_no"], n=3).collect()]
    assert got == ["a", "b", "c"]


def test_frequent_values_are_given_batch_by_batch():
    batches = iter([pa.table({"a": ["x"] * 500 + [f"{n}-{i}" for i in range(500)]}).to_batches()[0] for n in range(3)])
    found = analytics._local_heavy(["a"], 0.01)(batches)
    assert next(found).to_pylist()[1:] == [{"column_name": "a", "value": "x", "is_null": False, "cnt": 500}]
    assert len(list(batches)) == 2


def test_approx_top_values_meet_their_bounds(spark, sf001):
    got = analytics.approx_top_values(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "survey_raw").dropDuplicates(["record_id"]).toPandas()
    n = len(raw)
    for c in SURVEY_PRESET.survey:
        true = raw[c].value_counts(dropna=False)
        mine = got[got.column_name == c]
        assert len(mine) <= 10
        for _, r in mine.iterrows():
            key = np.nan if r["value"] is None else r["value"]
            t = int(true.get(key, 0)) if r["value"] is not None else int(raw[c].isna().sum())
            assert abs(t - r["est_count"]) <= 0.001 * n
            assert t >= 0.005 * n
        heavy = [v for v, cnt in true.items() if cnt > 0.01 * n]
        if len(heavy) <= 10:
            listed = {None if v is None else v for v in mine["value"]}
            for v in heavy:
                assert (None if (v is None or v != v) else v) in listed


def test_near_duplicate_pairs_match_brute_force(spark, sf0001):
    from scrubjay.plans import pipeline
    from scrubjay.sources.tables import load_survey

    got = {r["NObeyesdad"]: (r["pairs"], r["rows_involved"]) for r in analytics.near_duplicate_pairs(spark, sf0001).collect()}
    clean = pipeline.clean(load_survey(spark, sf0001)).clean.toPandas()
    spec = SURVEY_PRESET
    want = {}
    recs = clean.to_dict("records")
    for i in range(len(recs)):
        for j in range(i + 1, len(recs)):
            a, b = recs[i], recs[j]
            if all(a[c] == b[c] for c in spec.categorical) and all(abs(a[c] - b[c]) <= 0.01 for c in spec.numeric):
                p, s = want.get(a["NObeyesdad"], (0, set()))
                want[a["NObeyesdad"]] = (p + 1, s | {a["record_id"], b["record_id"]})
    for level in clean["NObeyesdad"].unique():
        p, s = want.get(level, (0, set()))
        assert got[level] == (p, len(s))


def test_rows_go_only_to_grid_cells_near_them(spark):
    df = spark.createDataFrame([(2.0,), (3.9,), (4.1,)], "a double")
    assert [r[0] for r in df.select(analytics._cells_near("a", 0.5, 4.0)).collect()] == [[0], [0, 1], [0, 1]]
