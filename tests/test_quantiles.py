"""Exact quantiles and modes against brute force, over one part and over many."""

import numpy as np
import pytest

from scrubjay.operators.quantiles import modes, quantile_table


def brute(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    pos = q * (len(v) - 1)
    lo = int(np.floor(pos))
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


@pytest.mark.parametrize("coalesced", ["true", "false"])
def test_exact_quantiles_match_brute_force(spark, coalesced):
    rng = np.random.default_rng(3)
    rows = []
    groups = {"a": rng.normal(size=301), "b": np.round(rng.uniform(0, 5, size=200), 1), "c": [1.0, 2.0, 3.0, 10.0]}
    # A hot value holding a third of group "d", plus a null group key.
    groups["d"] = np.concatenate([np.full(150, 7.0), rng.uniform(0, 100, size=300)])
    for g, vals in groups.items():
        rows += [(g, float(v)) for v in vals]
    rows += [(None, 1.0), (None, 3.0), ("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "g string, value double")
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}
    # Without coalescing, each group is spread over several parts.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, coalesced)
    try:
        got = {r["g"]: r for r in quantile_table(df, ["g"], probs).collect()}
    finally:
        spark.conf.set(setting, before)
    groups[None] = [1.0, 3.0]
    assert got.keys() == groups.keys()
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for name, q in probs.items():
            assert got[g][name] == pytest.approx(brute(vals, q), rel=1e-12, abs=1e-12)
    assert got["c"]["p50"] == 2.5


def test_quantiles_of_no_values(spark):
    df = spark.createDataFrame([("a", None), ("b", float("nan"))], "g string, value double")
    assert quantile_table(df, ["g"], {"median": 0.5}).collect() == []


def test_modes_break_ties_by_smallest(spark):
    rows = [("t", "b", None), ("t", "a", None), ("t", "b", None), ("t", "a", None), ("t", None, None),
            ("n", "1", 1.0), ("n", "0", 0.0), ("n", "10", 10.0), ("n", "10", 10.0), ("n", "0", 0.0)]
    df = spark.createDataFrame(rows, "column_name string, value string, num double")
    got = {r["column_name"]: (r["mode"], r["frequency"], r["count"], r["unique"]) for r in modes(df, ["column_name"]).collect()}
    assert got["t"] == ("a", 2, 4, 2)
    assert got["n"] == ("0", 2, 5, 3)
