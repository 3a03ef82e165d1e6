"""Fill values as of every day against brute force over small tables built here."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F
import pytest

from scrubjay.operators.cumulative import cumulative_medians, cumulative_modes


@pytest.fixture(params=["coalesced", "apart"])
def parts(request, spark):
    """Small parts of the ordered values, joined to one or left apart."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param == "coalesced")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_cumulative_medians_match_brute_force(spark, parts):
    rng = np.random.default_rng(5)
    base = dt.date(2025, 1, 1)
    rows = []
    for d in range(12):
        for v in rng.normal(50, 10, size=int(rng.integers(0, 9))):
            rows.append(("a", base + dt.timedelta(days=d), float(np.round(v, 2))))
        # A hot value in column b and a column that starts late.
        rows += [("b", base + dt.timedelta(days=d), 7.0)] * 3
        rows.append(("b", base + dt.timedelta(days=d), float(d)))
        if d >= 5:
            rows.append(("c", base + dt.timedelta(days=d), float(d * 10)))
    df = spark.createDataFrame(rows, "column_name string, day date, value double")
    days = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in range(12)], "day date")
    got = {(r["column_name"], r["day"]): r["median"] for r in cumulative_medians(df, days, ["a", "b", "c"]).collect()}
    for col in ["a", "b", "c"]:
        for d in range(12):
            day = base + dt.timedelta(days=d)
            vals = [v for c, dd, v in rows if c == col and dd <= day]
            if not vals:
                assert (col, day) not in got
            else:
                assert got[(col, day)] == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_cumulative_modes_smallest_wins(spark):
    base = dt.date(2025, 1, 1)
    rows = [("t", base, "b", None), ("t", base, "b", None), ("t", base + dt.timedelta(days=1), "a", None),
            ("t", base + dt.timedelta(days=2), "a", None), ("t", base + dt.timedelta(days=2), None, None)]
    df = spark.createDataFrame(rows, "column_name string, day date, value string, num double")
    days = spark.createDataFrame([(base + dt.timedelta(days=d),) for d in range(4)], "day date")
    got = {r["day"]: (r["mode"], r["frequency"]) for r in cumulative_modes(df, days, ["t"]).collect()}
    assert got[base] == ("b", 2)
    assert got[base + dt.timedelta(days=1)] == ("b", 2)
    assert got[base + dt.timedelta(days=2)] == ("a", 2)
    assert got[base + dt.timedelta(days=3)] == ("a", 2)


def _brute_incremental(typed, spec):
    """Day-by-day replay in pandas: cumulative fills, then drop rows already kept."""
    import pandas as pd

    t = typed.copy()
    t["batch_day"] = pd.to_datetime(t["received_at"]).dt.date
    t = t.sort_values(["batch_day", "source_file", "line_no"])
    kept_keys, out = set(), []
    for day in sorted(t["batch_day"].unique()):
        upto = t[t["batch_day"] <= day]
        fills = {}
        for c in spec.kept:
            s = upto[c].dropna()
            if s.empty:
                fills[c] = None
            elif spec.role_of(c) == "numeric":
                fills[c] = float(s.median())
            else:
                vc = s.value_counts()
                fills[c] = sorted(vc[vc == vc.max()].index)[0]
        for _, r in t[t["batch_day"] == day].iterrows():
            vals = tuple(fills[c] if pd.isna(r[c]) else r[c] for c in spec.kept)
            norm = tuple(None if (isinstance(v, float) and v != v) else (float(v) if spec.role_of(c) == "numeric" and v is not None else v) for c, v in zip(spec.kept, vals))
            if norm in kept_keys:
                continue
            kept_keys.add(norm)
            out.append((int(r["record_id"]), day, norm))
    return out


def test_incremental_clean_matches_day_by_day_replay_and_resumes(spark, sf0001):
    import os
    import tempfile

    from scrubjay.plans import incremental, pipeline
    from scrubjay.sources.tables import SurveyInput, load_survey

    inp = load_survey(spark, sf0001)
    spec = inp.spec
    typed = pipeline.typed_records(inp).toPandas()
    want = {rid: (day, vals) for rid, day, vals in _brute_incremental(typed, spec)}

    base = tempfile.mkdtemp(prefix="incr-")
    days = sorted(typed["received_at"].dt.date.unique())
    cut = days[len(days) // 2]
    early = SurveyInput(inp.raw.where(F.to_date("received_at") <= F.lit(cut)), spec)
    # The first run also stops in the middle of a day, whose later records the second run must still clean.
    busiest = typed["received_at"].dt.date.value_counts().idxmax()
    noon = typed["received_at"][typed["received_at"].dt.date == busiest].min()
    half = SurveyInput(inp.raw.where(F.col("received_at") <= F.lit(str(noon)).cast("timestamp")), spec)
    incremental.incremental_clean(half, os.path.join(base, "t"), os.path.join(base, "f"))
    incremental.incremental_clean(early, os.path.join(base, "t"), os.path.join(base, "f"))
    got_df = incremental.incremental_clean(inp, os.path.join(base, "t"), os.path.join(base, "f"))
    got = {r["record_id"]: (r["batch_day"], tuple(r[c] for c in spec.kept)) for r in got_df.collect()}
    assert set(got) == set(want)
    for rid, (day, vals) in want.items():
        gday, gvals = got[rid]
        assert gday == day
        for c, a, b in zip(spec.kept, gvals, vals):
            if spec.role_of(c) == "numeric" and a is not None:
                assert a == pytest.approx(b, rel=1e-12), c
            else:
                assert a == b, c


def test_stored_counts_give_new_days_without_older_answers(spark, sf001, tmp_path):
    from scrubjay.operators.impute import fit_fills
    from scrubjay.plans import incremental, pipeline
    from scrubjay.sources.tables import SurveyInput

    inp = incremental.stored_survey(spark, sf001)
    spec, day = inp.spec, F.to_date("received_at")
    inp = SurveyInput(inp.raw.where(day < "2025-01-20"), spec)
    days = sorted(r[0] for r in inp.raw.select(day).distinct().collect())
    cut = days[len(days) // 2]

    def rows(df):
        return {(r["batch_day"], r["column_name"]): tuple(r)[2:] for r in df.collect()}

    at_once = rows(incremental.daily_fills(inp, str(tmp_path / "once")))
    early = rows(incremental.daily_fills(SurveyInput(inp.raw.where(day <= F.lit(cut)), spec), str(tmp_path / "steps")))
    assert early == {k: v for k, v in at_once.items() if k[0] <= cut}
    # Older answers are gone by now, so only their counts can tell.
    late = SurveyInput(inp.raw.where(day >= F.lit(cut)), spec)
    for _ in range(2):
        assert rows(incremental.daily_fills(late, str(tmp_path / "steps"))) == at_once
    assert set(at_once) == {(d, c) for d in days for c in spec.kept}
    typed = pipeline.typed_records(inp)
    fills = fit_fills(typed, spec)
    counts = typed.agg(*[F.count(c).alias(c) for c in spec.kept]).first()
    for c in spec.kept:
        _, so_far, number, text = at_once[days[-1], c]
        assert (so_far, text if c in spec.text else number) == (counts[c], fills[c])
