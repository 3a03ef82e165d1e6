"""CSV round trips and streaming jobs that must equal their batch counterparts."""

import os
import tempfile

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from scrubjay.plans import cleaning, pipeline, streams
from scrubjay.sources.tables import load_survey


def test_csv_sink_reads_back_clean_rows(spark, sf0001):
    back = cleaning.csv_sink(spark, sf0001)
    clean = pipeline.clean(load_survey(spark, sf0001)).clean.drop("record_id")
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def _split_raw(spark, folder, parts=6):
    """Copy the raw table into several Parquet files, in table order, so a stream sees several batches."""
    out = tempfile.mkdtemp(prefix="stream-src-")
    raw = spark.read.parquet(os.path.join(folder, "survey_raw.parquet"))
    ordered = raw.withColumn("_i", F.monotonically_increasing_id())
    n = raw.count()
    bounds = [int(n * k / parts) for k in range(parts + 1)]
    # One small test table in one window: only to cut it into pieces in table order.
    w = ordered.withColumn("_r", F.row_number().over(Window.orderBy("_i")) - 1)
    for k in range(parts):
        piece = w.where((F.col("_r") >= bounds[k]) & (F.col("_r") < bounds[k + 1])).drop("_i", "_r")
        piece.coalesce(1).write.parquet(os.path.join(out, f"part{k}"))
    return out


def _move_part(src, k, dest):
    """Put piece k of a split table into the landing folder as survey_raw_<k>.parquet."""
    d = os.path.join(src, f"part{k}")
    f = [p for p in os.listdir(d) if p.endswith(".parquet")][0]
    os.link(os.path.join(d, f), os.path.join(dest, f"survey_raw_{k:03d}.parquet"))


def test_streams_survive_small_batches_and_a_restart(spark, odd):
    from scrubjay.sources.tables import read_spec
    from scrubjay.streaming import survey as S

    spec = read_spec(spark, odd)
    src = _split_raw(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="stream-out-")
    sink, ckpt = os.path.join(base, "typed"), os.path.join(base, "ckpt")
    # First run: half of the files, one file per batch; then the rest arrive and the job resumes.
    for k in range(3):
        _move_part(src, k, landing)
    S.typed_stream(S.read_stream(spark, landing, "survey_raw", files_per_batch=1), spec, sink, ckpt).awaitTermination()
    first = spark.read.parquet(sink).count()
    for k in range(3, 6):
        _move_part(src, k, landing)
    S.typed_stream(S.read_stream(spark, landing, "survey_raw", files_per_batch=2), spec, sink, ckpt).awaitTermination()
    streamed = spark.read.parquet(sink)
    batch = cleaning.typed_survey(spark, odd)
    assert 0 < first < streamed.count()
    assert streamed.count() == batch.count() == streamed.select("record_id").distinct().count()
    assert streamed.select(*batch.columns).exceptAll(batch).count() == 0


def test_stream_typed_equals_batch_whatever_the_batches(spark, odd):
    batch = cleaning.typed_survey(spark, odd)
    streamed = streams.stream_typed_survey(spark, odd).select(*batch.columns)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_stream_ingest_lands_each_record_once(spark, odd):
    got = streams.stream_ingest_survey(spark, odd)
    assert got.count() == got.select("record_id").distinct().count()
    raw = spark.read.parquet(os.path.join(odd, "survey_raw.parquet"))
    assert got.count() == raw.select("record_id").distinct().count()


def test_late_responses_are_late(spark, sf001):
    late = streams.stream_late_responses(spark, sf001)
    assert late.where(F.col("delay_hours") <= 48).count() == 0
    assert late.count() == late.select("record_id").distinct().count()


def test_daily_quality_updates_days_across_a_restart(spark, odd):
    from scrubjay.sources.tables import read_spec
    from scrubjay.streaming import survey as S

    spec = read_spec(spark, odd)
    src = _split_raw(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-")
    base = tempfile.mkdtemp(prefix="quality-out-")
    sink, ckpt = os.path.join(base, "daily"), os.path.join(base, "ckpt")
    for k in range(2):
        _move_part(src, k, landing)
    S.daily_quality_stream(S.read_stream(spark, landing, "survey_raw", files_per_batch=1), spec, sink, ckpt).awaitTermination()
    for k in range(2, 6):
        _move_part(src, k, landing)
    S.daily_quality_stream(S.read_stream(spark, landing, "survey_raw", files_per_batch=3), spec, sink, ckpt).awaitTermination()
    got = S.latest_daily_quality(spark, sink, spec)
    want = streams.stream_daily_quality(spark, odd)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_clean_job_publishes_the_same_version_twice(spark, sf0001):
    from scrubjay.plans.clean_job import run_clean_job

    inp = load_survey(spark, sf0001)
    out = os.path.join(tempfile.mkdtemp(prefix="pub-"), "out")
    a = run_clean_job(spark, inp, out, quarantine=True)
    b = run_clean_job(spark, inp, out)
    assert a.version == b.version
    assert a.version["rows"] == a.clean.count() == a.read_published().count()
    logged = spark.read.parquet(os.path.join(out, "versions")).collect()
    assert {r["path"] for r in logged} == {f"{a.out_dir}/clean_csv", f"{b.out_dir}/clean_csv"}
    for r in logged:
        assert (r["rows"], r["bytes"], r["digest"]) == (a.version["rows"], a.version["bytes"], a.version["digest"])
    assert spark.read.parquet(os.path.join(a.out_dir, "quarantined_cells")).count() > 0
    assert a.read_published().exceptAll(b.read_published()).count() == 0


def test_a_table_that_breaks_its_rules_is_not_published(spark, sf0001, monkeypatch):
    from scrubjay.operators.validate import ValidationError
    from scrubjay.plans import clean_job

    monkeypatch.setattr(clean_job, "validation_counts", lambda clean, spec: {"in_range": 1})
    out = tempfile.mkdtemp(prefix="pub-")
    with pytest.raises(ValidationError):
        clean_job.run_clean_job(spark, load_survey(spark, sf0001), out)
    assert not os.path.exists(os.path.join(out, "versions"))
    assert not any(os.path.exists(os.path.join(out, run, "clean_csv")) for run in os.listdir(out))
