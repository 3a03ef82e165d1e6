"""Jobs that read the records for several results move and type them once."""

from scrubjay.plans import auditing, incremental


def test_stages_share_one_shuffle_of_merged_rows(spark, sf0001):
    plan = auditing.duplicate_counts_by_stage(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # Above the typed records: merging equal raw rows, and bringing rows together that are equal when filled.
    assert plan.split("InMemoryRelation")[0].count("hashpartitioning(") == 2


def test_daily_cleaning_types_new_records_once(spark, sf0001, tmp_path, monkeypatch):
    calls, typed = [], incremental.pipeline.typed_records
    monkeypatch.setattr(incremental.pipeline, "typed_records", lambda inp: calls.append(1) or typed(inp))
    assert incremental.incremental_clean_by_day(spark, sf0001, str(tmp_path)).count() > 0
    assert len(calls) == 1
