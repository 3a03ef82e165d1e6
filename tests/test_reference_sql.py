"""Survey jobs against the reference SQL run in DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from scrubjay.plans import analytics, auditing, cleaning, incremental, monitoring, profiling, reference_sql, review, streams, versions

TABLES = ["survey_raw", "column_spec", "null_tokens", "binary_codes", "survey_original", "part"]

CASES = [
    ("typed_survey", cleaning.typed_survey, reference_sql.TYPED_SURVEY_SQL, ["record_id"]),
    ("clean_any_table", analytics.clean_any_table, reference_sql.CLEAN_SURVEY_SQL, ["record_id"]),
    ("fill_values", cleaning.fill_values, reference_sql.FILL_VALUES_SQL, []),
    ("count_duplicates", cleaning.count_duplicates, reference_sql.COUNT_DUPLICATES_SQL, []),
    ("column_medians", cleaning.column_medians, reference_sql.COLUMN_MEDIANS_SQL, ["column_name"]),
    ("column_modes", cleaning.column_modes, reference_sql.COLUMN_MODES_SQL, ["column_name"]),
    ("drop_duplicates", cleaning.drop_duplicates, reference_sql.DROP_DUPLICATES_SQL, ["source_file", "line_no"]),
    ("replayed_records", auditing.replayed_records, reference_sql.REPLAYED_RECORDS_SQL, ["source_file"]),
    ("table_fingerprint", versions.table_fingerprint, reference_sql.TABLE_FINGERPRINT_SQL, []),
    ("file_fingerprints", versions.file_fingerprints, reference_sql.FILE_FINGERPRINTS_SQL, ["source_file"]),
    ("table_shape", profiling.table_shape, reference_sql.TABLE_SHAPE_SQL, ["stage"]),
    ("mask_out_of_range", cleaning.mask_out_of_range, reference_sql.MASK_OUT_OF_RANGE_SQL, ["record_id"]),
    ("null_counts", profiling.null_counts, reference_sql.NULL_COUNTS_SQL, ["column_name", "stage"]),
    ("describe_numeric", profiling.describe_numeric, reference_sql.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    ("describe_text", profiling.describe_text, reference_sql.DESCRIBE_TEXT_SQL, ["column_name"]),
    ("describe_binary", profiling.describe_binary, reference_sql.DESCRIBE_BINARY_SQL, ["column_name"]),
    ("category_frequencies", profiling.category_frequencies, reference_sql.CATEGORY_FREQUENCIES_SQL, ["column_name", "value"]),
    ("row_completeness", profiling.row_completeness, reference_sql.ROW_COMPLETENESS_SQL, ["null_cells"]),
    ("arrival_lag_summary", auditing.arrival_lag_summary, reference_sql.ARRIVAL_LAG_SUMMARY_SQL, ["site"]),
    ("coerce_numeric", cleaning.coerce_numeric, reference_sql.COERCE_NUMERIC_SQL, ["record_id"]),
    ("normalize_text", cleaning.normalize_text, reference_sql.NORMALIZE_TEXT_SQL, ["record_id"]),
    ("sentinels_to_null", cleaning.sentinels_to_null, reference_sql.SENTINELS_TO_NULL_SQL, ["record_id"]),
    ("encode_binary", cleaning.encode_binary, reference_sql.ENCODE_BINARY_SQL, ["record_id"]),
    ("select_column_group", cleaning.select_column_group, reference_sql.SELECT_COLUMN_GROUP_SQL, None),
    ("drop_columns", cleaning.drop_columns, reference_sql.DROP_COLUMNS_SQL, None),
    ("head_rows", profiling.head_rows, reference_sql.HEAD_ROWS_SQL, ["source_file", "line_no"]),
    ("impute_median", cleaning.impute_median, reference_sql.IMPUTE_MEDIAN_SQL, ["record_id"]),
    ("impute_mode_text", cleaning.impute_mode_text, reference_sql.IMPUTE_MODE_TEXT_SQL, ["record_id"]),
    ("impute_mode_binary", cleaning.impute_mode_binary, reference_sql.IMPUTE_MODE_BINARY_SQL, ["record_id"]),
    ("apply_saved_fills", cleaning.apply_saved_fills, reference_sql.APPLY_SAVED_FILLS_SQL, ["record_id"]),
    ("column_info", profiling.column_info, reference_sql.COLUMN_INFO_SQL, ["column_name"]),
    ("raw_survey_overview", profiling.raw_survey_overview, reference_sql.RAW_SURVEY_OVERVIEW_SQL, ["column_name"]),
    ("cell_issue_counts", auditing.cell_issue_counts, reference_sql.CELL_ISSUE_COUNTS_SQL, ["column_name", "issue"]),
    ("quarantine_invalid_cells", auditing.quarantine_invalid_cells, reference_sql.QUARANTINE_INVALID_CELLS_SQL, ["record_id", "column_name"]),
    ("numeric_parse_failures", auditing.numeric_parse_failures, reference_sql.NUMERIC_PARSE_FAILURES_SQL, ["column_name", "rank"]),
    ("range_violation_summary", auditing.range_violation_summary, reference_sql.RANGE_VIOLATION_SUMMARY_SQL, ["column_name"]),
    ("text_variant_collisions", auditing.text_variant_collisions, reference_sql.TEXT_VARIANT_COLLISIONS_SQL, ["column_name", "normalised"]),
    ("quality_by_source_file", auditing.quality_by_source_file, reference_sql.QUALITY_BY_SOURCE_FILE_SQL, ["source_file"]),
    ("duplicate_counts_by_stage", auditing.duplicate_counts_by_stage, reference_sql.DUPLICATE_COUNTS_BY_STAGE_SQL, ["stage"]),
    ("duplicate_groups", auditing.duplicate_groups, reference_sql.DUPLICATE_GROUPS_SQL, ["kept_record_id"]),
    ("validate_clean_output", auditing.validate_clean_output, reference_sql.VALIDATE_CLEAN_OUTPUT_SQL, ["check_name"]),
    ("profile_by_site", profiling.profile_by_site, reference_sql.PROFILE_BY_SITE_SQL, ["site", "column_name"]),
    ("describe_numeric_by_level", analytics.describe_numeric_by_level, reference_sql.DESCRIBE_NUMERIC_BY_LEVEL_SQL, ["NObeyesdad", "column_name"]),
    ("level_by_gender_crosstab", analytics.level_by_gender_crosstab, reference_sql.LEVEL_BY_GENDER_CROSSTAB_SQL, ["column_name", "value", "NObeyesdad"]),
    ("numeric_correlations", analytics.numeric_correlations, reference_sql.NUMERIC_CORRELATIONS_SQL, ["column_a", "column_b"]),
    ("numeric_histograms", analytics.numeric_histograms, reference_sql.NUMERIC_HISTOGRAMS_SQL, ["column_name", "bin"]),
    ("repair_accuracy", analytics.repair_accuracy, reference_sql.REPAIR_ACCURACY_SQL, ["column_name"]),
    ("injected_dirt_rate", analytics.injected_dirt_rate, reference_sql.INJECTED_DIRT_RATE_SQL, ["column_name", "class"]),
    ("csv_sink", cleaning.csv_sink, reference_sql.CSV_SINK_SQL, None),
    ("stream_ingest_survey", streams.stream_ingest_survey, reference_sql.STREAM_INGEST_SURVEY_SQL, ["record_id"]),
    ("stream_typed_survey", streams.stream_typed_survey, reference_sql.STREAM_TYPED_SURVEY_SQL, ["record_id"]),
    ("stream_late_responses", streams.stream_late_responses, reference_sql.STREAM_LATE_RESPONSES_SQL, ["record_id"]),
    ("stream_daily_quality", streams.stream_daily_quality, reference_sql.STREAM_DAILY_QUALITY_SQL, ["answer_day", "column_name"]),
    ("spec_validation", auditing.spec_validation, reference_sql.SPEC_VALIDATION_SQL, ["column_name", "problem"]),
    ("distinct_sample", profiling.distinct_sample, reference_sql.DISTINCT_SAMPLE_SQL, ["column_name", "rank"]),
    ("cleaned_distinct_sample", profiling.cleaned_distinct_sample, reference_sql.CLEANED_DISTINCT_SAMPLE_SQL, ["stage", "column_name", "rank"]),
    ("clean_parts_list", cleaning.clean_parts_list, reference_sql.CLEAN_PARTS_LIST_SQL, ["p_partkey"]),
    ("profile_clean_survey", profiling.profile_clean_survey, reference_sql.PROFILE_CLEAN_SURVEY_SQL, ["column_name"]),
    ("near_duplicate_pairs", analytics.near_duplicate_pairs, reference_sql.NEAR_DUPLICATE_PAIRS_SQL, ["NObeyesdad"]),
    ("site_quality_trend", monitoring.site_quality_trend, reference_sql.SITE_QUALITY_TREND_SQL, ["site", "week"]),
    ("category_spelling_fixes", review.category_spelling_fixes, reference_sql.CATEGORY_SPELLING_FIXES_SQL, ["column_name", "value"]),
    ("republish_clean_survey", review.republish_clean_survey, reference_sql.REPUBLISH_CLEAN_SURVEY_SQL, ["record_id"]),
    ("grouped_fill_accuracy", review.grouped_fill_accuracy, reference_sql.GROUPED_FILL_ACCURACY_SQL, ["column_name"]),
    ("level_association_strength", review.level_association_strength, reference_sql.LEVEL_ASSOCIATION_STRENGTH_SQL, ["column_name"]),
    ("suspect_level_labels", review.suspect_level_labels, reference_sql.SUSPECT_LEVEL_LABELS_SQL, ["record_id"]),
    ("late_answer_quality", monitoring.late_answer_quality, reference_sql.LATE_ANSWER_QUALITY_SQL, ["site"]),
    ("fill_value_drift", monitoring.fill_value_drift, reference_sql.FILL_VALUE_DRIFT_SQL, ["month", "column_name"]),
    ("daily_fill_values", incremental.daily_fill_values, reference_sql.DAILY_FILL_VALUES_SQL, ["batch_day", "column_name"]),
]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return [norm(x) for x in list(v)]
    if isinstance(v, (dt.date, pd.Timestamp)):
        return pd.Timestamp(v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    if v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, np.integer):
        return int(v)
    return v


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, key):
    want = want[list(got.columns)]
    if key is None:
        key = list(got.columns)
        got = got.map(lambda v: str(norm(v)))
        want = want.map(lambda v: str(norm(v)))
    if key:
        got = got.sort_values(key).reset_index(drop=True)
        want = want.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    for c in got.columns:
        a = [norm(v) for v in got[c].tolist()]
        b = [norm(v) for v in want[c].tolist()]
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-12), c
            else:
                assert x == y, c


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, job, sql, key, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = job(spark, folder).toPandas()
    want = duck(folder).sql(sql).df()
    assert_frames_equal(got, want, key)
