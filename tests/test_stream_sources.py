"""Streams over a survey stored as a folder of part files, as Spark writes tables."""

import shutil

import pytest

from scrubjay.plans import streams


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("parts")
    for rules in ("column_spec", "null_tokens", "binary_codes"):
        shutil.copy(f"{sf0001}/{rules}.parquet", folder)
    spark.read.parquet(f"{sf0001}/survey_raw.parquet").repartition(3).write.parquet(f"{folder}/survey_raw.parquet")
    return str(folder)


def same_rows(got, want):
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_daily_quality_reads_a_folder_of_part_files(spark, sf0001, parts):
    same_rows(streams.stream_daily_quality(spark, parts), streams.stream_daily_quality(spark, sf0001))


def test_ingest_reads_a_folder_of_part_files(spark, sf0001, parts):
    same_rows(streams.stream_ingest_survey(spark, parts), streams.stream_ingest_survey(spark, sf0001))


def test_late_responses_read_a_folder_of_part_files(spark, sf0001, parts):
    same_rows(streams.stream_late_responses(spark, parts), streams.stream_late_responses(spark, sf0001))


def test_typing_reads_a_folder_of_part_files(spark, sf0001, parts):
    same_rows(streams.stream_typed_survey(spark, parts), streams.stream_typed_survey(spark, sf0001))
