"""Streaming survey jobs run to completion over a folder of tables.

Each job streams ``survey_raw`` with an ``availableNow`` trigger, waits for the
stream to drain and returns the sink table read back as a batch DataFrame.
Sinks and checkpoints live in a fresh run folder under the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_dir
from ..sources.tables import read_spec
from ..streaming import survey as S


def _spec(spark: SparkSession, folder: str, stream: DataFrame):
    spec = read_spec(spark, folder)
    return spec.check(stream.columns)


def stream_ingest_survey(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving survey lines landed once per record in a persistent raw table."""
    stream = S.read_stream(spark, folder, "survey_raw", files_per_batch)
    spec = _spec(spark, folder, stream)
    base = run_dir(spark, "stream_ingest_survey")
    S.ingest_stream(stream, spec, f"{base}/raw_table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/raw_table")


def stream_typed_survey(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving records typed on the fly and landed once, with site and receipt time."""
    stream = S.read_stream(spark, folder, "survey_raw", files_per_batch)
    spec = _spec(spark, folder, stream)
    base = run_dir(spark, "stream_typed_survey")
    S.typed_stream(stream, spec, f"{base}/typed_table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/typed_table")


def stream_daily_quality(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Per answer day and kept column: records and cells that typing turns into nulls."""
    stream = S.read_stream(spark, folder, "survey_raw", files_per_batch)
    spec = _spec(spark, folder, stream)
    base = run_dir(spark, "stream_daily_quality")
    S.daily_quality_stream(stream, spec, f"{base}/daily_updates", f"{base}/checkpoint").awaitTermination()
    return S.latest_daily_quality(spark, f"{base}/daily_updates", spec)


def stream_late_responses(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Records received more than two days after answering, routed to their own table."""
    stream = S.read_stream(spark, folder, "survey_raw", files_per_batch)
    spec = _spec(spark, folder, stream)
    base = run_dir(spark, "stream_late_responses")
    S.late_stream(stream, spec, f"{base}/late", f"{base}/on_time", f"{base}/checkpoint").awaitTermination()
    late = spark.read.parquet(f"{base}/late") if _exists(spark, f"{base}/late") else None
    if late is None:
        return spark.createDataFrame([], "record_id bigint, site_code string, answered_at timestamp, received_at timestamp, delay_hours double")
    return late.drop("batch_id")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception:
        return False
