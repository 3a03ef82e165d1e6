"""Version fingerprints of the raw survey: rows, bytes and an order-independent digest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.serial import fingerprint_aggs
from ..session import run_dir
from ..sources.tables import read_spec, read_table


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, bytes and content digest of every raw line's survey cells; one row."""
    raw = read_table(spark, folder, "survey_raw")
    cols = read_spec(spark, folder).survey
    return raw.agg(*fingerprint_aggs(cols))


def file_fingerprints(
    spark: SparkSession, folder: str, log_path: str | None = None
) -> DataFrame:
    """Rows, bytes and digest of each uploaded file, appended to a version log with the time taken."""
    raw = read_table(spark, folder, "survey_raw")
    cols = read_spec(spark, folder).survey
    prints = raw.groupBy("source_file").agg(*fingerprint_aggs(cols))
    log_path = log_path or f"{run_dir(spark, 'file_fingerprints')}/version_log"
    taken = dt.datetime.now()
    prints.withColumn("taken_at", F.lit(taken)).write.mode("append").parquet(log_path)
    logged = spark.read.parquet(log_path)
    return logged.where(F.col("taken_at") == F.lit(taken)).drop("taken_at")
