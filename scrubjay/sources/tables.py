"""Loading the survey tables and rule tables from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..spec import CleaningSpec

# The columns of a raw survey line that are not survey answers.
LINE_COLUMNS = ["record_id", "source_file", "line_no", "site_code", "answered_at", "received_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; timestamps without zone become session timestamps."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    casts = {
        f.name: F.col(f.name).cast("timestamp")
        for f in df.schema.fields
        if isinstance(f.dataType, T.TimestampNTZType)
    }
    return df.withColumns(casts) if casts else df


def read_spec(spark: SparkSession, folder: str) -> CleaningSpec:
    """The cleaning rules stored as ``column_spec``, ``null_tokens`` and ``binary_codes``."""
    return CleaningSpec.from_tables(
        read_table(spark, folder, "column_spec"),
        read_table(spark, folder, "null_tokens"),
        read_table(spark, folder, "binary_codes"),
    )


@dataclass
class SurveyInput:
    """A raw survey table and the rules that clean it."""

    raw: DataFrame
    spec: CleaningSpec

    @property
    def spark(self) -> SparkSession:
        return self.raw.sparkSession


def load_survey(spark: SparkSession, folder: str, check: bool = True) -> SurveyInput:
    """Raw survey lines and rules from ``folder``; with ``check`` the rules are validated first."""
    raw = read_table(spark, folder, "survey_raw")
    spec = read_spec(spark, folder)
    if check:
        spec.check(raw.columns)
    return SurveyInput(raw, spec)
