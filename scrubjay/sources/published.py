"""One place that always holds the latest version of a table, with all earlier versions readable.

Each version is written to a folder of its own and exists once its line is in
the log, which Spark adds in one step.  So a reader sees a whole version or the
one before it, and a job that dies halfway leaves nothing that counts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.serial import fingerprint_aggs

LOG_SCHEMA = "version long, path string, columns array<string>, rows long, bytes long, digest decimal(38,0), published_at timestamp"


def versions(spark: SparkSession, place: str) -> DataFrame:
    """The log of a published table: version, path, columns, rows, bytes, content digest and time; empty if there is none."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{place}/log")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def read_published(spark: SparkSession, place: str, version: int | None = None) -> DataFrame:
    """The latest version of a published table, or an earlier one."""
    log = versions(spark, place)
    wanted = log.where(F.col("version") == version) if version else log
    row = wanted.orderBy(F.desc("version"), "published_at").first()
    if row is None:
        raise ValueError(f"{place} has no version {version or ''}".rstrip())
    return spark.read.parquet(row["path"])


def publish(df: DataFrame, place: str) -> int:
    """Publish ``df`` as the next version and return its number.

    If its columns and content equal the latest version's, whatever the order of
    rows, that version stays the latest and its number is returned.  One job at a
    time may publish to a place.
    """
    spark = df.sparkSession
    path = f"{place}/data/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = spark.read.parquet(path)
    texts = stored.select([F.col(f"`{c}`").cast("string").alias(c) for c in stored.columns])
    found = texts.agg(*fingerprint_aggs(stored.columns)).first()
    last = versions(spark, place).orderBy(F.desc("version")).first()
    same = last and all(last[c] == found[c] for c in ("rows", "bytes", "digest")) and last["columns"] == stored.columns
    if same:
        return last["version"]
    number = last["version"] + 1 if last else 1
    row = (number, path, stored.columns, found["rows"], found["bytes"], found["digest"], dt.datetime.now())
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{place}/log")
    return number


def changed_rows(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` of each row added, removed or changed between two versions with unique keys.

    Null equals null.  ``changed_columns`` names the columns that differ, in the
    order of ``new``, joined by commas, and is null for rows that were added or removed.
    """
    names = [c for c in new.columns if c != key]
    before = old.select(F.col(key), F.struct(*names).alias("_old"))
    both = before.join(new.select(F.col(key), F.struct(*names).alias("_new")), key, "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"_old.`{c}`").eqNullSafe(F.col(f"_new.`{c}`")), F.lit(c)) for c in names])
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(differing != "", "changed")
    return both.select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")).where("change is not null")
