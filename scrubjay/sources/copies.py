"""Copies of a table that tell where they differ, without comparing what they have in common.

A copy is stored in order of its key, with a digest of every range of
``RANGE`` keys and of every folder of ``FOLDER`` keys.  Two copies are compared
from the top: digests of folders, then those of the ranges in folders that
differ, then the records of ranges that differ.  Spark skips the files of all
other folders.  Digests don't depend on the order or the files of a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.serial import fingerprint_aggs
from ..session import cut_lineage
from .published import changed_rows

#: Keys in a range and in a folder.  All copies of a table need the same, or every range differs.
RANGE, FOLDER = 1_000, 1_000_000
DIGEST = ["rows", "bytes", "digest"]
RANGE_SCHEMA = "_range long, rows long, bytes long, digest decimal(38,0), _folder long"


def _as_text(field: T.StructField) -> Column:
    """The cell as text that is equal for equal values in every session."""
    c = F.col(f"`{field.name}`")
    return (F.unix_micros(c) if isinstance(field.dataType, T.TimestampType) else c).cast("string").alias(field.name)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a stored copy with their folder; a copy without rows has no file that names its columns."""
    schema = spark.read.parquet(f"{path}/columns").schema.add("_folder", "long")
    return spark.read.schema(schema).parquet(f"{path}/records")


def _ranges(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RANGE_SCHEMA).parquet(f"{path}/ranges")


def store_copy(df: DataFrame, path: str, key: str) -> None:
    """Store ``df`` with its digests in the new folder ``path``.

    ``key`` is an integer that no two rows share; rows without one can't be told
    apart and fail the job.  Columns may have any simple type.
    """
    spark, names = df.sparkSession, sorted(df.columns)
    known = F.coalesce(F.col(key), F.raise_error(F.lit(f"a row without {key}")).cast("long"))
    placed = df.withColumn("_folder", F.floor(known / FOLDER))
    spark.createDataFrame([], df.schema).write.parquet(f"{path}/columns")
    placed.repartitionByRange(key).sortWithinPartitions("_folder", key).write.partitionBy("_folder").parquet(f"{path}/records")
    stored = _records(spark, path)
    texts = stored.select("_folder", F.floor(F.col(key) / RANGE).alias("_range"), *[_as_text(stored.schema[c]) for c in names])
    ranges = texts.groupBy("_folder", "_range").agg(*fingerprint_aggs(names))
    ranges.repartition("_folder").write.partitionBy("_folder").parquet(f"{path}/ranges")
    folders = _ranges(spark, path).groupBy("_folder").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in DIGEST])
    folders.write.parquet(f"{path}/folders")


def _differing(old: DataFrame, new: DataFrame, by: list[str]) -> DataFrame:
    """The places ``by`` whose digests differ or that only one copy has."""
    sides = [side.select(*by, F.struct(*DIGEST).alias(name)) for side, name in ((old, "old"), (new, "new"))]
    both = cut_lineage(sides[0].join(sides[1], by, "full"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*by)


def changed_records(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """``key, change, changed_columns`` of the records in which the copies stored at ``old`` and ``new`` differ.

    Null equals null but no text; see :func:`~scrubjay.sources.published.changed_rows`.
    """
    paths = old, new
    records = [_records(spark, path) for path in paths]
    if set(records[0].columns) != set(records[1].columns):
        raise ValueError(f"the copies have different columns: {sorted(set(records[0].columns) ^ set(records[1].columns))}")
    folders = _differing(*[spark.read.parquet(f"{path}/folders") for path in paths], ["_folder"])
    ranges = _differing(*[_ranges(spark, path).join(folders, "_folder", "left_semi") for path in paths], ["_folder", "_range"])
    left = [
        side.join(folders, "_folder", "left_semi").withColumn("_range", F.floor(F.col(key) / RANGE)).join(ranges, ["_folder", "_range"], "left_semi").drop("_folder", "_range")
        for side in records
    ]
    return changed_rows(*left, key)
