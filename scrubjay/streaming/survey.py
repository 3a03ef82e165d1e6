"""Structured Streaming jobs over arriving survey lines.

Every job lands each record once with ``dropDuplicates`` on the record key,
whose state lives in the checkpointed state store, so replays that arrive long
after the first copy add nothing and a restart resumes without loss or
duplicates.  Sinks are either the exactly-once file sink or ``foreachBatch``
writes into a partition named after the batch id, which a replayed batch
overwrites with the same rows.

The record-key state grows with the number of records; on a cluster use the
RocksDB state store provider so that it lives on local disk, not on the heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions import cells
from ..sources.csv import null_scan_tokens
from ..spec import CleaningSpec

LATE_HOURS = 48


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``; timestamps become session timestamps.

    The table may be files named after it, folders of part files, or both.
    """
    files = f"{folder.rstrip('/')}/{name}*.parquet"
    # The declared schema is that of the table's files already landed.
    schema = spark.read.parquet(files).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(files)
    casts = {f.name: F.col(f.name).cast("timestamp") for f in schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    return df.withColumns(casts) if casts else df


def _once(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    return df.dropDuplicates([spec.key_column])


def _run(writer, available_now: bool = True) -> StreamingQuery:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    return q


def ingest_stream(stream: DataFrame, spec: CleaningSpec, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land arriving raw lines, each record once, with scan tokens null, in a Parquet table."""
    out = _once(null_scan_tokens(stream, spec), spec)
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(w, available_now)


def typed_columns(stream: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Per-row typing of arriving lines: depends only on the cell and the rules."""
    keep = [spec.key_column, "site_code", "received_at"]
    return stream.select(*keep, *[cells.typed_cell(c, c, spec).alias(c) for c in spec.kept])


def typed_stream(stream: DataFrame, spec: CleaningSpec, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Type each arriving record on the fly and land it once; nothing is filled."""
    out = typed_columns(_once(stream, spec), spec)
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _run(w, available_now)


def _batch_writer(path: str):
    """foreachBatch sink: each batch replaces the partition named after its id."""

    def write(df: DataFrame, batch_id: int) -> None:
        (
            df.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def daily_quality_stream(stream: DataFrame, spec: CleaningSpec, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per answer day: records and nulls per kept column after typing, updated as late records arrive.

    No watermark drops late rows: the state is one row per answer day, which
    the fixed collection period bounds.  Each batch emits the updated days.
    """
    typed = _once(stream, spec).where(F.col("answered_at").isNotNull()).select(
        F.to_date("answered_at").alias("answer_day"), *[cells.typed_cell(c, c, spec).alias(c) for c in spec.kept]
    )
    agg = typed.groupBy("answer_day").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col(c).isNull()).alias(c) for c in spec.kept]
    )
    w = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(sink))
    return _run(w, available_now)


def latest_daily_quality(spark: SparkSession, sink: str, spec: CleaningSpec) -> DataFrame:
    """The latest counts of each answer day from the update log, one row per day and column."""
    log = spark.read.parquet(sink)
    best = log.groupBy("answer_day").agg(F.max("batch_id").alias("batch_id"))
    latest = log.join(best, ["answer_day", "batch_id"])
    return latest.unpivot(["answer_day", "records"], spec.kept, "column_name", "missing").select(
        "answer_day", "column_name", F.col("records").cast("long"), F.col("missing").cast("long")
    )


def late_stream(stream: DataFrame, spec: CleaningSpec, late_sink: str, on_time_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Route records received more than 48 hours after answering to a side table."""
    rec = _once(stream, spec).select(
        spec.key_column,
        "site_code",
        "answered_at",
        "received_at",
        cells.lag_hours().alias("delay_hours"),
    )
    late_writer = _batch_writer(late_sink)
    on_time_writer = _batch_writer(on_time_sink)

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        is_late = F.coalesce(F.col("delay_hours") > F.lit(LATE_HOURS), F.lit(False))
        late_writer(df.where(is_late), batch_id)
        on_time_writer(df.where(~is_late), batch_id)
        df.unpersist()

    w = rec.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(route)
    return _run(w, available_now)
