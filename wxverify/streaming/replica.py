"""Restartable catch-up copy of landed observation files into the replica.

The cut-off is the target's latest date when the stream first starts; it is
stored beside the stream's checkpoint and reused on every restart, so later
batches never move it.  Each micro-batch is stamped with the batch timestamp
(``current_timestamp()`` in a streaming plan), which Spark records in its
offset log and reuses when a batch is replayed.  The target is partitioned by
that stamp (``load_id``) and each batch overwrites only its own partition, so
a replayed batch replaces its earlier attempt instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxverify.functions.dates import date_lit
from wxverify.plans.sync import LOAD_PARTITION
from wxverify.schemas import OBSERVATION_COLUMNS, OBSERVATIONS_RAW, REPLICA_COLUMNS
from wxverify.sources.tables import is_missing_table_error, path_exists

EPOCH = dt.date(1970, 1, 1)


def load_id(c="imported_at"):
    """Partition value of one load: its stamp to the millisecond, as text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyyMMddHHmmssSSS")


def write_partitioned_replica(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write replica rows partitioned by load, replacing only the loads present in ``df``."""
    (df.select(*REPLICA_COLUMNS).withColumn(LOAD_PARTITION, load_id())
       .write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy(LOAD_PARTITION).parquet(path))


def read_partitioned_replica(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(*REPLICA_COLUMNS)
    except AnalysisException as err:
        if is_missing_table_error(err) or err.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def _cutoff(spark: SparkSession, target: str, checkpoint: str) -> dt.date:
    marker = f"{checkpoint.rstrip('/')}-cutoff"
    if path_exists(spark, f"{marker}/_SUCCESS"):  # written last: without it, the start was cut short before any row was copied
        return dt.date.fromisoformat(spark.read.text(marker).first()["value"].strip())
    existing = read_partitioned_replica(spark, target)
    mark = existing.agg(F.max("date")).first()[0] if existing is not None else None
    mark = mark or EPOCH
    spark.range(1).select(F.lit(mark.isoformat()).alias("value")).coalesce(1).write.mode("append").text(marker)
    return mark


def start_replica_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the catch-up stream from landed Parquet files into the partitioned replica target."""
    cutoff = _cutoff(spark, target, checkpoint)
    reader = spark.readStream.schema(OBSERVATIONS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = (reader.parquet(landing).where(F.col("date") > date_lit(cutoff))
            .select(*OBSERVATION_COLUMNS, F.current_timestamp().alias("imported_at")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_partitioned_replica(batch, target)

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def rows_added(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """Rows the stream added: every target row dated after the pinned cut-off."""
    cutoff = _cutoff(spark, target, checkpoint)
    return read_partitioned_replica(spark, target).where(F.col("date") > date_lit(cutoff))


def incremental_sync_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the catch-up stream until every landed file is consumed; returns the rows added."""
    query = start_replica_stream(spark, landing, target, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return rows_added(spark, target, checkpoint)
