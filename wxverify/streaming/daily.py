"""Continuous daily observation roll-up from landed raw files.

The stream aggregates valid rows per padded station and day with Spark's
state store (the checkpoint holds every partial day), so a row arriving days
late still updates its day: there is no watermark, because no arrival may be
dropped.  In ``update`` mode each micro-batch emits only the days it changed,
with their complete new values; those are upserted into the output table as a
change set keyed by batch id.  A replayed batch overwrites its own change set,
and readers take the latest version of each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wxverify.functions.units import fahrenheit_to_celsius, inches_to_mm
from wxverify.operators.observations import by_station_day, filter_valid_observations
from wxverify.schemas import DAILY_COLUMNS, OBSERVATIONS_RAW

BATCH_COLUMN = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Keeps the station-days on local disk, with its changes in the checkpoint, instead of in executor memory.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def daily_changes(raw: DataFrame) -> DataFrame:
    """Streaming aggregation of valid raw rows to daily metric values."""
    agg = by_station_day(filter_valid_observations(raw)).groupBy("station", "date").agg(
        F.max("temperature_maximum").alias("tmax_f"), F.min("temperature_minimum").alias("tmin_f"),
        F.sum("precipitation").alias("precip_in"))
    return agg.select("station", "date", fahrenheit_to_celsius("tmax_f").alias("temperature_maximum"),
                      fahrenheit_to_celsius("tmin_f").alias("temperature_minimum"),
                      inches_to_mm("precip_in").alias("precipitation"))


def start_daily_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(OBSERVATIONS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    changes = daily_changes(reader.parquet(landing))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(table))

    writer = (changes.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_daily_table(spark: SparkSession, table: str) -> DataFrame:
    """Current daily rows: the latest change of each station and day."""
    changes = spark.read.parquet(table)
    latest = changes.groupBy("station", "date").agg(
        F.max_by(F.struct("temperature_maximum", "temperature_minimum", "precipitation"), BATCH_COLUMN).alias("v"))
    return latest.select("station", "date", "v.temperature_maximum", "v.temperature_minimum", "v.precipitation") \
        .select(*DAILY_COLUMNS)


def compact_daily_table(spark: SparkSession, table: str, output: str) -> None:
    """Rewrite the change sets as one version per day (run while the stream is stopped)."""
    read_daily_table(spark, table).withColumn(BATCH_COLUMN, F.lit(0).cast("long")) \
        .write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(output)


def daily_observations_stream(spark: SparkSession, landing: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every landed file, then return the current daily table."""
    query = start_daily_stream(spark, landing, table, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_daily_table(spark, table)
