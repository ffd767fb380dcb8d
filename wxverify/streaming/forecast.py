"""Landing forecast files of several models into one store partitioned by model and run date.

Spark's file sink records committed files in its own log, so a restarted or
replayed batch never adds a row twice; readers of the store see only
committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from wxverify.schemas import FORECAST, FORECAST_COLUMNS, FORECAST_SCALED, FORECAST_STORE
from wxverify.sources.forecast import scan_forecast_run, scan_forecast_scaled


def start_forecast_stream(spark: SparkSession, sources: dict, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """``sources`` maps a model name to ``(landing_path, scaled)``."""
    frames = []
    for model, (landing, scaled) in sources.items():
        reader = spark.readStream.schema(FORECAST_SCALED if scaled else FORECAST)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        raw = reader.parquet(landing)
        rows = scan_forecast_scaled(raw) if scaled else scan_forecast_run(raw)
        frames.append(rows.withColumn("model", F.lit(model)))
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f)
    out = stacked.select("model", *FORECAST_COLUMNS, F.to_date("run_datetime").alias("run_date"))
    return (out.writeStream.format("parquet").partitionBy("model", "run_date")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(store))


def read_forecast_store(spark: SparkSession, store: str) -> DataFrame:
    schema = StructType(FORECAST_STORE.fields + [StructField("run_date", DateType())])
    return spark.read.schema(schema).parquet(store).select(*[f.name for f in FORECAST_STORE.fields])


def forecast_ingest_stream(spark: SparkSession, sources: dict, store: str, checkpoint: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    query = start_forecast_stream(spark, sources, store, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_forecast_store(spark, store)
