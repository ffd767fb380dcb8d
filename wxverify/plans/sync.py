"""Incremental replication of raw observations into a replica table.

A load reads the replica's high-water mark (its latest date), copies every
source row dated strictly after it, stamps the batch with one UTC load time
and appends it in a single write job.  Only a missing or empty target means
"start from 1970-01-01"; any other failure to read the mark propagates, so
a transient error never triggers a full reload.

Targets are either a path or a catalog table name.  A path holds one folder
for each load.  A load is written beside the target and becomes visible by one
rename of its finished folder, so a stop at any point leaves the whole load or
none of it, and the next run starts from what is there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxverify.functions.dates import date_lit, utc_instant
from wxverify.functions.ids import pad_station
from wxverify.schemas import OBSERVATION_COLUMNS, REPLICA, REPLICA_COLUMNS
from wxverify.sources.observations import scan_observations_since
from wxverify.sources.tables import is_missing_table_error

EPOCH = dt.date(1970, 1, 1)
LOAD_PARTITION = "load_id"


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def read_target(spark: SparkSession, target: str) -> DataFrame | None:
    """The target table, or None when it does not exist."""
    if _is_path(target):
        try:
            return spark.read.schema(REPLICA).parquet(target).select(*REPLICA_COLUMNS)
        except AnalysisException as err:
            if is_missing_table_error(err):
                return None
            raise
    if not spark.catalog.tableExists(target):
        return None
    return spark.table(target)


def high_water_mark(spark: SparkSession, target: str) -> DataFrame:
    """One row: the latest date in the target, or 1970-01-01 when it is missing or empty."""
    df = read_target(spark, target)
    if df is None:
        return spark.range(1).select(date_lit(EPOCH).alias("mark"))
    return df.agg(F.coalesce(F.max("date"), date_lit(EPOCH)).alias("mark"))


def read_mark(spark: SparkSession, target: str) -> dt.date:
    """The high-water mark as a value (one aggregate row)."""
    return high_water_mark(spark, target).collect()[0]["mark"]


def stamp_imported_at(df: DataFrame, load_time) -> DataFrame:
    """Add ``imported_at``: one UTC instant shared by every row of the load, however it is partitioned."""
    return df.withColumn("imported_at", utc_instant(load_time))


def _ensure_schema(spark: SparkSession, target: str) -> None:
    if _is_path(target):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(target)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        parent = path.getParent()
        if parent is not None and not fs.exists(parent):
            fs.mkdirs(parent)
    elif "." in target:
        database = target.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def _stage(batch: DataFrame, target: str) -> str:
    """Writes the batch to a new folder beside the target and returns its path; readers of the target don't see it."""
    parent, name = target.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_{name}-{uuid.uuid4().hex}"
    try:
        batch.write.parquet(staging)
    except Exception:
        path = batch.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
        path.getFileSystem(batch.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        raise
    return staging


def _reveal(spark: SparkSession, staging: str, target: str) -> None:
    """Makes a finished load part of the target in one step."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    load = staging.rsplit("-", 1)[1]
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(folder, f"{LOAD_PARTITION}={load}")):
        raise OSError(f"could not move {staging} into {target}")


def _require_load_folders(spark: SparkSession, target: str) -> None:
    """Files directly in the target would be hidden by the first load's folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(target)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(folder) and any(f.isFile() and not f.getPath().getName().startswith(("_", ".")) for f in fs.listStatus(folder)):
        raise ValueError(f"{target} holds files outside of load folders; append its rows to a new path first")


def sink_append(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append a batch to the target, creating its schema and table when missing; returns the target.

    Columns are matched by name and existing rows are never rewritten.  An
    append that fails or stops leaves the target as it was.
    """
    _ensure_schema(spark, target)
    if _is_path(target):
        _require_load_folders(spark, target)
    existing = read_target(spark, target)
    cols = existing.columns if existing is not None else batch.columns
    out = batch.select(*cols)
    if _is_path(target):
        _reveal(spark, _stage(out, target), target)
        return spark.read.parquet(target).select(*cols)
    out.write.mode("append").saveAsTable(target)
    return spark.table(target)


def incremental_sync(spark: SparkSession, source: DataFrame, target: str, load_time) -> DataFrame:
    """Copy every source row dated after the target's mark, stamped with ``load_time``; returns the rows written.

    Rows dated on or before the mark are never copied, so an immediate rerun
    appends nothing.
    """
    mark = read_mark(spark, target)
    batch = stamp_imported_at(scan_observations_since(source, mark), load_time)
    return sink_append(spark, batch, target).where(F.col("date") > date_lit(mark)).select(*batch.columns)


def replica_upsert(source: DataFrame, replica: DataFrame, merge_time) -> DataFrame:
    """Merge source rows into the replica by id: source values win, the earliest stamp is kept.

    Ids only in the source get ``merge_time``; ids only in the replica keep
    their earliest-stamped row.  Copies collapse to one row per id, so a second
    merge with the same source changes nothing.
    """
    values = [c for c in OBSERVATION_COLUMNS if c != "id"]
    src = (source.groupBy("id").agg(F.first(F.struct(*values)).alias("s")))
    tgt = replica.groupBy("id").agg(F.min_by(F.struct(*values), "imported_at").alias("t"),
                                    F.min("imported_at").alias("t_imported_at"))
    merged = src.join(tgt, "id", "full_outer")
    pick = [F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in values]
    out = merged.select("id", *pick, F.coalesce(F.col("t_imported_at"), utc_instant(merge_time)).alias("imported_at"))
    return out.select(*REPLICA_COLUMNS)


def write_table(df: DataFrame, path: str) -> None:
    """Write a whole table in one job commit to a new location."""
    df.write.mode("errorifexists").parquet(path)


def replica_duplicate_check(replica: DataFrame) -> DataFrame:
    """Ids that occur more than once, with copies, load count, first and last stamp and the first row's date and station."""
    return (replica.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("imported_at").alias("n_loads"),
        F.min("imported_at").alias("first_imported_at"),
        F.max("imported_at").alias("last_imported_at"),
        F.min_by(F.struct("date", "station"), "imported_at").alias("first"))
        .where(F.col("copies") > 1)
        .select("id", "copies", "n_loads", "first_imported_at", "last_imported_at",
                F.col("first.date").alias("date"), F.col("first.station").alias("station")))


def replica_missing_rows(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Source ids dated up to the replica's mark that never reached the replica, with their copy count."""
    mark = replica.agg(F.max("date")).collect()[0][0]
    if mark is None:
        mark = EPOCH
    due = source.where(F.col("date") <= date_lit(mark))
    missing = due.join(replica.select("id"), "id", "left_anti")
    return missing.groupBy("id").agg(F.first("date").alias("date"), F.first("station").alias("station"),
                                     F.count(F.lit(1)).alias("source_copies"))


def load_history(replica: DataFrame) -> DataFrame:
    """Per load of the replica (one stamp per load): rows copied, their date range, days and stations."""
    return replica.groupBy("imported_at").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.countDistinct("date").alias("n_days"), F.countDistinct(pad_station("station")).alias("n_stations"))


def observation_latency(source: DataFrame, replica: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per load of the replica (one UTC day of stamps): source rows dated on the days it covered, and how late some came.

    A load covers the dates after the greatest date of any earlier load, up to
    its own greatest date.  Loads are few, so each source date finds its load
    in a small table; only ids, dates and arrival times are shuffled.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("imported_at") / 86400).cast("int"))
    loads = replica.groupBy(day.alias("load_date")).agg(F.min("imported_at").alias("loaded_at"), F.max("date").alias("last"))
    before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.withColumn("after", F.max("last").over(before))
    covered = source.select("date").distinct().join(
        F.broadcast(loads), (F.col("date") <= F.col("last")) & (F.col("after").isNull() | (F.col("date") > F.col("after"))))
    # Few ids repeat, so rows are shuffled before they are grouped: a task holds its share of the ids, not a file's.
    rows = source.select("id", "date").repartition("id").groupBy("id").agg(F.min("date").alias("date"))
    arrived = arrivals.repartition("id").groupBy("id").agg(F.min("arrived_at").alias("arrived_at"))
    found = rows.join(arrived, "id", "left").join(covered.select("date", "load_date", F.col("loaded_at").alias("due")), "date")
    hours = (F.unix_micros("arrived_at") - F.unix_micros("due")) / 3.6e9
    late = F.when(hours > 0, hours)
    counts = found.groupBy("load_date").agg(
        F.count("*").alias("n_rows"), F.count(late).alias("n_late"), F.count_if(F.col("arrived_at").isNull()).alias("n_unknown"),
        F.avg(late).alias("mean_delay_hours"), F.max(late).alias("max_delay_hours"))
    none = F.lit(0).cast("bigint")
    return loads.join(counts, "load_date", "left").select(
        "load_date", "loaded_at", *[F.coalesce(c, none).alias(c) for c in ("n_rows", "n_late", "n_unknown")],
        "mean_delay_hours", "max_delay_hours")
