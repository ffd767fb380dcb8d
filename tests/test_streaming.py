"""Streams over landed files: exactly once across restarts and replays (made-up observation rows)."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wxverify.operators.observations import daily_observations
from wxverify.plans.verification import sample_at_sites
from wxverify.schemas import OBSERVATIONS_RAW
from wxverify.streaming import daily as daily_stream
from wxverify.sources.forecast import forecast_models
from wxverify.streaming import forecast as forecast_stream
from wxverify.streaming import replica as replica_stream


def land(spark, folder, rows):
    spark.createDataFrame(rows, OBSERVATIONS_RAW).coalesce(1).write.mode("append").parquet(folder)


def obs_rows(days, start_id, station="123"):
    return [(dt.date(2024, 6, d), start_id + i, "2024-06", 0.1, station, 50.0 + i, 40.0) for i, d in enumerate(days)]


def forget_last_commit(ckpt):
    """Make the next start replay the last batch, as after a crash before its commit was recorded."""
    commits = sorted((p for p in glob.glob(f"{ckpt}/commits/*") if os.path.basename(p).isdigit()),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replica_stream_is_exactly_once_across_restarts(spark):
    base = tempfile.mkdtemp()
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    initial = spark.createDataFrame(obs_rows([1, 2], 0), OBSERVATIONS_RAW).withColumn(
        "imported_at", F.lit(dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)))
    replica_stream.write_partitioned_replica(initial, target)
    land(spark, landing, obs_rows([1, 3, 4], 10))
    first = replica_stream.incremental_sync_stream(spark, landing, target, ckpt)
    assert sorted(r["id"] for r in first.collect()) == [11, 12]
    land(spark, landing, obs_rows([2, 5], 20))
    replica_stream.incremental_sync_stream(spark, landing, target, ckpt)
    # A replayed last batch must replace, not repeat, its rows.
    forget_last_commit(ckpt)
    added = replica_stream.incremental_sync_stream(spark, landing, target, ckpt).collect()
    assert sorted(r["id"] for r in added) == [11, 12, 21]
    assert len({r["imported_at"] for r in added}) == 2


def test_daily_stream_matches_batch_with_late_rows(spark):
    base = tempfile.mkdtemp()
    landing, table, ckpt = f"{base}/landing", f"{base}/daily", f"{base}/ckpt"
    batches = [obs_rows([1, 2], 0), obs_rows([3, 1], 10, "00000000123"), obs_rows([2], 20)]
    for b in batches[:2]:
        land(spark, landing, b)
    daily_stream.daily_observations_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    land(spark, landing, batches[2])
    forget_last_commit(ckpt)
    got = daily_stream.daily_observations_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    want = daily_observations(spark.createDataFrame([r for b in batches for r in b], OBSERVATIONS_RAW))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_forecast_stream_lands_each_row_once(spark):
    base = tempfile.mkdtemp()
    schema = ("run_datetime timestamp_ntz, forecast_date date, latitude double, longitude double, precipitation double, "
              "temperature_minimum double, temperature_maximum double, precipitation_unit_multiplier double")
    run = dt.datetime(2024, 6, 10)
    rows = [(run, dt.date(2024, 6, 10 + d), 39.0, -100.0, 0.001, 280.0, float("nan"), 1000.0) for d in range(4)]
    spark.createDataFrame(rows[:2], schema).write.parquet(f"{base}/ecmwf")
    sources = {"ECMWF": (f"{base}/ecmwf", True)}
    forecast_stream.forecast_ingest_stream(spark, sources, f"{base}/store", f"{base}/ckpt")
    spark.createDataFrame(rows[2:], schema).write.mode("append").parquet(f"{base}/ecmwf")
    store = forecast_stream.forecast_ingest_stream(spark, sources, f"{base}/store", f"{base}/ckpt").collect()
    assert len(store) == 4
    assert all(abs(r["precipitation"] - 1.0) < 1e-12 and r["temperature_maximum"] is None for r in store)


def test_replica_stream_starts_after_a_stop_while_its_cut_off_was_written(spark):
    base = tempfile.mkdtemp()
    landing, target, ckpt = f"{base}/landing", f"{base}/target", f"{base}/ckpt"
    os.makedirs(f"{ckpt}-cutoff/_temporary/0")  # what such a stop leaves
    land(spark, landing, obs_rows([1, 2], 0))
    assert replica_stream.incremental_sync_stream(spark, landing, target, ckpt).count() == 2
    assert replica_stream.incremental_sync_stream(spark, landing, target, ckpt).count() == 2


STATIONS = [("123", 39.9, -100.4), ("00000000123", 38.0, -99.0), ("77", 39.2, -100.0), ("78", None, None)]


def forecast_rows(run_day, leads, latitudes, tmax):
    run = dt.datetime(2024, 6, run_day)
    return [(run, dt.date(2024, 6, run_day + k), lat, lon, 1.0 * k, 280.0, tmax + lat + k)
            for k in leads for lat in latitudes for lon in (-100.0, -99.0)]


PIECES = [
    ("reports", obs_rows([1, 2, 3], 0)), ("GFS", forecast_rows(1, [0, 1], [38.0, 39.0], 250.0)),
    ("GFS", forecast_rows(1, [1, 2], [40.0], 250.0)),  # the run's second piece has nodes nearer to two stations
    ("reports", obs_rows([2, 4], 10, "00000000123")), ("ECMWF", forecast_rows(2, [0, 1, 2], [39.0], 255.0)),
    ("reports", obs_rows([3, 2], 20, "77")), ("GFS", forecast_rows(2, [0, 1], [38.0, 40.0], 251.0)),
]
