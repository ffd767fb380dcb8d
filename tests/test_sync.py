"""Replica loads: high-water mark, append, rerun and late rows (made-up observation rows)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wxverify.plans import sync
from wxverify.schemas import OBSERVATIONS_RAW

T1 = dt.datetime(2024, 6, 23, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2024, 6, 25, tzinfo=dt.timezone.utc)


def source(spark, days):
    rows = [(dt.date(2024, 6, d), i, "2024-06", 0.1, "123", 50.0, 40.0) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, OBSERVATIONS_RAW)


def test_missing_target_means_epoch_then_rerun_adds_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(), "schema", "replica")
    assert sync.read_mark(spark, target) == dt.date(1970, 1, 1)
    batch = sync.incremental_sync(spark, source(spark, [1, 2, 3]), target, T1)
    assert batch.count() == 3
    stored = spark.read.parquet(target)
    assert stored.count() == 3 and stored.select("imported_at").distinct().count() == 1
    assert sync.incremental_sync(spark, source(spark, [1, 2, 3]), target, T2).count() == 0
    assert spark.read.parquet(target).count() == 3


def test_row_dated_at_the_mark_is_skipped(spark):
    target = os.path.join(tempfile.mkdtemp(), "replica")
    sync.incremental_sync(spark, source(spark, [1, 2]), target, T1)
    late = source(spark, [2, 4])
    batch = sync.incremental_sync(spark, late, target, T2).collect()
    assert [r["date"] for r in batch] == [dt.date(2024, 6, 4)]


def test_empty_target_folder_means_epoch(spark):
    target = tempfile.mkdtemp()
    assert sync.read_mark(spark, target) == dt.date(1970, 1, 1)


def test_unreadable_target_is_an_error(spark):
    target = os.path.join(tempfile.mkdtemp(), "replica")
    os.makedirs(target)
    with open(os.path.join(target, "part-0.parquet"), "w") as f:
        f.write("not parquet")  # deliberately corrupt file made up for this test
    with pytest.raises(Exception):
        sync.read_mark(spark, target)


def test_upsert_fills_late_rows_and_is_idempotent(spark):
    src = source(spark, [1, 2, 3])
    replica = sync.stamp_imported_at(source(spark, [1]), T1)
    merged = sync.replica_upsert(src, replica, T2)
    rows = {r["id"]: r for r in merged.collect()}
    assert len(rows) == 3
    assert rows[0]["imported_at"] == T1.replace(tzinfo=None) or rows[0]["imported_at"].replace(tzinfo=None) == T1.replace(tzinfo=None)
    again = sync.replica_upsert(src, merged, dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def test_duplicate_check(spark):
    replica = sync.stamp_imported_at(source(spark, [1, 1]).withColumn("id", F.lit(7).cast("long")), T1)
    replica = replica.unionByName(sync.stamp_imported_at(source(spark, [1]).withColumn("id", F.lit(7).cast("long")), T2))
    row = sync.replica_duplicate_check(replica).first()
    assert (row["copies"], row["n_loads"]) == (3, 2)


def test_catalog_target_is_created_then_appended(spark):
    target = "wxtest_loads.replica"
    assert not spark.catalog.tableExists(target)
    assert sync.read_mark(spark, target) == dt.date(1970, 1, 1)
    first = sync.incremental_sync(spark, source(spark, [1, 2]), target, T1).count()
    assert first == 2 and spark.catalog.databaseExists("wxtest_loads")
    sync.incremental_sync(spark, source(spark, [1, 2, 5]), target, T2)
    stored = spark.table(target)
    assert stored.count() == 3 and sync.read_mark(spark, target) == dt.date(2024, 6, 5)


def test_failed_append_leaves_rows_and_mark_unchanged(spark):
    folder = tempfile.mkdtemp()
    target = os.path.join(folder, "replica")
    sync.incremental_sync(spark, source(spark, [1, 2]), target, T1)
    before = sorted(os.listdir(target))
    bad = source(spark, [3, 4, 5]).repartition(3).withColumn(
        "precipitation", F.when(F.col("date") == "2024-06-05", F.raise_error(F.lit("made-up failure")).cast("double")).otherwise(0.0))
    with pytest.raises(Exception, match="made-up failure"):
        sync.incremental_sync(spark, bad, target, T2)
    assert sorted(os.listdir(target)) == before and os.listdir(folder) == ["replica"]
    assert sync.read_mark(spark, target) == dt.date(2024, 6, 2)


def test_load_that_stops_before_it_is_revealed_is_made_up_for(spark):
    """A stop after the batch was written leaves the mark alone; the next run copies every row once."""
    target = os.path.join(tempfile.mkdtemp(), "replica")
    sync.incremental_sync(spark, source(spark, [1, 2]), target, T1)
    later = source(spark, [1, 2, 3, 4, 5]).repartition(3)
    sync._stage(sync.stamp_imported_at(later.where("date > '2024-06-02'"), T2), target)
    assert sync.read_mark(spark, target) == dt.date(2024, 6, 2) and sync.read_target(spark, target).count() == 2
    assert sync.incremental_sync(spark, later, target, T2).count() == 3
    stored = sync.read_target(spark, target)
    assert sorted(r["id"] for r in stored.collect()) == [0, 1, 2, 3, 4]


def test_files_outside_of_load_folders_are_refused(spark):
    """Appending would hide them."""
    target = os.path.join(tempfile.mkdtemp(), "replica")
    sync.stamp_imported_at(source(spark, [1]), T1).write.parquet(target)
    with pytest.raises(ValueError, match="outside of load folders"):
        sync.incremental_sync(spark, source(spark, [2]), target, T2)
    assert sync.read_target(spark, target).count() == 1
