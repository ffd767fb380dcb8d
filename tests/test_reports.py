"""Reports without reference SQL, checked against exact computations or hand-built rows (made up for the tests)."""

import math

from pyspark.sql import functions as F

from wxverify import jobs
from wxverify.jobs import Tables
from wxverify.operators import observations as obs, profile
from wxverify.plans import products


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a", None), (float("nan"), None, 2), (None, "c", 3)], "x double, S string, n int")
    got = {r["column_name"]: r for r in profile.profile_table(df).collect()}
    assert [got[c]["position"] for c in ("x", "S", "n")] == [1, 2, 3]
    assert (got["x"]["null_count"], got["S"]["null_count"], got["n"]["null_count"]) == (2, 1, 1)
    assert got["x"]["data_type"] == "double" and got["n"]["data_type"] == "int" and got["x"]["row_count"] == 3


def test_table_details_previews(spark, sf001):
    replica = Tables(spark, sf001).replica()
    details, head, tail = profile.table_details(replica, order_by=["imported_at", "id"])
    assert details.where("column_name = 'imported_at'").first()["data_type"] == "timestamp"
    assert head.count() == 5 and tail.count() == 10
    last = replica.orderBy(F.col("imported_at").desc(), F.col("id").desc()).first()
    assert tuple(tail.collect()[-1]) == tuple(last)


def test_approx_station_days_within_five_percent(spark, sf001):
    got = {r["month"]: r for r in jobs.approx_station_days(spark, sf001).collect()}
    exact = (Tables(spark, sf001).observations()
             .groupBy(F.trunc("date", "month").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct(obs.pad_station("station")).alias("d")).collect())
    for r in exact:
        assert got[r["month"]]["n_rows"] == r["n"]
        assert abs(got[r["month"]]["approx_stations"] - r["d"]) <= 0.05 * r["d"]


def test_quarantine_and_clean_split_every_row(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).observations()
    obs.split_observations(raw, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    both = quarantine.where(F.array_contains("reasons", "tmax_null") & F.array_contains("reasons", "precip_sentinel"))
    assert all(r["reasons"] == ["tmax_null", "precip_sentinel"] for r in both.collect())


def test_map_products_bands_and_partition_overwrite(spark, tmp_path):
    schema = ("model string, horizon int, run_date date, iy int, ix int, latitude double, longitude double, "
              "tmax double, model_tmax double, precipitation double, model_precipitation double")
    import datetime as dt
    d = dt.date(2024, 6, 20)
    grid = spark.createDataFrame([("A", 5, d, 0, 0, 40.0, -100.0, 16.0, 21.0, 3.0, 28.0),
                                  ("A", 5, d, 0, 1, 40.0, -99.9, None, 21.0, 3.0, None),
                                  ("B", 5, d, 0, 0, 40.0, -100.0, 16.0, 14.0, 3.0, 1.0)], schema)
    out = {(r["model"], r["product"], r["longitude"]): r for r in products.map_products(grid).collect()}
    assert out[("A", "tmax_model", -100.0)]["band"] == 3
    assert out[("A", "tmax_difference", -100.0)]["band"] == 16
    assert out[("A", "precip_difference", -100.0)]["band"] == 5
    assert out[("B", "precip_difference", -100.0)]["band"] == 1
    assert out[("A", "tmax_observed", -99.9)]["band"] is None
    path = str(tmp_path / "products")
    products.write_map_products(products.map_products(grid), path)
    products.write_map_products(products.map_products(grid.where("model = 'A'")).where("product = 'tmax_model'"), path)
    again = products.read_map_products(spark, path)
    assert again.where("model = 'B'").count() == 6
    assert again.where("model = 'A'").count() == 2


def test_union_samples_keeps_every_row(spark, sf001):
    union = jobs.union_samples(spark, sf001)
    single = jobs.sample_at_stations(spark, sf001)
    assert union.count() == single.count()
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, single.collect()))


def test_product_labels_are_unique_per_model(spark):
    import datetime as dt
    schema = ("model string, horizon int, run_date date, iy int, ix int, latitude double, longitude double, "
              "tmax double, model_tmax double, precipitation double, model_precipitation double")
    d = dt.date(2024, 6, 20)
    grid = spark.createDataFrame([(m, h, d, 0, 0, 40.0, -100.0, 16.0, 21.0, 3.0, 28.0)
                                  for m in ("A", "B") for h in (1, 5)], schema)
    catalog = products.product_catalog(products.map_products(grid)).collect()
    assert len(catalog) == 2 * 2 * 6
    assert len({r["name"] for r in catalog}) == len(catalog)
    row = [r for r in catalog if r["model"] == "A" and r["horizon"] == 5 and r["product"] == "precip_observed"][0]
    assert row["name"] == "A_20240620_precip_observed_0-5"
    assert row["title"] == "A observed, run 2024-06-20: Cumulative precipitation, lead days 0-5"
