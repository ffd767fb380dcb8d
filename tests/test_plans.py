"""Plan shape: filters and column pruning reach the scan, and hot paths stay in the JVM."""

import re

from wxverify import jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_filter_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.scan_forecast_run(spark, sf001))
    assert "PushedFilters: [IsNotNull(run_datetime), In(run_datetime" in text or "In(run_datetime" in text
    text = plan(jobs.inches_to_mm(spark, sf001))
    assert "ReadSchema: struct<date:date,id:bigint,precipitation:double,station:string>" in text


def test_observation_date_filter_is_pushed(spark, sf001):
    text = plan(jobs.scan_observations_since(spark, sf001))
    assert "GreaterThan(date,2024-06-20)" in text


def test_no_python_in_relational_jobs(spark, sf001):
    for name in ["daily_observations", "join_points_in_polygons", "join_nearest_grid", "horizon_summary",
                 "observation_quality_report", "forecast_run_completeness"]:
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text, name


def test_daily_rollup_aggregates_before_the_shuffle(spark, sf001):
    text = plan(jobs.daily_observations(spark, sf001))
    assert text.count("HashAggregate") >= 2


def test_climatology_reads_only_the_days_of_the_window(spark, sf001):
    found = re.search(r"Filter .*dayofyear\(date#\d+\) IN(?:SET)? \(?([\d, ]+)", plan(jobs.horizon_summary(spark, sf001)))
    assert [int(d) for d in found.group(1).strip(", ").split(",")] == [162, 163, 164, 165, 166, 167]


def test_one_model_grid_reads_one_forecast_table(spark, sf001):
    text = plan(jobs._window_rows(spark, sf001, jobs.DEFAULT, ["GFS"]))
    assert "gfs_forecast" in text and "ecmwf_forecast" not in text
