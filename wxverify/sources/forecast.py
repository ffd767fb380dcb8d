"""Forecast model scans: one model's selected runs, optionally with a unit multiplier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.dates import ntz
from wxverify.functions.units import nan_to_null
from wxverify.schemas import FORECAST_COLUMNS, FORECAST_KEYS, FORECAST_VARIABLES, PRECIP_MULTIPLIER

log = logging.getLogger(__name__)


def _run_filter(df: DataFrame, runs) -> DataFrame:
    if runs is None:
        return df
    runs = [runs] if isinstance(runs, str) or not hasattr(runs, "__iter__") else list(runs)
    # Literal naive timestamps, so Parquet receives an In filter on run_datetime.
    return df.where(F.col("run_datetime").isin(*[ntz(r) for r in runs]))


def scan_forecast_run(df: DataFrame, runs=None) -> DataFrame:
    """The four grid keys and three daily variables of the selected runs; NaN becomes NULL."""
    out = _run_filter(df, runs)
    return out.select(*FORECAST_KEYS, *[nan_to_null(c).alias(c) for c in FORECAST_VARIABLES])


def scan_forecast_scaled(df: DataFrame, runs=None, multiplier: str = PRECIP_MULTIPLIER) -> DataFrame:
    """As ``scan_forecast_run``, with precipitation times its per-row unit multiplier (mm).

    Without the multiplier column the raw precipitation is kept and a warning is logged.
    """
    out = _run_filter(df, runs)
    if multiplier in out.columns:
        precip = nan_to_null("precipitation") * nan_to_null(F.col(f"`{multiplier}`"))
    else:
        log.warning("column %r not found: precipitation kept in its stored unit", multiplier)
        precip = nan_to_null("precipitation")
    return out.select(*FORECAST_KEYS, precip.alias("precipitation"),
                      nan_to_null("temperature_minimum").alias("temperature_minimum"),
                      nan_to_null("temperature_maximum").alias("temperature_maximum"))


def forecast_models(models: dict, runs=None) -> DataFrame:
    """Stack several models' scans with a ``model`` column.

    ``models`` maps a model name to ``(dataframe, scaled)``; scaled models
    multiply precipitation by their unit column.
    """
    frames = []
    for name, (df, scaled) in models.items():
        scan = scan_forecast_scaled(df, runs) if scaled else scan_forecast_run(df, runs)
        frames.append(scan.withColumn("model", F.lit(name)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", *FORECAST_COLUMNS)


def project_rename(df: DataFrame, prefix: str = "model_") -> DataFrame:
    """Keep the grid keys and give the forecast variables the model prefix."""
    return df.select(*FORECAST_KEYS, *[nan_to_null(c).alias(prefix + c) for c in FORECAST_VARIABLES])
