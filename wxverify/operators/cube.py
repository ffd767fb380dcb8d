"""Forecast cubes: densifying a run, completeness, and aligning gridded layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.dates import lead_days
from wxverify.functions.units import is_missing
from wxverify.schemas import FORECAST_VARIABLES

CUBE_KEYS = ["forecast_date", "latitude", "longitude"]


def densify_cube(forecast: DataFrame, group_cols=("model", "run_datetime")) -> DataFrame:
    """The full product of each group's dates, latitudes and longitudes, with a ``present`` flag.

    Values are NULL where no source row exists.  A duplicate grid key fails
    the job whichever columns are read, because the check filters the rows.
    """
    group_cols = list(group_cols)
    axes = [forecast.select(*group_cols, k).distinct() for k in CUBE_KEYS]
    full = axes[0].join(axes[1], group_cols).join(axes[2], group_cols)
    keyed = (forecast.groupBy(*group_cols, *CUBE_KEYS)
             .agg(F.count(F.lit(1)).alias("_n"), *[F.first(v).alias(v) for v in FORECAST_VARIABLES]))
    out = full.join(keyed, group_cols + CUBE_KEYS, "left")
    duplicate = F.raise_error(F.concat(
        F.lit("duplicate grid key in forecast cube: "),
        F.concat_ws(" ", *[F.col(c).cast("string") for c in group_cols + CUBE_KEYS]))).cast("boolean")
    return (out.where(F.when(F.col("_n") > 1, duplicate).otherwise(True))
            .select(*group_cols, *CUBE_KEYS, F.col("_n").isNotNull().alias("present"), *FORECAST_VARIABLES))


def forecast_run_completeness(forecast: DataFrame, full_days: int = 16) -> DataFrame:
    """Per model and run: rows, axis sizes, missing cells, rows with a missing value, last lead, completeness."""
    missing_value = F.lit(False)
    for v in FORECAST_VARIABLES:
        missing_value = missing_value | is_missing(v)
    per_key = (forecast.groupBy("model", "run_datetime", *CUBE_KEYS)
               .agg(F.count(F.lit(1)).alias("n"), F.sum(missing_value.cast("int")).alias("n_missing")))
    runs = per_key.groupBy("model", "run_datetime").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.size(F.collect_set("forecast_date")).cast("bigint").alias("n_dates"),
        F.size(F.collect_set("latitude")).cast("bigint").alias("n_latitudes"),
        F.size(F.collect_set("longitude")).cast("bigint").alias("n_longitudes"),
        F.sum("n_missing").cast("bigint").alias("n_missing_values"),
        F.max(lead_days("run_datetime", "forecast_date")).alias("max_lead"))
    missing_cells = F.col("n_dates") * F.col("n_latitudes") * F.col("n_longitudes") - F.col("n_keys")
    return runs.select(
        "model", "run_datetime", "n_rows", "n_dates", "n_latitudes", "n_longitudes",
        missing_cells.cast("bigint").alias("missing_cells"), "n_missing_values",
        F.col("max_lead").cast("int").alias("max_lead"),
        ((F.col("max_lead") == full_days - 1) & (F.col("n_dates") == full_days) & (missing_cells == 0)).alias("complete"))


def merge_grid_layers(layers: dict, keys=("latitude", "longitude")) -> DataFrame:
    """Full outer alignment of ``{name: DataFrame(keys..., value)}`` into one column per layer.

    The layers are stacked and pivoted in a single shuffle instead of a chain
    of outer joins.
    """
    keys = list(keys)
    names = list(layers)
    stacked = None
    for name, df in layers.items():
        part = df.select(*keys, F.lit(name).alias("layer"), F.col("value").cast("double").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    merged = stacked.groupBy(*keys).pivot("layer", names).agg(F.max("value"))
    return merged.select(*keys, *[F.col(n).cast("double").alias(n) for n in names])
