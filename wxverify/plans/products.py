"""Map products: the banded cell values behind each verification map, written per model, run and horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.bands import (PRECIP_EDGES, TMAX_DIFF_EDGES, TMAX_EDGES, classify,
                                      round_half_even_tens, symmetric_levels)

PRODUCT_COLUMNS = ["model", "horizon", "run_date", "product", "latitude", "longitude", "value", "band"]
PARTITIONS = ["model", "run_date", "horizon"]


def _edges(values):
    return F.array(*[F.lit(float(v)) for v in values])


def map_products(grid: DataFrame) -> DataFrame:
    """Six products per cell: model, observed and difference layers of tmax and precipitation, with bands.

    The precipitation difference edges are symmetric, -v..v by 10, where v is
    the larger of 10 and the group's largest gridded difference rounded to tens.
    """
    scale = grid.groupBy("model", "horizon").agg(
        round_half_even_tens(F.max(F.col("model_precipitation") - F.col("precipitation"))).alias("rounded"))
    with_scale = grid.join(F.broadcast(scale), ["model", "horizon"], "left")
    diff_edges = symmetric_levels("rounded").cast("array<double>")
    products = F.array(
        F.struct(F.lit("tmax_model").alias("product"), F.col("model_tmax").alias("value"), _edges(TMAX_EDGES).alias("edges")),
        F.struct(F.lit("tmax_observed").alias("product"), F.col("tmax").alias("value"), _edges(TMAX_EDGES).alias("edges")),
        F.struct(F.lit("tmax_difference").alias("product"), (F.col("model_tmax") - F.col("tmax")).alias("value"),
                 _edges(TMAX_DIFF_EDGES).alias("edges")),
        F.struct(F.lit("precip_model").alias("product"), F.col("model_precipitation").alias("value"),
                 _edges(PRECIP_EDGES).alias("edges")),
        F.struct(F.lit("precip_observed").alias("product"), F.col("precipitation").alias("value"),
                 _edges(PRECIP_EDGES).alias("edges")),
        F.struct(F.lit("precip_difference").alias("product"),
                 (F.col("model_precipitation") - F.col("precipitation")).alias("value"), diff_edges.alias("edges")),
    )
    long = with_scale.select("model", "horizon", "run_date", "latitude", "longitude", F.explode(products).alias("p"))
    return long.select("model", "horizon", "run_date", F.col("p.product").alias("product"), "latitude", "longitude",
                       F.col("p.value").alias("value"),
                       classify(F.col("p.value"), F.col("p.edges")).alias("band"))


def write_map_products(products: DataFrame, path: str) -> None:
    """Write products partitioned by model, run date and horizon, replacing only the partitions written."""
    (products.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def read_map_products(spark, path: str) -> DataFrame:
    schema = ("product string, latitude double, longitude double, value double, band int, "
              "model string, run_date date, horizon int")
    return spark.read.schema(schema).parquet(path).select(*PRODUCT_COLUMNS)


# Display text of each product: (variable wording, layer wording) by product name.
PRODUCT_TEXT = {
    "tmax_model": ("Maximum temperature", "forecast"),
    "tmax_observed": ("Maximum temperature", "observed"),
    "tmax_difference": ("Maximum temperature", "forecast minus observed"),
    "precip_model": ("Cumulative precipitation", "forecast"),
    "precip_observed": ("Cumulative precipitation", "observed"),
    "precip_difference": ("Cumulative precipitation", "forecast minus observed"),
}


def product_labels(model="model", run_date="run_date", product="product", horizon="horizon"):
    """Title and file name of a map product; every name carries its model, so models never overwrite each other."""
    m, d, p, h = (F.col(c) if isinstance(c, str) else c for c in (model, run_date, product, horizon))
    variable = F.coalesce(*[F.when(p == k, F.lit(v[0])) for k, v in PRODUCT_TEXT.items()], F.lit("unknown"))
    layer = F.coalesce(*[F.when(p == k, F.lit(v[1])) for k, v in PRODUCT_TEXT.items()], F.lit("unknown"))
    title = F.format_string("%s %s, run %s: %s, lead days 0-%d", m, layer, F.date_format(d, "yyyy-MM-dd"), variable, h)
    name = F.format_string("%s_%s_%s_0-%d", m, F.date_format(d, "yyyyMMdd"), p, h)
    return F.struct(title.alias("title"), name.alias("name"))


def product_catalog(products: DataFrame) -> DataFrame:
    """One row per written product: its title and file name, cell counts and value range."""
    agg = products.groupBy("model", "horizon", "run_date", "product").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    labels = product_labels()
    return agg.select("model", "horizon", "run_date", "product", labels["title"].alias("title"),
                      labels["name"].alias("name"), "n_cells", "n_values", "min_value", "max_value")
