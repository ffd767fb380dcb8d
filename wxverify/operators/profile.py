"""Table inspection: per-column type and missing counts, and ordered previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_table(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark SQL type, NULL-or-NaN count and row count.

    All counts come from one aggregate pass; the per-column rows are produced
    by unpivoting that single row.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        missing = c.isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.sum(missing.cast("long")).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.coalesce(F.col(f"_n{i}"), F.lit(0)).cast("bigint").alias("null_count"))
               for i, f in enumerate(fields)]
    exploded = counts.select(F.explode(F.array(*entries)).alias("e"), F.col("_rows").cast("bigint").alias("row_count"))
    return exploded.select("e.column_name", "e.position", "e.data_type", "e.null_count", "row_count")


def _order(df: DataFrame, order_by, descending: bool):
    cols = list(order_by) if order_by else df.columns
    return [(F.col(f"`{c}`").desc_nulls_last() if descending else F.col(f"`{c}`").asc_nulls_first()) for c in cols]


def preview_head(df: DataFrame, n: int = 20, order_by=None) -> DataFrame:
    """The first ``n`` rows by the ordering key (default: all columns), in that order."""
    return df.orderBy(*_order(df, order_by, False)).limit(n)


def preview_tail(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The last ``n`` rows by the ordering key, returned in ascending order."""
    last = df.orderBy(*_order(df, order_by, True)).limit(n)
    return last.orderBy(*_order(df, order_by, False))


def table_details(df: DataFrame, order_by=None, head: int = 5, tail: int = 10):
    """The profile plus the first ``head`` and last ``tail`` rows by the ordering key."""
    return profile_table(df), preview_head(df, head, order_by), preview_tail(df, tail, order_by)
