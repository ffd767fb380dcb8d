"""Raw observation scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxverify.functions.dates import date_lit
from wxverify.schemas import OBSERVATION_COLUMNS


def scan_observations_since(df: DataFrame, last_date) -> DataFrame:
    """The seven raw columns of every row dated strictly after ``last_date``.

    The date filter reaches the Parquet scan (or the JDBC query), and the read
    is split across partitions rather than fetched in driver-side chunks.
    """
    return df.where(F.col("date") > date_lit(last_date)).select(*OBSERVATION_COLUMNS)
