"""Station list readers: a typed table (catalog, Parquet or JDBC) or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxverify.schemas import STATIONS
from wxverify.sources.tables import conform


def scan_stations_table(df: DataFrame) -> DataFrame:
    """Every stored station row with lower-case names and declared types; no filtering."""
    return conform(df, STATIONS)


def scan_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read station CSV files with a header row into the declared station schema.

    Empty unquoted fields are NULL, quoted empty strings stay empty and blanks
    inside values are kept.
    """
    return (spark.read.schema(STATIONS)
            .option("header", "true")
            .option("encoding", "UTF-8")
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST")
            .csv(path))


def write_stations_csv(df: DataFrame, path: str) -> None:
    """Write a station table as UTF-8 CSV with a header; NULL is an empty unquoted field."""
    (df.write.mode("overwrite")
       .option("header", "true")
       .option("encoding", "UTF-8")
       .option("quote", '"')
       .option("escape", '"')
       .option("nullValue", None)
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("dateFormat", "yyyy-MM-dd")
       .csv(path))
