"""Scans and sinks: Parquet, catalog and JDBC tables, CSV station lists, shapefiles."""
