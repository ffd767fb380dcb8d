"""Column functions: units, station ids, calendar helpers, map bands, projection."""
