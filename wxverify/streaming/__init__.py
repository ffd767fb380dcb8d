"""Structured Streaming jobs over landed files: replica catch-up, daily roll-up, forecast ingest."""
