"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each ``.sql`` file sits in a ``sql`` folder beside the module that computes
the query and is named after the query.  The tables are expected as views
under their own names (``isd_daily``, ``weather_stations`` and so on).
The test suite runs each statement and compares it with the Spark job.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ["wxverify.operators", "wxverify.plans", "wxverify.sources"]


def reference_sql() -> dict[str, str]:
    out = {}
    for package in PACKAGES:
        folder = resources.files(package) / "sql"
        if not folder.is_dir():
            continue
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
