import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from wxverify.session import local_session

TABLES = ["isd_daily", "isd_replica", "isd_arrivals", "weather_stations", "gfs_forecast", "ecmwf_forecast", "admin_regions"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    warehouse = tempfile.mkdtemp(prefix="wxverify-test-warehouse-")
    session = local_session(cores=4, shuffle_partitions=4, app="wxverify-tests",
                            extra_conf={"spark.sql.warehouse.dir": warehouse})
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wxverify-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_views(sf001)


def canonical(value):
    """A comparable form of a cell: instants in UTC, NaN as None, nested values as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value.asDict().values())
    if hasattr(value, "item"):
        return canonical(value.item())
    return value


def _sort_key(row):
    return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else repr(v)) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(canonical(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    cur = con.execute(sql)
    return [tuple(canonical(v) for v in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def assert_same_rows(got, want, ordered=False, rel=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert close(g, w, rel), f"row {i} differs:\n got  {g}\n want {w}"


def shuffled_rows(df) -> int:
    """Runs the query and returns the number of rows that its shuffles wrote."""
    df.collect()

    def walk(node) -> int:
        kind, metric = node.getClass().getSimpleName(), node.metrics().get("shuffleRecordsWritten")
        below = [node.children().apply(k) for k in range(node.children().size())]
        if kind == "AdaptiveSparkPlanExec":
            below.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            below.append(node.plan())
        return (metric.get().value() if metric.isDefined() else 0) + sum(map(walk, below))

    return walk(df._jdf.queryExecution().executedPlan())
