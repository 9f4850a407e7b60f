import math
import os
import re

import duckdb
import pytest

from pressroom.sources.catalog import SCHEMAS
from pressroom.session import local_session

TABLES = tuple(SCHEMAS)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    s = local_session(8, shuffle_partitions=8, app="pressroom-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def sf001(request) -> str:
    """The scale the jobs are checked at, and the small copy with NULLs and repeated rows and keys."""
    return data_dir(request.param)


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    yield con
    con.close()


def _norm(v, collapse: bool):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, collapse) for x in v)
    if isinstance(v, str) and collapse:
        return re.sub(r"\s+", " ", v).strip()
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def _sort_key(row):
    return repr(tuple(float(f"{v:.6g}") if isinstance(v, float) else v for v in row))


def rows_of(records, columns, collapse=()):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], c in collapse) for c in columns))
    return sorted(out, key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, collapse=()):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, collapse)


def duck_rows(con, sql, columns, collapse=()):
    rel = con.sql(sql)
    names = rel.columns
    recs = [dict(zip(names, row)) for row in rel.fetchall()]
    return rows_of(recs, columns, collapse)


def assert_same(df, con, sql, collapse=()):
    cols, got = spark_rows(df, collapse)
    want = duck_rows(con, sql, cols, collapse)
    if len(got) != len(want) or not all(_close(g, w) for g, w in zip(got, want)):
        gs, ws = set(got), set(want)
        only_spark = sorted(gs - ws, key=repr)[:5]
        only_sql = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"rows differ: spark {len(got)} vs sql {len(want)}\nonly in spark: {only_spark}\nonly in sql: {only_sql}"
        )
