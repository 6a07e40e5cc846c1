"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("vintagecard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to TEST_DATA_DIR")
    return path


def duck(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    for name in ("orig_records", "perf_records", "feed_lines", "score_spec"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    df = con.sql(sql).df()
    def missing(v) -> bool:
        if v is None:
            return True
        if isinstance(v, float):
            return math.isnan(v)
        return not hasattr(v, "__len__") and str(v) in ("NaT", "<NA>")

    return [{k: (None if missing(v) else v) for k, v in r.items()} for r in df.to_dict("records")]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "isoformat") and hasattr(v, "year"):
        return str(v)[:10]
    if isinstance(v, bool):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def assert_same_rows(actual: list[dict], expected: list[dict], keys: list[str], tol: float = 1e-6) -> None:
    """Rows equal as multisets, ordered by ``keys``; floats within ``tol``."""
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"

    def key(r):
        return tuple((0, "") if _norm(r[k]) is None else (1, _norm(r[k])) for k in keys)

    a = sorted(actual, key=key)
    e = sorted(expected, key=key)
    for ra, re_ in zip(a, e):
        for col in re_:
            va, ve = _norm(ra[col]), _norm(re_[col])
            if isinstance(ve, float) or isinstance(va, float):
                if va is None or ve is None:
                    assert va is None and ve is None, f"{col}: {va} != {ve} in {ra}"
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=tol, abs_tol=tol), f"{col}: {va} != {ve} in {ra}"
            else:
                assert va == ve, f"{col}: {va!r} != {ve!r} in {ra}"


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]
