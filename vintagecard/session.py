"""Session helpers: where jobs write their tables and checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, quarantines and streaming progress.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  On a cluster that setting must name shared storage; a local
    session without one gets a fresh scratch folder so tests and single-node
    runs work out of the box.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage so "
            "written tables and streaming progress survive executor loss"
        )
    key = sc.applicationId
    if key not in _LOCAL_DIRS:
        path = tempfile.mkdtemp(prefix="run-")
        sc.setCheckpointDir(path)
        _LOCAL_DIRS[key] = path
    return _LOCAL_DIRS[key]


def table_path(spark: SparkSession, name: str) -> str:
    """A new place for a named output table, so that earlier results stay readable."""
    return f"{work_dir(spark)}/tables/{name}/{uuid.uuid4().hex[:12]}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder inside the work folder (one per call)."""
    return f"{work_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared checkpoint folder.

    Used before iterative jobs so a lost executor recomputes from the saved
    copy instead of replaying the whole plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
