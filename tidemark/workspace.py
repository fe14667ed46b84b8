"""Where jobs keep their tables, landed copies and stream checkpoints.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; only a local
session without it (tests, notebooks) gets a fresh folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SAFE = re.compile(r"[^A-Za-z0-9_]")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    return f"{shared_root(spark)}/{_SAFE.sub('_', purpose)}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, workspace: str, name: str = "tm") -> str:
    """Create a uniquely named database stored under ``workspace``; return its name."""
    db = f"{_SAFE.sub('_', name)}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{workspace}/{db}.db'")
    return db
