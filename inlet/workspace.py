"""Scratch space for jobs that write: tables, checkpoints and sink topics.

Every write lands under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when the session has none (a laptop or a test)
does the job create a private temporary folder and register it as the
checkpoint directory, so that ``DataFrame.checkpoint()`` works too.
Each run gets its own sub-folder and its own database, so runs never collide
and a rerun never trips over a managed-table folder left by an earlier one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created on demand when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="inlet-")
        spark.sparkContext.setCheckpointDir(root)
    return root


@dataclass(frozen=True)
class Workspace:
    """A run's folder and database.

    ``path(name)`` gives a location under the run folder; ``table(name)`` a
    qualified table name inside the run's database.
    """

    root: str
    database: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    """Make a fresh run folder and a database located inside it."""
    run_id = f"{label}_{uuid.uuid4().hex[:12]}"
    root = shared_root(spark).rstrip("/") + "/inlet/" + run_id
    if "://" not in root and not root.startswith("file:"):
        os.makedirs(root, exist_ok=True)
    database = f"inlet_{run_id}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}/warehouse'")
    return Workspace(root=root, database=database)
