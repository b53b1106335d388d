"""Where stored layers live.

Layers are written under the shared folder the cluster names in
`spark.checkpoint.dir`, so every executor and a restarted driver see them.
A local session without one gets a fresh temporary folder; a cluster
session without one is an error, because a machine-local folder would not be
shared.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def shared_storage_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
        return (sc.getCheckpointDir() or "").rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


@dataclass(frozen=True)
class Lake:
    """Paths of the stored layers of one trip lakehouse."""

    root: str

    @classmethod
    def new(cls, spark: SparkSession, name: str = "lake") -> Lake:
        """A new, empty lakehouse under the session's shared folder."""
        return cls(f"{shared_storage_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def bronze(self) -> str:
        return self.path("bronze")

    @property
    def silver(self) -> str:
        return self.path("silver")

    @property
    def gold(self) -> str:
        return self.path("gold")

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def staging(self) -> str:
        return self.path(f"_staging/{uuid.uuid4().hex[:12]}")

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")
