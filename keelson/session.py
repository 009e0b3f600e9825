"""Session helpers: the shared scratch location and run-scoped folder names.

Jobs that need durable intermediate state (stream checkpoints, versioned tables built for a
query, staged batches) place it under the cluster's checkpoint folder, read from the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Nothing is written to a
machine-local temporary folder, so every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class ScratchNotConfigured(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    ``SparkContext.setCheckpointDir`` wins over the ``spark.checkpoint.dir`` setting because
    it is the later, explicit choice.  When neither is set, a local-mode session gets a fresh
    folder of its own; any other session raises :class:`ScratchNotConfigured`, because a
    machine-local folder would not be seen by the executors of a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        # A single-machine session: its local disk is shared by all its executor threads.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keelson-"))
        root = sc.getCheckpointDir()
    if not root:
        raise ScratchNotConfigured(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path for one run of a job, under the shared checkpoint root.

    The folder is not created here; writers create it.  The random suffix keeps concurrent
    and repeated runs apart, so no run ever has to clear another run's files.
    """
    return f"{checkpoint_root(spark)}/keelson/{label}-{uuid.uuid4().hex[:12]}"
