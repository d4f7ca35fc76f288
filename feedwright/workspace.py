"""Where jobs put the files and tables they publish.

Output goes below the folder the session names in ``spark.checkpoint.dir``: on a
cluster that is shared storage every executor can reach.  Each job run takes a
fresh sub-folder, so concurrent or repeated runs never overwrite one another.
Only a local-mode session without that setting falls back to a private
temporary folder, which it then sets as the context's checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder configured for checkpoints and job output."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage; "
            "jobs write their output and checkpoints below it"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedwright-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/feedwright/{job}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str) -> str:
    """The folder below the shared folder that every run finds under ``name``."""
    return f"{shared_dir(spark)}/feedwright/lasting/{name}"


def unique_name(prefix: str) -> str:
    """A catalog-safe table or view name that no other run uses."""
    clean = re.sub(r"[^0-9A-Za-z_]", "_", prefix)
    return f"{clean}_{uuid.uuid4().hex[:10]}"
