"""Where jobs put their output when the caller gives no explicit location.

Jobs never pick a machine-local folder: intermediate tables and run outputs
go under the shared folder the cluster names in ``spark.checkpoint.dir`` (read
from the session), in a fresh sub-folder per run so concurrent or repeated runs
never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for run output.

    ``spark.checkpoint.dir`` when set, else the SparkContext's checkpoint
    folder. Only when Spark runs in local mode (every task on this machine)
    and neither is set, a fresh temporary folder becomes the checkpoint folder.
    On a cluster with no folder configured this raises.
    """
    value = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="labormart-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach; jobs write their run output there"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of ``label``."""
    return f"{shared_dir(spark)}/labormart/{label}-{uuid.uuid4().hex[:12]}"
