"""Where jobs that write (archives, outputs, stream checkpoints) put files.

On a cluster this is the shared folder named by ``spark.checkpoint.dir``. A
local session without one (a test run) gets a fresh temporary folder; a
cluster session without one is an error, since executors on other machines
could not see a folder local to the driver.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
            configured = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
