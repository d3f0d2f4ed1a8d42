"""Session-level helpers: the shared work folder.

Jobs that write intermediate or published data need a folder every executor
can reach.  The cluster names one in ``spark.checkpoint.dir``; this module
reads it from the session.  Only in local mode, where driver and executors
share one machine, does it fall back to a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake.errors import JobError


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is made and
    registered as the checkpoint directory.  On a cluster an unset folder is
    an error: a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root:
        if not sc.master.startswith("local"):
            raise JobError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="orderlake-")
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder under the shared root for one run of one job; writers create it."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/orderlake/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Its rows are computed once, a lost executor doesn't repeat the steps before
    it, and Spark knows the exact size of what it joins.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
