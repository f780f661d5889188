"""Where jobs keep what they write: models, run records, outputs, progress.

Everything lives under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system every executor reaches), in a ``loanscope`` subfolder.
Without it, jobs fail at once: other folders may be out of the executors' reach.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

SUBFOLDER = "loanscope"


def shared_root(spark: SparkSession) -> str:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder every executor can reach")
    return os.path.join(base, SUBFOLDER)


def workspace_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(shared_root(spark), *parts)


def source_key(path: str) -> str:
    """A short stable name for a source path, so that outputs and progress
    derived from different sources never mix."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]
