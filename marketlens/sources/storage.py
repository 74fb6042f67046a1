"""Where jobs write: the cluster's shared folder.

Jobs that store tables take an explicit output folder.  The ``(spark,
data_dir)`` entry points that need one derive it from the session's
``spark.checkpoint.dir`` - a folder every executor can reach - and take a
fresh sub-folder per call, so concurrent runs never touch each other.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs that store tables need a "
                           "shared folder reachable from every executor")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/marketlens/{purpose}/{uuid.uuid4().hex}"


def reraise_unless_missing(error: AnalysisException) -> None:
    """Pass over the error of reading a path that does not exist; raise any other."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error
