"""Session-level helpers shared by all jobs.

* ``utc``: every job computes calendar days in UTC, so jobs pin the session
  time zone before building plans.
* ``work_dir``: jobs that write (snapshots, streaming checkpoints, model
  files) put their files under the shared folder named by
  ``spark.checkpoint.dir``.  A session on a cluster must name one; only a
  local session gets a private folder when it names none.
* ``guard``: lazy data checks.  A failed check raises when the plan runs,
  so an invalid input never produces a result.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def utc(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for files this library writes for its own use.

    Raises when a cluster session names none: a folder on one machine would
    lose the parts that other executors write.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local") or "cluster" in spark.conf.get("spark.master"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="regiolens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder path for one run of one job."""
    return f"{shared_root(spark)}/regiolens/{name}-{uuid.uuid4().hex[:12]}"


def guard(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Keep every row, but fail the query when ``bad`` holds for any row."""
    msg = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


class FailedCheck(RuntimeError):
    """Data broke a check that was made before the job's plan ran."""


def is_failed_check(error: Exception) -> bool:
    """Whether a job failed because its data broke a check, not because of the machines."""
    return isinstance(error, (FailedCheck, ValueError)) or "USER_RAISED_EXCEPTION" in str(error)


def truncate_lineage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Survives executor loss (the files are on shared storage), unlike an
    in-memory cache.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
