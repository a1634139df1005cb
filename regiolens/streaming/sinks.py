"""Idempotent per-batch Parquet sinks and the readers that merge them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, when replayed) the output of one micro-batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def rewrite_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Write the output of one micro-batch and read it back, and no other batch with it."""
    write_batch(df, root, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All batch outputs under ``root``."""
    try:
        reader = spark.read.option("basePath", root)
        df = reader.parquet(root)
    except AnalysisException:
        return None
    if BATCH_COLUMN not in df.columns:
        return None
    return df


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """For update-mode outputs: the row of the newest batch for each key."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COLUMN))
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH_COLUMN)
