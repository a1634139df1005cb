"""Sharding: stable places for documents in a numbered set of shards.

Jump consistent hashing computes a document's shard from its key and the number of
shards alone, without a table of ring positions.  With one more shard, only the
documents that it takes over change places.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 20_000  # rows that one window numbers and one file holds, about
ROW_GROUP_BYTES = 16 << 20  # what a task holds of a file before it writes it


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key, from 0.

    A key jumps to ever higher shards, each as likely as if it had been added last, and
    stays on the last one below ``shards``.
    """
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64) / (1 << 31)
        ahead[moving] = ((shard[moving] + 1) / draw).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null is a key like any other."""

    @F.pandas_udf("int")
    def shard(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards))

    return shard(F.xxhash64(key))


def write_shards(documents: DataFrame, shards: int, folder: str, key: str = "doc_id") -> DataFrame:
    """Write whole documents into ``folder``, one sub-folder a shard, and return what was written.

    Columns: ``shard``; ``slot``, the place in the shard, gapless from 0; ``document``, the row as it was, so
    that its column names cannot clash.  Slots follow a hash of the whole row, which mixes
    sources and lengths within a shard and depends on nothing but the rows.  Rows that share a key share
    a shard; their slots are numbered in many tasks all the same, unless they are equal in
    every column.  Null keys count as one key, an empty table gives no rows.
    """
    spark = documents.sparkSession
    columns = [F.col(f"`{c}`") for c in documents.columns]
    parts = max(1, math.ceil(documents.count() / (shards * ROWS_AT_ONCE)))
    rows = documents.select(shard_of(F.col(key), shards).alias("shard"), F.xxhash64(*columns).alias("place"),
                            F.struct(*columns).alias("document")).withColumn("part", F.pmod("place", F.lit(parts)))
    sizes = rows.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("place")) - 1
    placed = rows.withColumn("number", number).join(starts, ["shard", "part"]).select(
        "shard", (F.col("start") + F.col("number")).alias("slot"), "document")
    placed.write.partitionBy("shard").option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    schema = T.StructType([*placed.schema.fields[1:], placed.schema["shard"]])
    return spark.read.schema(schema).parquet(folder)
