"""Possible duplicate reports: same UTC hour, canonical region and category.

Nothing is deleted; every event of a shared key is returned with the key's
size.  Events without region or category have no key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.operators.aliases import AliasDictionary


def possible_duplicates(events: DataFrame, aliases: DataFrame) -> DataFrame:
    keyed = AliasDictionary(aliases).resolve(
        events.where(F.col("started_at").isNotNull()), "region", out="_canon", flag=None)
    keyed = keyed.select("event_id", F.date_trunc("hour", "started_at").alias("hour"),
                         F.col("_canon").alias("region"), F.lower("category").alias("category"))
    keyed = keyed.where(F.col("region").isNotNull() & F.col("category").isNotNull())
    sizes = keyed.groupBy("hour", "region", "category").agg(F.count(F.lit(1)).alias("group_size")) \
        .where("group_size > 1")
    return keyed.join(sizes, ["hour", "region", "category"]).select(
        "event_id", "hour", "region", "category", "group_size")
