"""Global row numbers without sorting a whole table in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.session import truncate_lineage

_ROW_BITS = 33  # of the ids that Spark gives to the rows of a partition


def number_rows(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Add ``name``: each row's place in ``order``, gapless from 1.

    Rows are sorted in range partitions and written; a row's place is its place in its partition plus the
    sizes of those before, of which the driver adds up one number for each partition.
    """
    spark = rows.sparkSession
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    ordered = truncate_lineage(spark, ordered, "ordered").withColumn("_part", F.shiftright("_row", _ROW_BITS))
    sizes = sorted(ordered.groupBy("_part").agg(F.count("*").alias("n")).collect())
    starts = spark.createDataFrame([(r["_part"], n - r["n"]) for r, n in zip(sizes, accumulate(r["n"] for r in sizes))], "_part long, _start long")
    within = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return ordered.join(starts, "_part").withColumn(name, F.col("_start") + within + 1).drop("_part", "_row", "_start")
