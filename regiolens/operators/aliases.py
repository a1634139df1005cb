"""Region spelling resolution against an alias dictionary.

A spelling resolves by looking up its trimmed, lower-cased text among the
dictionary aliases; a miss keeps the trimmed spelling.  A resolved name is
*recognized* when it is one of the dictionary's canonical region names.

The dictionary is a dimension.  When it holds at most ``MAP_ENTRY_LIMIT``
aliases (checked by one bounded collect), it travels with the plan as map
values and small broadcast tables, and lookups run inside each row.  A larger
dictionary stays a DataFrame and is joined (Spark broadcasts it only when its
measured size allows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiolens.functions.text import norm_key, strip

# Largest dictionary resolved through in-row maps; larger ones are joined.
MAP_ENTRY_LIMIT = 20_000


class AliasDictionary:
    def __init__(self, aliases: DataFrame):
        spark = aliases.sparkSession
        entries = (aliases.where(F.col("alias").isNotNull() & F.col("region").isNotNull())
                   .select(norm_key(F.col("alias")).alias("_alias_key"),
                           F.col("region").alias("_alias_region"))
                   .dropDuplicates(["_alias_key"]))
        # canonical names with a 64-bit id, so that per-event aggregation over
        # recognized regions uses fixed-width buffers
        known = (aliases.where(F.col("region").isNotNull()).select(F.col("region").alias("_known"))
                 .distinct().withColumn("_known_id", F.xxhash64("_known")))
        rows = entries.limit(MAP_ENTRY_LIMIT + 1).collect()
        names = known.limit(MAP_ENTRY_LIMIT + 1).collect() if len(rows) <= MAP_ENTRY_LIMIT else []
        self.small = len(rows) <= MAP_ENTRY_LIMIT and len(names) <= MAP_ENTRY_LIMIT
        if self.small:
            if len({r["_known_id"] for r in names}) != len(names):
                raise ValueError("region id collision in the alias dictionary")
            self._pairs = [(r["_alias_key"], r["_alias_region"]) for r in rows]
            self._names = [r["_known"] for r in names]
            self.entries = F.broadcast(spark.createDataFrame(rows, entries.schema))
            self.regions = F.broadcast(spark.createDataFrame(names, known.schema))
        else:
            from pyspark.sql import Window

            from regiolens.session import guard
            counted = known.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("_known_id")))
            known = guard(counted, F.col("_n") > 1, "region id collision in the alias dictionary").drop("_n")
            self.entries, self.regions = entries, known

    def region_of(self, key: Column) -> Column:
        """The canonical name of an alias key, NULL for an unknown one (small dictionaries only).

        A map is searched entry by entry, so the aliases lie in one map per key length.
        """
        by_length: dict[int, list[Column]] = {}
        for alias, region in self._pairs:
            by_length.setdefault(len(alias), []).extend((F.lit(alias), F.lit(region)))
        maps = F.create_map(*[x for n, pairs in by_length.items() for x in (F.lit(n), F.create_map(*pairs))])
        return F.try_element_at(F.try_element_at(maps.cast("map<int,map<string,string>>"), F.length(key)), key)

    def is_region(self, name: Column) -> Column:
        """Whether a name is a canonical one (small dictionaries only)."""
        return F.coalesce(name.isin(self._names), F.lit(False))

    def resolve(self, df: DataFrame, spelling: Column | str, out: str = "canonical",
                flag: str | None = "recognized") -> DataFrame:
        """Add ``out`` (canonical name) and optionally ``flag`` (recognized)."""
        sp = F.col(spelling) if isinstance(spelling, str) else spelling
        if self.small:
            res = df.withColumn(out, F.coalesce(self.region_of(norm_key(sp)), strip(sp)))
            if flag:
                res = (res.withColumn(flag, self.is_region(F.col(out)))
                       .withColumn(f"{out}_id", F.when(F.col(flag), F.xxhash64(F.col(out)))))
            return res
        res = (df.join(self.entries, norm_key(sp) == F.col("_alias_key"), "left")
                 .withColumn(out, F.coalesce(F.col("_alias_region"), strip(sp)))
                 .drop("_alias_key", "_alias_region"))
        if flag:
            res = (res.join(self.regions, F.col(out) == F.col("_known"), "left")
                      .withColumn(flag, F.col("_known").isNotNull())
                      .withColumnRenamed("_known_id", f"{out}_id")
                      .drop("_known"))
        return res

    def name_of(self, df: DataFrame, id_col: str, out: str) -> DataFrame:
        """Add the canonical name ``out`` of region id ``id_col`` (NULL stays NULL)."""
        return (df.join(self.regions, F.col(id_col) == F.col("_known_id"), "left")
                  .withColumnRenamed("_known", out).drop("_known_id"))
