"""Merge a newer feed snapshot into stored normalized tables by event id.

Ids are content fingerprints, so a row already loaded keeps its id and its
stored attributes; only ids absent from the stored events are inserted, and
their companion rows (links, unmapped tokens, measures, provenance) come
along.  Merging the same snapshot again inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.operators.feed import FeedTables

EVENT_TABLES = ("events", "event_regions", "unmapped_regions", "measures", "provenance")


def merge_tables(stored: dict[str, DataFrame], incoming: FeedTables) -> dict[str, DataFrame]:
    """Stored tables plus the incoming rows of new event ids; events gain a ``status``."""
    new = incoming.without(stored["events"].select("event_id")).as_dict()
    out: dict[str, DataFrame] = {}
    for name in EVENT_TABLES:
        old = stored[name]
        if name == "events":
            old = (old.withColumn("status", F.coalesce(F.col("status"), F.lit("kept")))
                   if "status" in old.columns else old.withColumn("status", F.lit("kept")))
        added = new[name]
        if name == "events":
            added = added.withColumn("status", F.lit("inserted"))
        out[name] = old.unionByName(added.select(*old.columns))
    dup_old, dup_new = stored["source_duplicates"], incoming.duplicates
    out["source_duplicates"] = dup_old.join(dup_new.select("record_hash"), "record_hash",
                                            "left_anti").unionByName(dup_new)
    return out
