"""Streaming daily counts of alerts and incidents per region.

The streaming plan is the batch plan: parse, drop re-delivered copies
(state keyed by alert id, or by the incident's content key, with no
lateness bound because copies may arrive weeks later), resolve regions
against a static broadcast dimension, and aggregate per (day, region) in
update mode.  Each micro-batch writes the (day, region) rows it changed;
the current table is the newest row per key.  The aggregation state is
bounded by regions x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from regiolens.operators import context
from regiolens.sources.geojson import region_polygons
from regiolens.streaming.sinks import latest_per_key, read_batches, write_batch

DAILY_KEYS = ["day", "region"]


def _stream(spark: SparkSession, source_dir: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _run(daily: DataFrame, target: str, checkpoint: str, name: str) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{target}/updates", batch_id)

    return (daily.writeStream.outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", checkpoint).queryName(name)
            .trigger(availableNow=True).start())


def start_alert_daily(spark: SparkSession, source_dir: str, schema, aliases: DataFrame,
                      target: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    raw = _stream(spark, source_dir, schema, files_per_batch)
    daily = context.interval_daily(context.alert_rows(raw, aliases))
    return _run(daily, target, checkpoint, "alert_daily")


def start_incident_daily(spark: SparkSession, source_dir: str, schema, shapes: DataFrame,
                         target: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    raw = _stream(spark, source_dir, schema, files_per_batch)
    located = context.incident_regions(context.aerial_incidents(raw), region_polygons(shapes))
    return _run(context.incident_daily(located), target, checkpoint, "incident_daily")


def read_daily(spark: SparkSession, target: str) -> DataFrame | None:
    updates = read_batches(spark, f"{target}/updates")
    return None if updates is None else latest_per_key(updates, DAILY_KEYS)
