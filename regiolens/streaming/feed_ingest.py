"""Streaming ingest of the strike feed into normalized tables.

Spark keeps a state for each event id: how many copies of its row have arrived, and in which
micro-batches the first and the last of them.  The state is partitioned by id and kept in RocksDB with the
checkpoint, so a micro-batch looks up the ids that it brings and never reads what earlier
batches stored.  Of each micro-batch

1. every id that it brings is written with its number of copies so far, for the duplicate audit;
2. ids that arrive for the first time are normalized and written as events, links,
   unmapped tokens, measures and provenance.  A row delivered again in a later batch adds
   nothing.

Outputs are written per batch id with overwrite, so a batch replayed after
a stop replaces its own files.  Late rows are accepted whatever their
lateness: ids depend only on content, never on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regiolens.operators.aliases import AliasDictionary
from regiolens.operators.feed import collapse, feed_tables, parse_events, with_region_arrays
from regiolens.streaming.sinks import BATCH_COLUMN, read_batches, rewrite_batch, write_batch

TABLES = ("events", "event_regions", "unmapped_regions", "measures", "provenance")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _ingest_batch(aliases: DataFrame, target: str):
    dictionary = AliasDictionary(aliases)

    def run(batch: DataFrame, batch_id: int) -> None:
        arrivals = rewrite_batch(batch, f"{target}/arrivals", batch_id)
        new = arrivals.where("first_arrival = last_arrival")
        parsed = parse_events(new)
        resolved = with_region_arrays(parsed, dictionary)  # once, not again for each table
        stored = rewrite_batch(parsed if resolved is None else resolved, f"{target}/parsed", batch_id)
        tables = feed_tables(stored, dictionary).as_dict()
        for name in TABLES:
            write_batch(tables[name], f"{target}/{name}", batch_id)
    return run


def start_feed_ingest(spark: SparkSession, source_dir: str, schema, aliases: DataFrame,
                      target: str, checkpoint: str, files_per_batch: int = 1) -> StreamingQuery:
    """Ingest the Parquet files of ``source_dir`` that ``checkpoint`` does not know yet, then stop."""
    raw = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
           .parquet(source_dir))
    # within a micro-batch the current time is one value, also when the batch is replayed
    arrivals = collapse(raw, F.current_timestamp())
    writer = (arrivals.writeStream.outputMode("update").foreachBatch(_ingest_batch(aliases, target))
              .option("checkpointLocation", checkpoint).queryName("feed_ingest").trigger(availableNow=True))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKS_DB)  # a query keeps the settings that it starts with
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def read_table(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    df = read_batches(spark, f"{target}/{name}")
    return None if df is None else df.drop(BATCH_COLUMN)


def read_duplicate_audit(spark: SparkSession, target: str) -> DataFrame | None:
    """One row per fingerprint that several arrived rows share, with the values of a copy."""
    arrivals = read_batches(spark, f"{target}/arrivals")
    if arrivals is None:
        return None
    return (arrivals.where("copies > 1").groupBy("record_hash")
            .agg(*[F.min(c).alias(c) for c in ("time_start", "model", "source")], F.max("copies").alias("duplicate_count")))
