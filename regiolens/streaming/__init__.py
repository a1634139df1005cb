"""Structured Streaming versions of the incremental jobs.

Each job reads new files of a raw table as micro-batches and keeps its
output correct under restarts, late rows and re-delivered rows:

* ``feed_ingest``: the strike feed into normalized tables, upserting events
  by their content-derived id;
* ``daily``: alert and incident rows into (day, region) daily counts.

Sinks write one directory per micro-batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it
(exactly-once results on top of the checkpointed source offsets).
"""
