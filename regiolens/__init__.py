"""regiolens: region-level event analytics as Spark DataFrame jobs.

Raw feeds (a weapon-line strike feed, air alert intervals, geocoded incident
points, boundaries, observation certificates, curated cards) become
normalized, deduplicated tables with provenance; those feed daily rollups,
period comparisons, multi-source consensus, quality reports, leakage-safe
training panels and baseline model comparisons.  Unknown values stay NULL and
are never turned into zeros.

Layout:
  functions/  column expressions (time and number parsing, tokens, hashing)
  sources/    table readers, GeoJSON boundaries, versioned writers
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs that read a table folder and compose operators
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
