"""Readers and writers: Parquet/CSV tables, GeoJSON boundaries, versioned outputs."""
