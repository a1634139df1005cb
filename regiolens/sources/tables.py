"""Table readers.

Tables live in one folder as ``<folder>/<name>.parquet``.  Raw feeds can
also arrive as CSV with header quirks (``csv_contract_scan``) or as many
monthly files with differing columns (``multi_file_scan``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiolens.session import utc

#: Columns of the raw feed, those that a file must have, and other spellings of a header.
FEED_COLUMNS = ("time_start", "time_end", "model", "launched", "destroyed", "affected_region", "target_main",
                "launch_place", "carrier", "source", "note")
FEED_REQUIRED = ("time_start", "model", "launched", "destroyed", "source")
FEED_RENAMES = {"affected region": "affected_region"}

INCIDENT_COLUMNS = ("datetime", "lon", "lat", "place_name", "event_type", "headline")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    utc(spark)
    return spark.read.parquet(table_path(folder, name))


def require_columns(df: DataFrame, required: Iterable[str], what: str) -> DataFrame:
    """Fail fast, listing the sorted missing columns."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{what}: missing required columns {missing}")
    return df


def normalize_header(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Trim column names; apply a rename only when its target is absent."""
    df = df.toDF(*[c.strip() for c in df.columns])
    for src, dst in (renames or {}).items():
        if src in df.columns and dst not in df.columns:
            df = df.withColumnRenamed(src, dst)
    return df


def read_csv(spark: SparkSession, paths: str | Sequence[str], line_breaks: bool = True) -> DataFrame:
    """CSV files that share one header, as text that is neither trimmed nor unescaped by backslashes.

    Files whose quoted fields hold no line break can be split over tasks: say so
    with ``line_breaks=False``.
    """
    return spark.read.csv(paths, header=True, escape='"', multiLine=line_breaks, inferSchema=False)


def _text_or_null(df: DataFrame, column: str) -> Column:
    """The column under its own name; NULL where it is empty or the table lacks it."""
    value = F.nullif(F.col(f"`{column}`"), F.lit("")) if column in df.columns else F.lit(None).cast("string")
    return value.alias(column)


def csv_contract_scan(spark: SparkSession, path: str, required: Sequence[str],
                      renames: dict[str, str] | None = None, line_breaks: bool = True) -> DataFrame:
    """Read a CSV feed as all-string columns and check its column contract."""
    df = normalize_header(read_csv(spark, path, line_breaks), renames)
    require_columns(df, required, path)
    return df.select([_text_or_null(df, c) for c in df.columns])


def feed_csv_scan(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """The raw feed from CSV: all feed columns as text, absent optional ones NULL."""
    df = csv_contract_scan(spark, path, FEED_REQUIRED, FEED_RENAMES, line_breaks)
    return df.select([_text_or_null(df, c) for c in FEED_COLUMNS])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.option("recursiveFileLookup", True).text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def multi_file_scan(spark: SparkSession, paths: Sequence[str], columns: Sequence[str],
                    file_column: str | None = None) -> DataFrame:
    """Union CSV files with differing headers by column name, keeping ``columns`` (absent ones NULL).

    ``paths`` are files or folders of files.  ``file_column`` adds the name of each
    row's file; a file that Spark wrote as a folder of parts has the folder's name.
    Files are read together for each distinct header, so the plan does not grow with
    their number.  No input gives an empty all-string table with the same columns.
    """
    names = [*([file_column] if file_column else []), *columns]
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in names]))
    present = [p for p in paths if _exists(spark, p)]
    if not present:
        return out
    lines = spark.read.option("recursiveFileLookup", True).text(present).select(
        "value", F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"))
    headers = lines.groupBy("path").agg(F.min_by("value", "place").alias("header"))
    for row in headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths")).collect():
        df = read_csv(spark, row["paths"])
        file_name = F.regexp_extract("_metadata.file_path", r"([^/=]+\.csv)(/part-[^/]*)?$", 1)
        df = normalize_header(df.withColumn(file_column, file_name) if file_column else df)
        out = out.unionByName(df.select([_text_or_null(df, c) for c in names]))
    return out


def incident_file_union(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a folder of monthly incident files; coordinates as numbers, NULL for NaN."""
    df = multi_file_scan(spark, [folder], INCIDENT_COLUMNS, "src_file")
    for c in ("lon", "lat"):
        df = df.withColumn(c, F.nullif(F.col(c).try_cast("double"), F.lit(float("nan"))))
    return df
