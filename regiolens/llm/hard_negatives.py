"""Hard negatives: for pairs of alike vectors of one label, the closest ones of other labels.

Vectors are scanned by column.  Each anchor reads the dimensions in the order of its
own largest components; after every few of them, the least and the most that the
remaining dimensions can add bound each candidate's score.  Candidates that can no
longer be among the first of any wanted score window are dropped, until the exact
scores of the few that are left settle it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import truncate_lineage

ANCHORS_AT_ONCE = 20_000  # held by every task: about 10 MB at 64 dimensions
DIMENSIONS_AT_ONCE = 8
FIRST_LOOK = 32  # the first look takes one row of so many
LARGEST = 1 << 28  # components up to this size have scores that fit 64 bits
ANY = (-(1 << 62), 1 << 62)


def first_in_windows(columns: np.ndarray, ids: np.ndarray, rows: np.ndarray, anchor: np.ndarray,
                     windows: list[tuple[int, int]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each score window, the ids and scores of the first ``most`` of ``rows`` by score, then id."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(anchor[:, None] * np.stack([columns.min(axis=1), columns.max(axis=1)], axis=1), axis=1)[order]
    rest = np.concatenate([np.cumsum(ends[::-1], axis=0)[::-1], np.zeros((1, 2), np.int64)])
    score = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), DIMENSIONS_AT_ONCE):
        read = order[start:start + DIMENSIONS_AT_ONCE]
        score = score + anchor[read] @ columns[np.ix_(read, rows)]
        low, high = score[:, None].T + rest[start + len(read)][:, None]
        possible = np.zeros(len(rows), bool)
        for least, largest in windows:
            certain = low[(low >= least) & (high <= largest)]
            if len(certain) > most:
                least = np.partition(certain, -most)[-most]
            possible |= (high >= least) & (low <= largest)
        rows, score = rows[possible], score[possible]
    for least, largest in windows:
        inside = np.flatnonzero((score >= least) & (score <= largest))
        first = inside[np.lexsort((ids[rows[inside]], -score[inside]))[:most]]
        yield ids[rows[first]], score[first]


def _scan(vectors: DataFrame, anchors: pa.Table, windows: dict[int, list[tuple[int, int]]], alike: bool,
          most: int) -> DataFrame:
    """The first ``most`` vectors in each window of each anchor, among those of its label or of all others."""
    shared = vectors.sparkSession.sparkContext.broadcast((
        anchors["id"].to_pylist(), anchors["label"].to_pylist(), np.array(anchors["vector"].to_pylist(), np.int64), windows))

    def scan(batches):
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), np.array(batch["label"].to_pylist())
            columns = np.ascontiguousarray(batch["vector"].flatten().to_numpy().reshape(len(ids), -1).T)
            found = [np.zeros((4, 0), np.int64)]
            for key, label, anchor in zip(*shared.value[:3]) if len(ids) else []:
                rows = np.flatnonzero((labels == label) & (ids != key) if alike else labels != label)
                for i, (near, score) in enumerate(first_in_windows(columns, ids, rows, anchor, shared.value[3].get(key, []), most)):
                    found.append(np.stack([np.full(len(near), key), np.full(len(near), i), near, score]))
            yield pa.record_batch(list(np.concatenate(found, axis=1)), ["anchor", "window", "id", "score"])

    found = vectors.mapInArrow(scan, "anchor long, window long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def _first(vectors: DataFrame, anchors: pa.Table, windows: dict[int, list[tuple[int, int]]], alike: bool,
           most: int) -> DataFrame:
    """As ``_scan``, after a first look at a small share of the vectors.

    It gives each window a least score that its first ``most`` reach, so that the tasks of the scan return few
    others.
    """
    share = vectors.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_LOOK)) == 0)
    reached = {(r.anchor, r.window): r.score for r in _scan(share, anchors, windows, alike, most).where(F.col("place") == most).collect()}
    return _scan(vectors, anchors, {key: [(reached.get((key, i), least), largest) for i, (least, largest) in enumerate(own)]
                                    for key, own in windows.items()}, alike, most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the negatives that score nearly as high.

    A score is the inner product of two vectors whose components are multiplied by
    ``scale`` and rounded down; among equal scores, smaller keys come first.  An anchor's
    positives are its first ``positives`` other vectors of its label.  Negatives have another label and a
    score between ``least_percent`` and ``most_percent`` of the positive's; the first
    ``negatives`` are returned.  Columns: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, and the
    scores ``positive_score`` and ``negative_score``.

    Rows without a key, label or vector, or with a component that is null, not finite or too
    large for 64-bit scores, take no part.  Shorter vectors count as if they ended in zeros.  Of rows that share a
    key, the one with the smallest label, then vector, counts.  Anchors are handled
    a bounded number at a time, each time in two passes over all vectors.
    """
    spark = vectors.sparkSession
    usable = lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", usable)).groupBy("id").agg(
        F.min(F.struct("label", F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
                       "anchor")).alias("row")).select("id", "row.*")
    rows = truncate_lineage(spark, rows, "vectors")
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))))
    anchors = rows.where("anchor")
    parts = math.ceil(anchors.count() / ANCHORS_AT_ONCE) if size else 0
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                                       "negative_score long")
    for part in range(parts):
        sought = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        near = _first(rows, sought, {i: [ANY] for i in sought["id"].to_pylist()}, True, positives).select(
            "anchor", (F.col("place") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        near = truncate_lineage(spark, near, "positives")
        windows: dict[int, list[tuple[int, int]]] = {}
        for key, score in zip(*(c.to_pylist() for c in near.orderBy("anchor", "window").select("anchor", "positive_score").toArrow().columns)):
            windows.setdefault(key, []).append((-(-least_percent * score // 100), most_percent * score // 100))
        found = _first(rows, sought, windows, False, negatives)
        result = result.union(truncate_lineage(spark, found.join(near, ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", F.col("place").cast("int").alias("rank"),
            F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "negatives"))
    return result
