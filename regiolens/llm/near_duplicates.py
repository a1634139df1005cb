"""Near-duplicate documents by MinHash with tensored banding.

Documents are compared as sets of word shingles.  Two small collections of keys
are computed, each key from a few minhashes, and every pair of one key from each
collection is the key of one hash table.  So m * m tables cost 2 * m keys, about
the square root of the minhashes that separate tables need.

Documents that share a table key fall into one candidate group, in which those that
share one are compared on full sets.  Equal sets are merged first, sets already known to be
connected are not compared again, and groups too large for one task are split into
blocks that meet pairwise.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.components import connected_components
from regiolens.llm.text_arrays import LOWER, NOT_SPACE, mixed, pieces, run_hashes, runs, window_hashes
from regiolens.session import truncate_lineage

HASHES_PER_KEY = 3
MISSED = 0.001  # share of pairs right at the threshold that share no table key
BLOCK_SHINGLES = 2_000_000  # sets of one comparison block: 16 MB
BLOCK_SETS = 500


def _shingle_sets(column: pa.Array, size: int):
    """Yield the sorted distinct shingle hashes of each text."""
    for _, data, offsets in pieces(column):
        data = LOWER[data]
        starts, ends, at = runs(NOT_SPACE[data], offsets)
        words = run_hashes(data, starts, ends)
        shingles = window_hashes(words, size)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            if last - first >= size:
                yield np.unique(shingles[first:last - size + 1])
            elif last > first:
                yield window_hashes(words[first:last], last - first)
            else:
                yield words[:0]


def collection_size(percent: int) -> int:
    """Keys in each collection, so that at most MISSED of the pairs at the threshold are lost."""
    if percent >= 100:
        return 1
    return math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** HASHES_PER_KEY))


def _sketches(documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit hash of the set, and both collections of keys."""
    keys = 2 * collection_size(percent)
    salts = mixed(np.arange(1, keys * HASHES_PER_KEY + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches):
        for batch in batches:
            sizes, names, bands = [], [], []
            for shingles in _shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                if not len(shingles):
                    names.append(None)
                    bands.append(None)
                    continue
                names.append(np.array([shingles.sum(), mixed(shingles ^ salts[0]).sum()], np.uint64).tobytes())
                least = np.empty(len(salts), np.uint64)
                for i in range(0, len(shingles), 4096):
                    part = (shingles[i:i + 4096, None] * salts).min(axis=0)
                    least = np.minimum(least, part) if i else part
                bands.append(window_hashes(mixed(least + salts), HASHES_PER_KEY)[::HASHES_PER_KEY].view(np.int64))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                                   pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_hash", "bands"])

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(
        sketch, "id long, n_shingles long, set_hash binary, bands array<long>")


def _linked(ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, bands: np.ndarray, percent: int):
    """Edges that connect all sets similar enough; sides: the block each set is from.

    Sets of one block are compared with each other only when there is one block, and any two
    only when they have a key of each collection in common.
    """
    lengths = np.array([len(x) for x in sets])
    order = np.argsort(lengths, kind="stable")
    ids, lengths, sides, sets, bands = ids[order], lengths[order], sides[order], [sets[i] for i in order], bands[order]
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    half = bands.shape[1] // 2
    root, marked, across = np.arange(len(ids)), np.zeros(len(values), bool), sides.min() != sides.max()
    for i in range(len(ids) - 1):
        end = np.searchsorted(lengths, lengths[i] * 100 // percent, "right")
        other = np.flatnonzero(root[i + 1:end] != root[i]) + i + 1
        if across:
            other = other[sides[other] != sides[i]]
        same = bands[other] == bands[i]
        other = other[same[:, :half].any(axis=1) & same[:, half:].any(axis=1)]
        if not len(other):
            continue
        own = codes[starts[i]:starts[i + 1]]
        marked[own] = True
        if len(other) * 20 > end - i:
            shared = np.add.reduceat(marked[codes[starts[i + 1]:starts[end]]], starts[i + 1:end] - starts[i + 1],
                                     dtype=np.int64)[other - i - 1]
        else:
            shared = np.array([np.count_nonzero(marked[codes[starts[j]:starts[j + 1]]]) for j in other])
        marked[own] = False
        similar = other[100 * shared >= percent * (lengths[i] + lengths[other] - shared)]
        if len(similar):
            joined, first = np.unique(root[similar], return_index=True)
            yield from ((int(ids[i]), int(ids[j])) for j in similar[first])
            root[np.isin(root, joined)] = root[i]


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5,
                          percent: int = 80) -> DataFrame:
    """Label every document with its group of near-duplicates.

    Words are separated by ASCII white space and A-Z count as a-z.  Documents are
    linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a shorter text is one shingle.

    Returns per row: the key, ``n_shingles``, ``component_id`` (the smallest key
    reachable over links) and ``kept`` (whether that is the row itself).  Null and
    wordless texts are linked with nothing.  Rows without a key are kept and have
    no component.  Rows that repeat a key are labelled each, as one document.
    """
    spark = documents.sparkSession
    sketches = truncate_lineage(spark, _sketches(documents, key, text, shingle_words, percent), "sketches")
    filled = sketches.where("id is not null and set_hash is not null")
    sets = truncate_lineage(spark, filled.groupBy("set_hash").agg(
        F.min("id").alias("set_id"), F.max("n_shingles").alias("n_shingles"), F.max("bands").alias("bands")), "sets")

    half = collection_size(percent)
    tables = F.expr(f"flatten(transform(slice(bands, 1, {half}), (x, i) -> "
                    f"transform(slice(bands, {half + 1}, {half}), (y, j) -> xxhash64(i, j, x, y))))")
    # a set has a hundred table keys or so: spread the few files of sets before they grow
    spread = sets.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "set_id")
    members = spread.select("set_id", F.explode(tables).alias("table_key"))
    shared = members.groupBy("table_key").agg(F.min("set_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(members.join(shared, "table_key").select(
        F.col("set_id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("component", "candidate_group")

    sized = truncate_lineage(spark, candidates.join(sets.select(F.col("set_id").alias("node"), "n_shingles", "bands"), "node"),
                             "candidates")
    blocks = sized.groupBy("candidate_group").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    placed = (sized.join(blocks, "candidate_group")
              .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("node", "candidate_group", "block", "bands", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))

    def shingled(batches):
        for batch in batches:
            found = [x.view(np.int64) for x in _shingle_sets(batch.column(1), shingle_words)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    chosen = (documents.select(F.col(key).cast("long").alias("node"), F.col(text).cast("string").alias("text"))
              .join(sized.select("node"), "node", "left_semi")
              .mapInArrow(shingled, "node long, shingles array<long>"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        lists = group["shingles"].chunk(0) if group["shingles"].num_chunks else pa.array([], pa.list_(pa.int64()))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        flat = lists.flatten().to_numpy(zero_copy_only=False)
        edges = list(_linked(group["node"].to_numpy(), [flat[i:j] for i, j in zip(ends[:-1], ends[1:])],
                             group["block"].to_numpy(), np.array(group["bands"].to_pylist(), np.int64), percent))
        return pa.table({"a": pa.array([x for x, _ in edges], pa.int64()), "b": pa.array([x for _, x in edges], pa.int64())})

    links = (placed.join(chosen, "node").groupBy("candidate_group", "low", "high")
             .applyInArrow(compare, "a long, b long"))
    groups = connected_components(links)
    labelled = sets.join(groups, sets.set_id == groups.node, "left").select(
        "set_hash", F.coalesce("component", "set_id").alias("component_id"))
    result = sketches.join(labelled, "set_hash", "left").withColumn(
        "component_id", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")))
    return result.select(F.col("id").alias(key), "n_shingles", "component_id",
                         F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
