"""Conversation prefix trie: which openings conversations share, and what sharing them saves.

Conversations are sorted by their turns, so those that start alike stand together.  A
sparse table holds the least number of turns shared by neighbours over every stretch of
1, 2, 4, ... conversations.  With it, each prefix finds the first and the last
conversation that start with it by two binary searches of its own; all figures of its node are then
differences of running totals.

The sorted conversations are cut into blocks that are handled in parallel.  A prefix that
goes on in a neighbouring block is put together from its parts, one row for each block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.session import truncate_lineage

BLOCK_TURNS = 1_000_000  # turns in a block at most, about
FIGURES = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends string, node binary, parent binary, block long")


def sparse_minima(values: np.ndarray) -> list[np.ndarray]:
    """Row k has the least of every 2^k successive values."""
    table = [values]
    while 2 << (len(table) - 1) <= len(values):
        half = 1 << (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def last_sharing(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The last conversation after each ``at`` up to which all neighbours share ``depth`` turns."""
    at, end = at.copy(), len(table[0])
    for k in reversed(range(len(table))):
        go = np.flatnonzero(at + (1 << k) < end)
        go = go[table[k][at[go] + 1] >= depth[go]]
        at[go] += 1 << k
    return at


def first_sharing(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """The first conversation before each ``at`` from which on all neighbours share ``depth`` turns."""
    at = at.copy()
    for k in reversed(range(len(table))):
        go = np.flatnonzero(at >= 1 << k)
        go = go[table[k][at[go] - (1 << k) + 1] >= depth[go]]
        at[go] -= 1 << k
    return at


def _prefix_names(turns: bytes, depth: int) -> list[bytes]:
    """A name for each prefix of up to ``depth`` turns, the same wherever it occurs."""
    names, whole = [], hashlib.blake2b(digest_size=16)
    for i in range(depth + 1):
        names.append(whole.copy().digest())
        whole.update(turns[16 * i:16 * i + 16])
    return names


def block_nodes(block: pa.Table) -> pa.Table:
    """The nodes of one block of sorted conversations; those that reach beyond it have a name."""
    block = block.sort_by("place").combine_chunks()
    ids, size = block["conv_id"].to_numpy(), block["turns"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    n, start = len(ids), np.concatenate([[0], np.cumsum(size)])
    turns = b"".join(block["turns"].combine_chunks().flatten().to_pylist())
    digest = np.frombuffer(turns, np.uint64).reshape(-1, 2)
    chars = np.concatenate([[0], np.cumsum(block["chars"].combine_chunks().flatten().to_numpy())]).astype(np.int64)
    before, after = block["before"][0].as_py(), block["after"][0].as_py()

    # turns that each conversation shares with the one before it
    both = np.minimum(size[1:], size[:-1])
    which = np.repeat(np.arange(n - 1), both)
    step = np.arange(len(which)) - np.repeat(np.cumsum(both) - both, both)
    differs = (digest[start[which + 1] + step] != digest[start[which] + step]).any(axis=1)
    shared = np.concatenate([[-1], both])
    np.minimum.at(shared, which[differs] + 1, step[differs])
    table, least_id = sparse_minima(shared), sparse_minima(ids)

    # one node for each prefix that the conversation before does not have
    count = size - shared
    first = np.cumsum(count) - count
    at = np.repeat(np.arange(n), count)
    depth = np.arange(len(at)) - first[at] + shared[at] + 1
    last = last_sharing(table, at, depth)
    above = first_sharing(table, at, depth - 1)
    parent = np.where(depth > 0, first[above] + depth - 1 - shared[above] - 1, -1)
    members = last - at + 1
    k = np.frexp(members)[1] - 1
    smallest = np.zeros(len(at), np.int64)
    for level, values in enumerate(least_id):
        own = np.flatnonzero(k == level)
        smallest[own] = np.minimum(values[at[own]], values[last[own] - (1 << level) + 1])

    # from here on the first conversation shares turns with the block before
    shared[0] = before
    text = lambda conv, turns: chars[start[conv] + np.maximum(turns, 0)] - chars[start[conv]]
    between = lambda values: (total := np.concatenate([[0], np.cumsum(values)]))[last + 1] - total[at]
    everyone = np.arange(n)
    own_text = text(everyone, size)
    new_text = own_text - text(everyone, shared)
    said = between(own_text) - members * text(at, depth - 1)
    said_once = between(new_text) - text(at, np.maximum(depth - 1, shared[at])) + text(at, shared[at])
    is_new = (at > 0) | (depth > before)
    children = np.bincount(parent[is_new & (depth > 0)], minlength=len(at))
    leaves = between(np.concatenate([shared[1:], [after]]) < size)
    reaches_out = ~is_new | ((last == n - 1) & (depth <= after))

    # conversations that end at a node stand first among its members, in the order of their ids
    run = np.flatnonzero(count > 0)
    stop = np.append(run[1:], n)
    ends = np.full(len(at), "", object)
    for a, b in zip(run, stop):
        ends[first[a] + count[a] - 1] = ",".join(map(str, ids[a:b].tolist()))
    ends = [x if open_ else hashlib.sha256(x.encode()).hexdigest() for x, open_ in zip(ends, reaches_out)]
    names = np.full(len(at), None, object)
    for i in set(at[reaches_out].tolist()):
        own = np.flatnonzero(reaches_out & (at == i))
        found = _prefix_names(turns[16 * start[i]:16 * start[i + 1]], int(depth[own].max()))
        for j in own:
            names[j] = found[depth[j]]
    upper = np.where(parent >= 0, names[parent], None)
    known = [None if p < 0 or name is not None else int(smallest[p]) for p, name in zip(parent, upper)]
    return pa.table([smallest, depth, pa.array(known, pa.int64()), members, children, leaves, said - said_once, pa.array(ends, pa.string()),
                     pa.array(names, pa.binary()), pa.array(upper, pa.binary()), np.full(len(at), block["block"][0].as_py())],
                    [x.split()[0] for x in NODE.split(", ")])


def _hash_joined(batches):
    """SHA-256 of the texts of each node, comma-joined in the order in which they come, one at a time."""
    node, whole = None, None
    for batch in batches:
        done = []
        for name, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if name != node:
                done += [(node, whole.hexdigest())] if whole else []
                node, whole = name, hashlib.sha256()
            else:
                whole.update(b",")
            whole.update(text.encode())
        yield pa.record_batch([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends"])
    if whole:
        yield pa.record_batch([pa.array([node], pa.binary()), pa.array([whole.hexdigest()])], ["node", "ends"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, blocks: int | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has one row a turn: ``conv_id``, ``turn``, ``role`` and ``text``.  ``conversations`` names further
    ``conv_id`` that may have no turn.  Turns stand in the order of ``turn``, null first; those with equal numbers in
    an order that depends on their content alone.  A null role or text is empty; rows
    without ``conv_id`` belong to no conversation; no conversations give no rows.

    A node's members are the conversations that start with its ``depth`` turns.  ``conv_id`` is the smallest of
    them, ``parent_conv_id`` that of the node one turn up (null at the root), ``n_convs`` their number,
    ``n_children`` and ``n_leaves`` count the nodes just below and the childless ones in the subtree, itself included,
    and ``saved_tokens`` the characters that need not be read again when each node of the subtree is
    read once instead of once for each member.  ``ends_sha256`` is a checksum of the ids of the members that end at the node,
    ascending and comma-joined.

    Of each turn only a digest and its length are gathered and sorted.  ``blocks`` defaults
    to the number of shuffle partitions, or more for blocks of bounded size.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("chars")).alias("item"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["item"].dataType)))
    gathered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("item")).alias("items")).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("items.digest").alias("turns"), F.col("items.chars").alias("chars"))
    gathered = truncate_lineage(spark, gathered, "conversations")
    total = gathered.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    blocks = blocks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_TURNS))
    ordered = gathered.repartitionByRange(blocks, "turns", "conv_id").sortWithinPartitions("turns", "conv_id").select(
        F.spark_partition_id().cast("long").alias("block"), F.monotonically_increasing_id().alias("place"), "*")
    ordered = truncate_lineage(spark, ordered, "sorted-conversations")

    # how many turns are shared across each border of two blocks
    edges = ordered.groupBy("block").agg(F.min_by("turns", "place").alias("head"), F.max_by("turns", "place").alias("tail"))
    order = Window.orderBy("block")  # a row for each block
    same = F.zip_with("tail", F.lead("head").over(order), lambda a, b: a.eqNullSafe(b))
    unlike = F.array_position(same, False)
    edges = edges.withColumn("after", F.coalesce(F.when(unlike == 0, F.size("tail")).otherwise(unlike - 1), F.lit(-1)).cast("long"))
    edges = edges.select("block", F.lag("after", 1, -1).over(order).alias("before"), "after")
    nodes = truncate_lineage(spark, ordered.join(edges, "block").groupBy("block").applyInArrow(block_nodes, NODE), "nodes")

    parts = nodes.where("node is not null")
    ends = parts.where("ends != ''").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    ends = ends.mapInArrow(_hash_joined, "node binary, ends string")
    joined = parts.groupBy("node").agg(*(F.min(c).alias(c) for c in ("conv_id", "depth", "parent")), *(F.sum(c).alias(c) for c in FIGURES))
    joined = truncate_lineage(spark, joined.join(ends, "node", "left").withColumn("ends", F.coalesce("ends", F.sha2(F.lit(""), 256))),
                              "joined-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, F.col("ends").alias("ends_sha256")]
    inner = nodes.where("node is null")
    outer = inner.where("parent is not null").drop("parent_conv_id").unionByName(joined, allowMissingColumns=True)
    parents = joined.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent is null").select(columns).union(outer.join(parents, "parent", "left").select(columns))
