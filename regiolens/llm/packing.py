"""Pack tokenised documents into training sequences of fixed length.

Documents are cut into full sequences and one remainder.  Remainders are packed
by their length histogram alone: lengths are placed from the longest to the
shortest, each into the pack that is shortest so far, for all equal packs at
once.  The histogram and the packing patterns have at most one entry or so for
each length, whatever the number of documents.  Patterns are then joined back to
the pieces by the rank of a piece among those of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiolens.llm.tokens import WordTokenizer
from regiolens.session import truncate_lineage


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """(number of packs, lengths in each) so that every length is used as often as it occurs."""
    packs: list[tuple[int, int, int, list[int]]] = []  # filled, tie-breaker, count, lengths
    full, serial = [], 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                filled, _, count, lengths = heapq.heappop(packs)
                copies, used = 1, min(count, left)
                if used < count:
                    serial += 1
                    heapq.heappush(packs, (filled, serial, count - used, lengths))
            else:
                filled, lengths = 0, []
                copies = min(size // length, left)
                used = left // copies
            left -= used * copies
            filled, lengths = filled + copies * length, lengths + [length] * copies
            serial += 1
            if filled == size:
                full.append((used, lengths))
            else:
                heapq.heappush(packs, (filled, serial, used, lengths))
    return full + [(count, lengths) for _, _, count, lengths in sorted(packs)]


def tokenized_pieces(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048,
                     end_id: int = 1) -> DataFrame:
    """Cut each document's token ids, ``end_id`` last, into pieces of at most ``size``.

    ``tokenizer`` is a file that the driver can read; executors get its contents.  A
    null text is empty and gives one piece with ``end_id`` alone.
    """

    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encode = WordTokenizer(shared.value).encode
        for batch in batches:
            for row, ids, at in encode(batch.column(1), end_id):
                lengths = np.diff(at)
                per_row = -(-lengths // size)
                owner = np.repeat(np.arange(len(lengths)), per_row)
                start = (np.arange(len(owner)) - np.repeat(np.cumsum(per_row) - per_row, per_row)) * size
                length = np.minimum(size, lengths[owner] - start)
                first = (at[owner] + start).tolist()
                view = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(view[4 * i:4 * (i + n)]) for i, n in zip(first, length.tolist())]
                yield pa.record_batch([batch.column(0).take(pa.array(row + owner)), pa.array(start), pa.array(length),
                                       pa.array(sums, pa.int64()), pa.array(lengths[owner])],
                                      [key, "start", "length", "ids_crc32", "doc_tokens"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        cut, f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack(documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048,
         end_id: int = 1) -> DataFrame:
    """Assign every token of every document to a place in a sequence of at most ``size``.

    Returns one row per piece: the key, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` of its ids as little-endian 32-bit numbers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Repeated rows are
    packed each; an empty table gives no rows.
    """
    spark = documents.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = tokenized_pieces(documents, tokenizer, key, text, size, end_id)
    found = truncate_lineage(spark, found.withColumn("salt", F.pmod(F.xxhash64(key, "start"), F.lit(salts)).cast("int")),
                             "pieces")
    counts = found.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places, sequence = defaultdict(list), 0
    for count, lengths in packing_patterns(histogram, size):
        offset = 0
        for length in lengths:
            places[length].append((sequence, count, offset))
            offset += length
        sequence += count
    rows = []
    for length, own in places.items():
        rank = 0
        for first, count, offset in own:
            rows.append((length, rank, first, offset))
            rank += count
    table = spark.createDataFrame(rows, "length long, first_rank long, first_sequence long, offset long")
    table = table.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first_rank", "first_sequence", "offset"))).alias("places"))

    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy(key, "start")) - 1
    ranked = (found.withColumn("within", within).join(earlier, ["length", "salt"])
              .withColumn("rank", F.col("earlier") + F.col("within")).join(F.broadcast(table), "length"))
    place = F.expr("element_at(filter(places, p -> p.first_rank <= rank), -1)")
    return ranked.withColumn("place", place).select(
        key, "start", "length", "ids_crc32", "doc_tokens",
        (F.col("place.first_sequence") + F.col("rank") - F.col("place.first_rank")).alias("sequence_id"),
        F.col("place.offset").alias("offset"))
