"""Quality selection by importance resampling.

Two generative models over hashed word n-grams, one of trusted target texts and one
of the whole raw corpus, give each document a log importance weight: how much more
likely the target model is to write it.  Adding Gumbel noise to the log weights and
taking the k largest draws k documents without replacement in proportion to their
weights.

Words and runs of signs are tokens; an immediate repetition counts as one and the same
bigram whatever the token, so stammering texts look alike in every language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.text_arrays import LOWER, NOT_SPACE, WORD, mixed, pieces, run_hashes, runs, sums_between
from regiolens.session import truncate_lineage

LEAST_BITS = 14
_KINDS = np.where(WORD, 1, np.where(NOT_SPACE, 2, 0)).astype(np.uint8)
_REPEATED = np.uint64(1)
_MEAN = "log_weight / greatest(2 * n_tokens - 1, 1)"  # per n-gram


def _grams(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all tokens, of all neighbouring pairs, and the offsets of each text's tokens."""
    data = LOWER[data]
    starts, ends, at = runs(_KINDS[data], offsets)
    tokens = run_hashes(data, starts, ends)
    pairs = np.where(tokens[1:] == tokens[:-1], _REPEATED, tokens[:-1] * np.uint64(3) + tokens[1:])
    return *((mixed(x) >> np.uint64(64 - bits)).astype(np.int32) for x in (tokens, pairs)), at


@dataclass
class ImportanceModel:
    log_ratio: np.ndarray  # one per bucket: tokens, then pairs
    bits: int  # binary digits of a bucket's number
    least_mean: float = 0.0  # the lowest mean log ratio per n-gram of texts that count as like the target


def bucket_bits(documents: DataFrame, text: str = "text") -> int:
    """Binary digits that number the buckets: their count grows with the square root of the corpus, as vocabularies do."""
    size = documents.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    return max(LEAST_BITS, math.ceil((math.log2(size or 1) + 1) / 2))


def _counts(texts: DataFrame, text: str, bits: int) -> DataFrame:
    """How often each bucket occurs in all texts."""

    def count(batches):
        table = np.zeros(2 << bits, np.int64)
        for batch in batches:
            for _, data, offsets in pieces(batch.column(0)):
                tokens, pairs, at = _grams(data, offsets, bits)
                if len(tokens):
                    across = at[(at > 0) & (at < len(tokens))] - 1  # pairs that span two texts
                    np.add.at(table, tokens, 1)
                    np.add.at(table[1 << bits:], np.delete(pairs, np.unique(across)), 1)
        at = np.flatnonzero(table)
        yield pa.record_batch([pa.array(at.astype(np.int32)), pa.array(table[at])], ["bucket", "n"])

    return texts.select(F.col(text).cast("string")).mapInArrow(count, "bucket int, n long")


def train(documents: DataFrame, target: DataFrame, text: str = "text", smoothing: float = 1 << 14) -> ImportanceModel:
    """Count n-grams over all of ``documents`` and four fifths of ``target``; null texts add nothing.

    The target model is smoothed with ``smoothing`` n-grams drawn from the corpus.  The other fifth of the target,
    chosen by a hash of the text, shows how low texts of its kind score that the model has not seen: ``least_mean``
    lies two standard deviations below all but a thousandth of them, and not above 0, where both models explain a
    text alike.  Without such texts no text counts as unlike the target.  Without any n-gram on one side every text gets the weight 1.
    """
    bits = bucket_bits(documents, text)
    unseen = F.pmod(F.xxhash64(F.col(text)), F.lit(5)) == 0
    counts = _counts(documents, text, bits).select("bucket", F.col("n").alias("raw"), F.lit(0).alias("own")).union(
        _counts(target.where(~unseen), text, bits).select("bucket", F.lit(0), "n"))
    counts = counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("own").alias("own")).toArrow()
    table = np.zeros((2, 2 << bits))
    for side, name in zip(table, ("raw", "own")):
        side[counts["bucket"].to_numpy()] = counts[name].to_numpy()
    ratio = np.zeros(2 << bits)
    for part in (slice(0, 1 << bits), slice(1 << bits, None)):
        raw, own = table[:, part]
        if raw.any() and own.any():
            raw = raw / raw.sum()
            own = (own + smoothing * raw) / (own.sum() + smoothing)
            seen = raw > 0
            ratio[part][seen] = np.log(own[seen] / raw[seen])
    model = ImportanceModel(ratio.astype(np.float32), bits)
    lowest = log_weights(target.where(unseen).select(F.lit(0).alias("key"), F.col(text).alias("text")), model, "key").agg(
        F.percentile_approx(F.expr(_MEAN), 0.001) - 2 * F.stddev_pop(F.expr(_MEAN))).first()[0]
    return replace(model, least_mean=-math.inf if lowest is None else min(lowest, 0.0))


def log_weights(documents: DataFrame, model: ImportanceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the key, ``n_tokens`` and ``log_weight``, 0 for a text without tokens."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def weigh(batches):
        ratio, bits = shared.value.log_ratio, shared.value.bits
        for batch in batches:
            sizes, weights = [], []
            for _, data, offsets in pieces(batch.column(1)):
                tokens, pairs, at = _grams(data, offsets, bits)
                sizes.append(np.diff(at))
                weights.append(sums_between(ratio[tokens], at[:-1], at[1:]) + sums_between(
                    ratio[pairs + (1 << bits)], np.minimum(at[:-1], len(pairs)), np.maximum(at[1:] - 1, 0)))
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                                   pa.array(np.concatenate(weights) if weights else [], pa.float64())],
                                  [key, "n_tokens", "log_weight"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        weigh, f"`{key}` {kind}, n_tokens long, log_weight double")


def _kth_largest(values: DataFrame, k: int) -> int:
    """The k-th largest of the column ``value`` of 32-bit numbers, from two histograms of 65,536 bins."""
    known = 0
    for shift in (16, 0):
        bins = (values.where(F.shiftrightunsigned("value", shift + 16) == known) if shift == 0 else values)
        counted = bins.groupBy(F.shiftrightunsigned("value", shift).alias("bin")).agg(F.count("*").alias("n")).collect()
        for row in sorted(counted, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                known = row["bin"]
                break
            k -= row["n"]
    return known


def resample(documents: DataFrame, model: ImportanceModel, key: str = "doc_id", text: str = "text", keep: int | None = None,
             length: int = 200, least_mean: float | None = None, seed: int = 0) -> DataFrame:
    """Mark ``keep`` documents, drawn without replacement in proportion to their importance weights.

    Log weights are scaled to texts of ``length`` n-grams, so long texts are neither
    favoured nor spurned.  Without ``keep``, as many are drawn as have a mean log ratio
    per n-gram of at least ``least_mean``, by default the model's own: texts that score like
    the target's.

    Returns the key, ``log_weight``, ``draw`` (with noise that depends on key and seed)
    and ``kept``.  Null and empty texts have the log weight 0.  Rows whose draw equals
    the last one kept, such as repeated rows, are kept too.
    """
    weights = log_weights(documents, model, key, text)
    least_mean = model.least_mean if least_mean is None else least_mean
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) + 0.5) / float(1 << 53)
    drawn = weights.withColumn("mean", F.expr(_MEAN)).select(
        key, (F.col("mean") * length).alias("log_weight"), (F.col("mean") >= least_mean).alias("alike"),
        (F.col("mean") * length - F.log(-F.log(uniform))).alias("draw"))
    # 18 binary digits after the point and 14 before it
    value = F.least(F.greatest((F.col("draw") + 8192) * (1 << 18), F.lit(0.0)), F.lit(2.0 ** 32 - 1)).cast("long")
    drawn = truncate_lineage(documents.sparkSession, drawn.withColumn("value", value), "draws")
    if keep is None:
        keep = drawn.where("alike").count()
    least = _kth_largest(drawn, keep) if keep else 1 << 32
    return drawn.select(key, "log_weight", "draw", (F.col("value") >= least).alias("kept"))
