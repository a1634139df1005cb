"""Toxicity by multiple-instance learning.

Labels exist for documents, but it is single sentences that offend.  The model
scores sentences, and a document is toxic unless all of its sentences are
harmless: p = 1 - prod(1 - sentence score), the noisy-or.  Fitting this to the
document labels teaches the sentence scores, which then locate the offence.

A sentence is described by the hashed five-byte windows of its lower-cased words,
so inflected and compounded forms of a word share most of their features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.text_arrays import LOWER, WORD, pieces, sums_between
from regiolens.session import truncate_lineage

WINDOW = 5
BITS = 20
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
_FOLDED = np.where(WORD, LOWER, 0).astype(np.uint64)


@dataclass
class ToxicityModel:
    bias: float
    weights: np.ndarray  # one per bucket


def _sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the sentences that hold a word, and the offsets of the texts' sentences."""
    cuts = np.unique(np.concatenate([offsets, np.flatnonzero(_ENDS[data]) + 1]))
    starts, ends = cuts[:-1], cuts[1:]
    worded = sums_between(WORD[data], starts, ends) > 0
    starts, ends = starts[worded], ends[worded]
    return starts, ends, np.searchsorted(starts, offsets)


def _features(data: np.ndarray) -> np.ndarray:
    """The bucket of the window that starts at each byte."""
    letters = np.concatenate([_FOLDED[data], np.zeros(WINDOW, np.uint64)])
    total = np.zeros(len(data), np.uint64)
    for k in range(WINDOW):
        total = (total << np.uint64(8)) | letters[k:k + len(data)]
    return (total * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)).astype(np.int32)


def _training_sample(documents: DataFrame, labels: DataFrame, key: str, text: str, label: str, most: int) -> DataFrame:
    """Up to ``most`` documents of each label, picked by a hash of the key, with weights that undo the choice."""
    known = labels.where(f"`{key}` is not null and `{label}` in (0, 1)").groupBy(key).agg(
        F.max(label).cast("int").alias("label"))
    totals = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    chosen = None
    for value, total in totals.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(most)
        part = part.withColumn("weight", F.lit(total / min(total, most)))
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        chosen = known.withColumn("weight", F.lit(1.0))
    return documents.select(key, F.col(text).cast("string").alias("text")).join(F.broadcast(chosen), key).select(
        "text", "label", "weight")


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          max_per_label: int = 6000, max_features: int = 1000, steps: int = 250) -> ToxicityModel:
    """Fit on the rows of ``documents`` that ``labels`` marks 0 or 1; other labels are ignored.

    The fit uses at most ``max_per_label`` documents of each label, chosen by a hash,
    and the ``max_features`` windows that tell the labels apart best.  Without
    any label every score is 0.
    """
    spark = documents.sparkSession
    sample = truncate_lineage(spark, _training_sample(documents, labels, key, text, label, max_per_label)
                              .dropDuplicates(["text", "label"]), "toxicity-sample")

    def presence(batches):
        seen = np.zeros((2, 1 << BITS), np.int64)
        rows = np.zeros(2, np.int64)
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for row, data, offsets in pieces(batch.column(0)):
                features = _features(data)
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    seen[marks[row + i], np.unique(features[start:end])] += 1
                    rows[marks[row + i]] += 1
        at = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch([pa.array(np.append(at, -1).astype(np.int32)), pa.array(np.append(seen[0, at], rows[0])),
                               pa.array(np.append(seen[1, at], rows[1]))], ["bucket", "harmless", "toxic"])

    counts = truncate_lineage(spark, sample.select("text", "label").mapInArrow(
        presence, "bucket int, harmless long, toxic long").groupBy("bucket").agg(
        F.sum("harmless").alias("harmless"), F.sum("toxic").alias("toxic")), "toxicity-counts")
    rows = counts.where("bucket = -1").first()
    if rows is None or rows["harmless"] + rows["toxic"] == 0:
        return ToxicityModel(-np.inf, np.zeros(1 << BITS, np.float32))
    share = rows["toxic"] / (rows["harmless"] + rows["toxic"])
    expected = (F.col("harmless") + F.col("toxic")) * share
    surprise = (F.col("toxic") - expected) ** 2 / (expected + 1)
    best = (counts.where("bucket >= 0").withColumn("surprise", surprise).where("surprise > 6")
            .orderBy(F.desc("surprise"), "bucket").limit(max_features).select("bucket").toArrow())
    chosen = np.sort(best["bucket"].to_numpy())

    def hits(batches):
        place = np.full(1 << BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        for batch in batches:
            out = []
            for _, data, offsets in pieces(batch.column(0)):
                starts, ends, at = _sentences(data, offsets)
                found = place[_features(data)]
                where = np.flatnonzero(found >= 0)
                sentence = np.searchsorted(starts, where, "right") - 1
                for first, last in zip(at[:-1], at[1:]):
                    inside = slice(*np.searchsorted(sentence, [first, last]))
                    out.append((int(last - first), (sentence[inside] - first).astype(np.int32), found[where[inside]]))
            yield pa.record_batch([batch.column(1), batch.column(2), pa.array([x[0] for x in out], pa.int32()),
                                   pa.array([x[1] for x in out], pa.list_(pa.int32())),
                                   pa.array([x[2] for x in out], pa.list_(pa.int32()))],
                                  ["label", "weight", "sentences", "sentence", "feature"])

    table = sample.mapInArrow(hits, "label int, weight double, sentences int, sentence array<int>, feature array<int>").toArrow()
    bias, fitted = _fit(table, len(chosen), steps)
    weights = np.zeros(1 << BITS, np.float32)
    weights[chosen] = fitted
    return ToxicityModel(bias, weights)


def _fit(table: pa.Table, features: int, steps: int) -> tuple[float, np.ndarray]:
    """Minimise the negative log likelihood of the noisy-or with Adam over all rows at once."""
    label, weight = table["label"].to_numpy() == 1, table["weight"].to_numpy()
    sentences = table["sentences"].to_numpy().astype(np.int64)
    sentence = table["sentence"].combine_chunks()
    document = np.repeat(np.arange(len(label)), pc.list_value_length(sentence).to_numpy(zero_copy_only=False))
    feature = table["feature"].combine_chunks().flatten().to_numpy().astype(np.int64)
    first = np.cumsum(sentences) - sentences
    active, row = np.unique(first[document] + sentence.flatten().to_numpy(), return_inverse=True)
    owner = np.searchsorted(first, active, "right") - 1 if len(active) else active
    idle = sentences - np.bincount(owner, minlength=len(label))
    theta, total = np.zeros(features + 1), weight.sum()
    theta[-1] = -5.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(row, theta[feature], minlength=len(active))
        harm = np.logaddexp(0, z)
        amount = np.bincount(owner, harm, minlength=len(label)) + idle * np.logaddexp(0, theta[-1])
        slope = weight * np.where(label, -1 / np.maximum(np.expm1(np.minimum(amount, 500)), 1e-6), 1.0)
        pull = slope[owner] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(feature, pull[row], minlength=features),
                             pull.sum() + (slope * idle).sum() / (1 + np.exp(-theta[-1]))) / total
        gradient[:-1] += 1e-5 * theta[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        theta -= 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return float(theta[-1]), theta[:-1]


def predict(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
            threshold: float = 0.3) -> DataFrame:
    """One row per document: key, ``score``, ``predicted`` and the sentences that offend.

    ``offending`` lists start and length (in characters) and score of each sentence
    that reaches the threshold alone.  A text without words scores 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        for batch in batches:
            scores, found = [], []
            for _, data, offsets in pieces(batch.column(1)):
                starts, ends, at = _sentences(data, offsets)
                z = m.bias + sums_between(m.weights[_features(data)], starts, ends)
                harm = np.logaddexp(0, z)
                scores.append(-np.expm1(-sums_between(harm, at[:-1], at[1:])))
                spans = [[] for _ in scores[-1]]
                own = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                for i in np.flatnonzero(own >= threshold):
                    row = int(np.searchsorted(at, i, "right")) - 1
                    before, inside = (np.count_nonzero((data[a:b] & 0xC0) != 0x80)
                                      for a, b in ((offsets[row], starts[i]), (starts[i], ends[i])))
                    spans[row].append({"start": before, "length": inside, "score": float(own[i])})
                found += spans
            scores = np.clip(np.concatenate(scores), 0, 1) if scores else np.zeros(0)
            yield pa.record_batch([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32)),
                                   pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                                                       ("score", pa.float64())])))],
                                  [key, "score", "predicted", "offending"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        score, f"`{key}` {kind}, score double, predicted int, "
               "offending array<struct<start: long, length: long, score: double>>")
