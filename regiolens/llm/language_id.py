"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language in one distributed pass; the matrix of log
probabilities (languages x buckets) is small and broadcast.  Scoring adds up
matrix entries for the n-grams of each whole text.

Letters are folded to lower case and everything else counts as one separator, so
digits, markup and punctuation carry no weight of their own.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiolens.llm.text_arrays import code_points, pieces, sums_between

UNKNOWN = "und"
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


@dataclass
class LanguageModel:
    languages: list[str]
    log_prior: np.ndarray
    log_probability: np.ndarray  # languages x buckets
    sizes: tuple[int, ...]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 when it is no letter."""
    folded = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            folded[code] = ord(lower) if len(lower) == 1 else code
    return folded


def _characters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The folded letters of UTF-8 texts and the offsets of each text's characters."""
    codes, first = code_points(data)
    return _letters()[codes], np.searchsorted(first, offsets)


def _buckets(codes: np.ndarray, size: int, bits: int) -> np.ndarray:
    count = max(0, len(codes) - size + 1)
    total = np.full(count, size * _FACTORS[-1] % (1 << 64), np.uint64)
    for k in range(size):
        total += codes[k:k + count] * np.uint64(_FACTORS[k])
    return (total * np.uint64(_FACTORS[0]) >> np.uint64(64 - bits)).astype(np.int32)


def train(documents: DataFrame, text: str = "text", label: str = "lang", sizes: tuple[int, ...] = (2, 3),
          bits: int = 16, smoothing: float = 0.5, max_languages: int = 200) -> LanguageModel:
    """Learn from every row whose label is not null; null texts add nothing but their label's prior.

    Raises when there are more than ``max_languages`` labels, because the matrix
    has a row for each.  Without labelled rows the model knows no language.
    """

    def counts(batches):
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), object)
            for row, data, offsets in pieces(batch.column(0)):
                codes, at = _characters(data, offsets)
                names, number = np.unique(labels[row:row + len(offsets) - 1], return_inverse=True)
                text = np.repeat(np.arange(len(number)), np.diff(at))
                table = np.zeros((len(names), (1 << bits) + 1), np.int64)
                table[:, -1] = np.bincount(number, minlength=len(names))
                for size in sizes:
                    whole = text[size - 1:] == text[:max(0, len(text) - size + 1)]
                    grams = _buckets(codes, size, bits) + (number[text[size - 1:]] << bits)
                    table[:, :-1] += np.bincount(grams[whole], minlength=len(names) << bits).reshape(len(names), -1)
                for name, own in zip(names, table):
                    found[name] = found.get(name, 0) + own
        for name, own in found.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array([name] * len(at), pa.string()), pa.array(at.astype(np.int32)),
                                   pa.array(own[at])], ["label", "bucket", "n"])

    labelled = documents.select(F.col(text).cast("string"), F.col(label).cast("string")).where(F.col(label).isNotNull())
    if labelled.select(label).distinct().limit(max_languages + 1).count() > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    summed = (labelled.mapInArrow(counts, "label string, bucket int, n long")
              .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = np.array(summed["label"].to_pylist(), object)
    languages = sorted(set(names))
    table = np.zeros((len(languages), (1 << bits) + 1))
    table[np.searchsorted(languages, names) if languages else [], summed["bucket"].to_numpy()] = summed["n"].to_numpy()
    rows, grams = table[:, -1], table[:, :-1] + smoothing
    return LanguageModel(languages, np.log(np.maximum(rows, 1) / max(rows.sum(), 1)),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32), sizes)


def predict(documents: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``lang_pred`` and ``score``, its posterior probability.

    A text that is null or has no letter gets ``und`` and 0, as does every text
    when the model knows no language.  Ties go to the alphabetically first language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        m = shared.value
        bits = m.log_probability.shape[1].bit_length() - 1
        for batch in batches:
            names, best = [], []
            for _, data, offsets in pieces(batch.column(1)):
                codes, at = _characters(data, offsets)
                lettered = sums_between(codes > 0, at[:-1], at[1:]) > 0
                total = np.repeat(m.log_prior[:, None], len(lettered), axis=1)
                for size in m.sizes:
                    grams = _buckets(codes, size, bits)
                    ends = np.maximum(at[:-1], at[1:] - size + 1)
                    for i, row in enumerate(m.log_probability):
                        total[i] += sums_between(row[grams], np.minimum(at[:-1], len(grams)), np.minimum(ends, len(grams)))
                if not m.languages:
                    names += [UNKNOWN] * len(lettered)
                    best.append(np.zeros(len(lettered)))
                    continue
                top = total.argmax(axis=0)
                share = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
                names += [m.languages[i] if known else UNKNOWN for i, known in zip(top, lettered)]
                best.append(np.where(lettered, share, 0.0))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()),
                                   pa.array(np.concatenate(best) if best else np.zeros(0))], [key, "lang_pred", "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, F.col(text).cast("string")).mapInArrow(
        score, f"`{key}` {kind}, lang_pred string, score double")
