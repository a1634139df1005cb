"""The corpus operators applied to the whole tables of a folder.

Each function takes a session and the folder that holds ``<table>.parquet``.
Where a query measures a model on texts it has not seen, a checksum of the document
id sets these texts aside.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiolens.llm import (decontamination, importance_sampling, language_id, license_scan, license_spans, near_duplicates, packing,
                           policy_effects, quality_ledger, sharding, toxicity, url_templates)
from regiolens.session import work_dir

TARGET_TEXTS = 20_000
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def tokenizer_file() -> str:
    """The tokenizer that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out of training."""
    documents = _table(spark, folder, "documents")
    model = language_id.train(documents.where(_remainder(3) != 1))
    return language_id.predict(documents, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, one of each kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), shingle_words=3, percent=85)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2,048."""
    return packing.pack(_table(spark, folder, "documents"), tokenizer_file())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out of training."""
    documents = _table(spark, folder, "documents")
    model = toxicity.train(documents, _table(spark, folder, "labels").where(_remainder(4) != 2))
    return toxicity.predict(documents, model).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted", "offending")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and templates in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark items, exactly or with small edits."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of the current prose policy for every document."""
    ledger = quality_ledger.quality_ledger(_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_ledger.passes("base")).alias("base_failed"), quality_ledger.passes("prose-1").alias("kept"),
                         "failed_bits")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its path template."""
    return url_templates.judge_urls(_table(spark, folder, "pages"))


def importance_sample(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draw from ``documents`` what resembles the texts labelled good, TARGET_TEXTS of them at most."""
    good = (_table(spark, folder, "labels").where("quality = 1").select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_TEXTS))
    target = documents.join(F.broadcast(good), "doc_id", "left_semi")
    return importance_sampling.resample(documents, importance_sampling.train(documents, target))


def document_sample(spark: SparkSession, folder: str) -> DataFrame:
    """An importance sample of the documents."""
    return importance_sample(spark, _table(spark, folder, "documents"), folder)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into 24 shards; returns each one's place, and its shard if there were one more."""
    written = sharding.write_shards(_table(spark, folder, "documents"), SHARDS, work_dir(spark, "shards"))
    text = F.coalesce("document.text", F.lit("")).cast("binary")
    return written.select("document.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                          sharding.shard_of(F.col("document.doc_id"), SHARDS + 1).alias("grown_shard"))


def file_license_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of source files that repeat the text of a licence template."""
    return license_spans.license_spans(_table(spark, folder, "source_files"), _table(spark, folder, "license_templates"))


def quality_policy_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What every rule of each quality policy version rejects, and what it alone rejects."""
    return policy_effects.policy_effects(_table(spark, folder, "documents"), _table(spark, folder, "quality_policies"))
