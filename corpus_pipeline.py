"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept and returns those that it
keeps, with the same columns; the last returns the places of their tokens in training
sequences.  Between stages documents are written as Parquet, so each stage starts from
files and a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiolens.llm import decontamination, near_duplicates, packing, queries, toxicity
from regiolens.session import truncate_lineage


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that the toxicity model, trained on all labels, predicts to be toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, toxicity.predict(docs, model).where("predicted = 1"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that an importance sample towards the texts labelled good draws."""
    return _without(docs, queries.importance_sample(spark, docs, folder).where("not kept"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return _without(docs, near_duplicates.near_duplicate_groups(docs).where("not kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that quote a benchmark item."""
    return _without(docs, decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2,048."""
    return packing.pack(docs, queries.tokenizer_file())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [("toxicity", drop_toxic), ("quality classifier", keep_good), ("near duplicates", drop_copies),
          ("benchmark decontamination", drop_leaks), ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = truncate_lineage(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
