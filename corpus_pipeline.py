"""Preparation of a document table for training, in stages.

Each stage is a function of ``(spark, docs, source_dir)``. Its result is written as
Parquet and read again as the next stage's documents. All but the last return
the columns of the documents table.

Every stage takes odd rows as they come: a null or empty text is a document without
words, which no stage rejects; documents with a null id are judged by none of the
filters and stay; rows that share an id share their fate, and of rows equal in
id and text one stays. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from tradewind.llm.tables import documents
from tradewind.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit_toxicity(docs, toxicity.training_labels(spark, source_dir))
    toxic = toxicity.score_toxicity(docs, model).where("score >= 0.5").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier one; every document stays."""
    return line_dedup.dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates, and one of equal rows."""
    groups = jaccard_join.jaccard_components(docs)
    copies = groups.where("component_id != doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    # Texts are shuffled only where an id occurs twice at all.
    repeated = not docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def drop_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the documents that are left into training sequences, with their token ids."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results between stages go to shared storage."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = documents(spark, source_dir)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
