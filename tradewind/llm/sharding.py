"""Sharding by rendezvous hashing.

Every shard draws a score for every record from a hash of the record's key
and the shard's number; the record goes to the shard with the best score. A
new shard only takes records that it wins, so nothing moves between the
others, and a shard with twice the weight gets twice the records.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.tables import documents, text_or_empty, with_position

SHARDS = 16


def rendezvous_shard(keys: Sequence[str | Column], weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that wins the record with these keys.

    With ``u`` uniform in (0, 1) from the hash, the lowest ``-ln(u) / weight``
    wins. A shard with weight 0 takes nothing. Null keys are keys like others;
    equal keys always share a shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 or math.isinf(w) or math.isnan(w) for w in weights):
        raise ValueError("weights must be finite and not negative, and one must be positive")
    parts = [F.col(k) if isinstance(k, str) else k for k in keys]
    key = F.xxhash64(*[F.coalesce(p.cast("string"), F.lit("\0null")) for p in parts])

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))

    draws = [F.struct(score(i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and a gapless ``slot`` inside the shard to each row.

    Rows stay as they are, repeated rows and null keys included; an input column
    named ``shard`` or ``slot`` is replaced. An empty table gives no rows.
    """
    placed = df.drop("shard", "slot").withColumn("shard", rendezvous_shard(keys, weights))
    return with_position(placed, ["shard"], list(keys), "slot")


def write_shards(df: DataFrame, keys: Sequence[str], weights: Sequence[float], path: str, files_per_shard: int) -> None:
    """Write one folder per shard, each as ``files_per_shard`` files of about equal row counts."""
    placed = df.drop("shard").withColumn("shard", rendezvous_shard(keys, weights))
    part = F.pmod(F.xxhash64(*keys, F.lit("file")), F.lit(files_per_shard))
    placed.repartition(len(weights) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place all documents on 16 equal shards, and say where each would go with a 17th.

    The ``key`` law holds: the document id and the number of shards decide. The
    text only gives its size (UTF-8 bytes plus one) and checksum in the scan; it
    is not shuffled.
    """
    body = F.encode(text_or_empty("text"), "UTF-8")
    docs = documents(spark, source_dir).select(
        "doc_id",
        (F.octet_length(body) + 1).cast("bigint").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    placed = assign_shards(docs, ["doc_id"], [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
