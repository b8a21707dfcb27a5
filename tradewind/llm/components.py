"""Connected components of a link table, computed as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str = "a", right: str = "b", max_steps: int = 60) -> DataFrame:
    """``(id, component)`` for every id in ``links``; the component is its smallest id.

    Alternates two steps until nothing changes. The first ties every larger
    neighbour of an id to the smallest id around it, the second ties each id and
    its smaller neighbours to the smallest of them. Both keep components intact
    and shrink them to stars in a logarithmic number of steps. The minimum of a
    neighbourhood is an aggregation and the rest a join, so an id with very many
    links is never gathered in one row. Links of an id to itself and null ends
    are ignored. Each step is checkpointed to ``spark.checkpoint.dir``.
    """
    edges = (
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") > F.col("v")))
        .checkpoint()
    )
    for _ in range(max_steps):
        if _is_stars(edges):
            break
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select(F.col("e.u").alias("u"), F.col("e.m").alias("v"))
            .where("u > v")
            .distinct()
        )
        edges = small.checkpoint()
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    edges = edges.distinct()
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)


def _is_stars(edges: DataFrame) -> bool:
    """Every id points to one smaller id, and nothing that is pointed to points on."""
    ends = edges.select("u", "v", F.lit(False).alias("centre")).unionByName(
        edges.select(F.col("v").alias("u"), F.lit(None).cast("bigint").alias("v"), F.lit(True).alias("centre"))
    )
    roles = ends.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.max("centre").alias("centre"))
    return roles.where("low < high or (low is not null and centre)").isEmpty()
