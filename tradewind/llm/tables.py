"""Small relational helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def documents(spark, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def with_position(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str, chunks: int = 64
) -> DataFrame:
    """Number the rows of each group from 0 without gaps, however large a group is.

    Each group is dealt into ``chunks`` parts by a hash of ``order``; rows are
    numbered inside a part and shifted by the size of the parts before it. The
    numbers depend on the data alone, so a task that runs again repeats them.
    ``order`` should identify a row; rows that are equal in it get neighbouring
    numbers in any order.
    """
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    keys = [*group, "_chunk"]
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    shifts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(shifts, keys)
        .withColumn(name, (F.col("_before") + F.col("_inside")).cast("bigint"))
        .drop("_chunk", "_inside", "_before")
    )


def hashed_sample(df: DataFrame, most: int, *columns: str) -> DataFrame:
    """The ``most`` rows with the smallest hashes of ``columns``, or all if there are fewer.

    Rows are counted first, so that only about twice as many as wanted are sorted.
    """
    count = df.count()
    order = F.shiftrightunsigned(F.xxhash64(*columns), 1)
    if count > 2 * most + 1000:
        df = df.where(order < int((2 * most + 1000) / count * (1 << 63)))
    return df.orderBy(order, *columns).limit(most)


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))
