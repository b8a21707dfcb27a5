"""Top-k operators that stay distributed and skew-safe."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows in ``order``.

    Planned as a take-ordered: every partition keeps its own best ``n`` and
    only those candidates meet, so the work is bounded by ``n`` per task.
    """
    return df.orderBy(*order).limit(n)


def top_rank_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    k: int,
    salt_key: str,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows whose ``rank()`` within their group (by ``order``) is at most ``k``.

    A group can be huge (every seller of a month), so ranking it with one
    window would put the whole group in one task. Instead the group is first
    split into ``salt_buckets`` sub-groups by a hash of ``salt_key`` and each
    keeps only rows of local rank <= k. That filter is exact: a row beaten by
    k rows inside its sub-group is beaten by at least k rows overall, and a row
    of global rank <= k keeps every row that beats it. The final window then
    sees at most about ``k * salt_buckets`` rows per group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salt_buckets))
    local_w = Window.partitionBy(*[F.col(c) for c in group_cols], F.col("_salt")).orderBy(order)
    candidates = (
        df.withColumn("_salt", salt)
        .withColumn("_local_rank", F.rank().over(local_w))
        .where(F.col("_local_rank") <= k)
        .drop("_salt", "_local_rank")
    )
    w = Window.partitionBy(*group_cols).orderBy(order)
    return candidates.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
