"""Exact global ranking and quantile tiles without a single-partition window.

``ntile(5) OVER (ORDER BY x)`` has no partition key, so Spark evaluates it in
one task holding every row. Here the rows are range-partitioned and sorted
by the full ordering key (metric, then a unique id, which also splits giant
ties such as "bought once"), the sorted partitions are checkpointed to the
cluster's checkpoint folder so their contents and order are fixed, and each
row's global rank is its position inside its partition plus the number of
rows in all earlier partitions. Only one number per partition reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_ROW_BITS = 33  # monotonically_increasing_id: partition index above bit 33, row index below


def require_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError(
            "Exact ranking checkpoints sorted partitions; set spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a folder shared by the cluster."
        )


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> tuple[DataFrame, int]:
    """Add a 1-based global row number in ``order`` (which must be a total order).

    Returns the ranked DataFrame and the row count.
    """
    require_checkpoint_dir(df)
    fixed = df.orderBy(*order).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    indexed = fixed.withColumn("_mid", mid)
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = sorted(
        (r["pid"], r["n"]) for r in indexed.groupBy(pid.alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], 0
    for p, n in counts:
        offsets.append((p, running))
        running += n
    schema = StructType([StructField("_pid", LongType(), False), StructField("_offset", LongType(), False)])
    offset_df = df.sparkSession.createDataFrame(offsets, schema)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = (
        indexed.withColumn("_pid", pid)
        # One row per partition: a size bounded by the partition count, safe to broadcast.
        .join(F.broadcast(offset_df), "_pid")
        .withColumn(rank_col, F.col("_offset") + local + 1)
        .drop("_mid", "_pid", "_offset")
    )
    return ranked, running


def tile_of_rank(rank: Column, n: int, tiles: int) -> Column:
    """``ntile(tiles)`` of a 1-based rank among ``n`` rows: consecutive runs, larger runs first."""
    base, extra = divmod(n, tiles)
    cut = extra * (base + 1)
    big = ((rank - 1) / F.lit(base + 1)).cast("bigint") + 1
    if base == 0:
        return big.cast("int")
    small = F.lit(extra) + ((rank - cut - 1) / F.lit(base)).cast("bigint") + 1
    return F.when(rank <= cut, big).otherwise(small).cast("int")


def quantile_tiles(
    df: DataFrame,
    id_col: str,
    metrics: Sequence[tuple[str, str]],
    tiles: int = 5,
) -> DataFrame:
    """Add one tile column per ``(metric, output)`` pair, equal to built-in ``ntile``.

    Rows are ranked ascending by the metric with NULLs after every value and
    ties broken by ``id_col`` ascending. Each metric costs one range shuffle
    of the (narrow) input; no join is needed between metrics.
    """
    out = df
    for metric, name in metrics:
        order = [F.col(metric).asc_nulls_last(), F.col(id_col).asc_nulls_last()]
        ranked, n = with_global_rank(out, order, "_rank")
        out = ranked.withColumn(name, tile_of_rank(F.col("_rank"), n, tiles)).drop("_rank")
    return out
