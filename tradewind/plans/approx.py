"""Approximate dashboard figures with stated error bounds.

These trade exactness for bounded memory per task: HyperLogLog sketches for
distinct counts and a frequent-items sketch to find heavy products without
shuffling every product id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start


def approx_distinct_buyers_monthly(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month: estimated distinct buyers (people) and orders.

    HyperLogLog++ with relative standard deviation ``rsd``; at 1% a 5% miss is
    a five-sigma event. Sketches merge across tasks, so the shuffle carries one
    small sketch per month and task instead of the ids.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    return dated.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("buyers_estimate"),
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_estimate"),
    )


def heavy_hitter_products(fact: DataFrame, share: float = 0.005, slack: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all item rows, with their counts and share in percent.

    Two passes, neither shuffling all product ids. The first is Spark's
    frequent-items sketch at support ``share - slack``: it returns every product
    above that support (and perhaps a few below), at most ``1 / support`` of
    them, merged across tasks into the driver. The second counts those
    candidates exactly in one pass, bucketing all other rows together, which
    also yields the total row count. Only candidates at or above ``share``
    are returned, so products between ``share - slack`` and ``share`` never
    appear and all returned counts are exact.
    """
    support = share - slack
    ids = fact.select("product_id")
    candidates = ids.freqItems(["product_id"], support).first()[0] or []
    bucket = F.when(F.col("product_id").isin(candidates), F.col("product_id"))
    counts = ids.groupBy(bucket.alias("product_id")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.where(F.col("product_id").isNotNull() & (F.col("n") >= total * share)).select(
        "product_id",
        F.col("n").cast("double").alias("items_estimate"),
        (F.col("n") * 100.0 / total).cast("double").alias("share_pct"),
    )
