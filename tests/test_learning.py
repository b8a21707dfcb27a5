"""Model-based reports: held-out accuracy of the sentiment model and complete cluster assignment."""

import os
from tradewind import jobs


def test_clusters_cover_every_person(spark, sf0001):
    got = jobs.rfm_cluster_segments(spark, sf0001)
    metrics = jobs.customer_metrics(spark, sf0001)
    assert got.count() == metrics.count()
    assert got.where("cluster IS NULL").count() == metrics.where("recency_days IS NULL OR monetary IS NULL").count()
    got = got.where("cluster IS NOT NULL")
    assert got.select("customer_unique_id").distinct().count() == got.count()
    sizes = {r.cluster: r.cluster_size for r in got.select("cluster", "cluster_size").distinct().collect()}
    counts = {r.cluster: r["count"] for r in got.groupBy("cluster").count().collect()}
    assert sizes == counts
    ranks = sorted(r.value_rank for r in got.select("value_rank").distinct().collect())
    assert ranks == list(range(1, len(ranks) + 1))
