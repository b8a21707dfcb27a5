"""Approximate reports stay within their stated error of the exact answer."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import model
from tradewind.sources.marketplace import Marketplace

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_buyers_within_five_percent(spark, folder):
    src = os.path.join(data_root(), folder)
    est = {r.month: r for r in jobs.approx_distinct_buyers_monthly(spark, src).collect()}
    fact = model.fact_item_grain(*Marketplace(spark, src).fact_inputs()).where("order_date IS NOT NULL")
    exact = (
        fact.groupBy(F.trunc("order_date", "month").alias("month"))
        .agg(F.countDistinct("customer_unique_id").alias("b"), F.countDistinct("order_id").alias("o"))
        .collect()
    )
    assert set(est) == {r.month for r in exact}
    for r in exact:
        assert abs(est[r.month].buyers_estimate - r.b) <= 0.05 * r.b
        assert abs(est[r.month].orders_estimate - r.o) <= 0.05 * r.o


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    src = os.path.join(data_root(), folder)
    got = {r.product_id: r for r in jobs.heavy_hitter_products(spark, src).collect()}
    fact = model.fact_item_grain(*Marketplace(spark, src).fact_inputs())
    n = fact.count()
    counts = {r.product_id: r["count"] for r in fact.groupBy("product_id").count().collect()}
    for pid, c in counts.items():
        if c >= 0.006 * n:
            assert pid in got
        if c < 0.004 * n:
            assert pid not in got
    for pid, r in got.items():
        assert abs(r.items_estimate - counts[pid]) <= 0.0005 * n
        assert r.share_pct == pytest.approx(100 * r.items_estimate / n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_quantiles_within_rank_error(spark, folder):
    src = os.path.join(data_root(), folder)
    got = {r.customer_state: r for r in jobs.approx_delivery_days_quantiles(spark, src).collect()}
    m = Marketplace(spark, src)
    from tradewind.plans.delivery import delivered_orders_with_state
    from tradewind.functions.timeparse import seconds_between

    rows = (
        delivered_orders_with_state(m.shop_orders, m.buyers)
        .select(
            "customer_state",
            (seconds_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")) / 86400.0).alias("d"),
        )
        .collect()
    )
    by_state = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.d)
    assert set(by_state) == set(got)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].delivered_orders == n
        for q, est in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            exact = next(v for v in values if sum(1 for x in values if x <= v) >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            ok_rank = any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
            assert ok_rank or abs(est - exact) <= 0.05 * abs(exact)
