"""Forecasts against held-out months, and the purchase model against simulating it."""

import datetime as dt
import os

import numpy as np
import pytest

from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import forecast
from tradewind.sources.marketplace import Marketplace


def test_demand_beats_last_year(spark):
    source = os.path.join(data_root(), "sf0.1")
    m = Marketplace(spark, source)
    cut = dt.date(2023, 7, 1)
    products = jobs.dim_products(spark, source)
    sold = forecast.monthly_demand(m.order_items, m.shop_orders, products, jobs.REPORT_AS_OF)
    actual = {(r["category"], r["month"]): r["items"] for r in sold.collect()}
    rows = forecast.demand_forecast(forecast.monthly_demand(m.order_items, m.shop_orders, products, cut), cut).collect()
    assert {r["month"] for r in rows} == {dt.date(2023, k, 1) for k in range(7, 13)}
    truth = np.array([actual.get((r["category"], r["month"]), 0) for r in rows])
    naive = np.array([actual.get((r["category"], r["month"].replace(year=2022)), 0) for r in rows])
    expected = np.array([r["expected_items"] for r in rows])
    assert np.abs(expected - truth).sum() < 0.8 * np.abs(naive - truth).sum()
    inside = np.mean([r["low"] <= t <= r["high"] for r, t in zip(rows, truth, strict=True)])
    assert 0.6 < inside <= 1
    tested = [r for r in rows if r["past_error"] is not None]
    assert np.mean([r["past_error"] for r in tested]) < np.mean([r["last_year_error"] for r in tested])


def test_smoothing_follows_trend_and_season():
    t = np.arange(72)
    sales = np.exp(3 + 0.01 * t + 0.5 * np.sin(t / 12 * 2 * np.pi))
    expected, _ = forecast.smooth(sales, 12)
    truth = np.exp(3 + 0.01 * np.arange(72, 84) + 0.5 * np.sin(np.arange(72, 84) / 12 * 2 * np.pi))
    assert np.abs(expected / truth - 1).mean() < 0.15
    assert forecast.smooth(np.array([4.0]), 2)[0] == pytest.approx([4, 4])


def test_spend_beats_past_mean(spark):
    m = Marketplace(spark, os.path.join(data_root(), "sf0.1"))
    tables = (m.shop_orders, m.buyers, m.order_payments)
    before = forecast.purchase_histories(*tables, dt.date(2023, 7, 1))
    after = {r["customer_unique_id"]: r["spent"] for r in forecast.purchase_histories(*tables, jobs.REPORT_AS_OF).collect()}
    months = {r["customer_unique_id"]: r["months"] for r in before.collect()}
    rows = forecast.customer_lifetime_value(before).collect()
    assert len(rows) == len(months)
    truth = np.array([after[r["customer_unique_id"]] - r["spent"] for r in rows])
    expected = np.array([r["expected_spend"] for r in rows])
    past_mean = np.array([r["spent"] / (months[r["customer_unique_id"]] + 1) * 6 for r in rows])
    assert ((expected - truth) ** 2).mean() < 0.8 * ((past_mean - truth) ** 2).mean()
    assert 0.5 < expected.sum() / truth.sum() < 2


def test_purchase_model_equals_simulation():
    p, months, ahead = np.array([1.5, 4.0, 1.2, 6.0]), 5, 3
    rng = np.random.default_rng(1)
    n = 400_000
    buy, leave = rng.beta(p[0], p[1], n), rng.beta(p[2], p[3], n)
    left = rng.geometric(leave)
    bought = (rng.random((n, months + ahead)) < buy[:, None]) & (np.arange(1, months + ahead + 1) < left[:, None])
    returns = bought[:, :months].sum(axis=1)
    last = (bought[:, :months] * np.arange(1, months + 1)).max(axis=1)
    for x, t in ((0, 0), (1, 2), (2, 5), (3, 4)):
        who = (returns == x) & (last == t)
        history = [np.array([v]) for v in (x, t, months)]
        # The model knows which months had the purchases, of which there are several choices.
        ways = 1 if x == 0 else len(set(map(tuple, bought[who][:, :months].tolist())))
        assert forecast.history_likelihood(p, *history)[0] * ways == pytest.approx(who.mean(), rel=0.05)
        assert forecast.expected_returns(p, *history, ahead)[0] == pytest.approx(bought[who][:, months:].sum(axis=1).mean(), rel=0.06)


def test_odd_and_empty_tables(spark):
    source = os.path.join(data_root(), "odd")
    assert jobs.demand_forecast(spark, source).where("expected_items < 0 or low > expected_items or high < expected_items").count() == 0
    spend = jobs.customer_lifetime_value(spark, source)
    assert spend.count() == spend.where("expected_spend >= 0").select("customer_unique_id").distinct().count() > 0
    m = Marketplace(spark, source)
    none = forecast.purchase_histories(m.shop_orders.limit(0), m.buyers, m.order_payments, jobs.REPORT_AS_OF)
    assert forecast.customer_lifetime_value(none).count() == 0
