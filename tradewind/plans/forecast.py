"""Demand to come per category, and spend to come per person.

Both models see only small summaries: a category's monthly sales, which the
calendar bounds, and counts of people with equal purchase histories.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start, months_apart
from tradewind.functions.timeparse import parse_milestone
from tradewind.plans.model import order_payment_totals

# Executors get the functions below with the plan and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HORIZON = 6  # months ahead
ROLLING = 6  # past months forecast again to measure the error
_LIKELY = 1.2816  # standard deviations to either side that hold 80 % of outcomes

# Every mix of smoothing shares for level, trend and season, and of trend damping, that is tried.
_SHARES = np.array(
    [(a, b, c, d) for a in (0.03, 0.1, 0.2, 0.35, 0.5, 0.8) for b in (0.0, 0.05, 0.15) for c in (0.0, 0.2, 0.6) for d in (0.9, 0.98)]
).T


def monthly_demand(order_items: DataFrame, shop_orders: DataFrame, products_dim: DataFrame, until: dt.date) -> DataFrame:
    """``(category, month, items)`` sold before the month of ``until``; months without sales are missing."""
    bought = month_start(F.to_date(parse_milestone("order_purchase_timestamp"))).alias("month")
    orders = shop_orders.dropDuplicates(["order_id"]).select("order_id", bought).where(F.col("month") < F.trunc(F.lit(until), "month"))
    items = order_items.select("order_id", "order_item_id", "product_id").repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    names = products_dim.select("product_id", F.col("product_category_name_english").alias("category"))
    sold = items.join(orders, "order_id").groupBy("product_id", "month").agg(F.count(F.lit(1)).alias("items"))
    return (
        sold.join(names, "product_id", "left")
        .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"), "month")
        .agg(F.sum("items").alias("items"))
    )


def smooth(sales: np.ndarray, ahead: int) -> tuple[np.ndarray, float]:
    """Forecast of the next ``ahead`` months and the usual error of its logarithm after one month.

    Level, trend and twelve seasonal marks of log sales follow each new month by a
    share of the surprise. All mixes of shares run side by side, and the one
    that was surprised least gives the forecast.
    """
    alpha, beta, gamma, damping = _SHARES
    logs = np.log1p(sales)
    level, trend = np.full(len(alpha), logs[:3].mean()), np.zeros(len(alpha))
    season, errors = np.zeros((12, len(alpha))), np.zeros((len(logs), len(alpha)))
    for t, seen in enumerate(logs):
        known = season[t % 12]
        expected = level + damping * trend + known
        errors[t] = seen - expected
        level = level + damping * trend + alpha * errors[t]
        trend = damping * trend + beta * errors[t]
        season[t % 12] = known + gamma * errors[t]
    spread = np.sqrt((errors[min(3, len(logs) - 1) :] ** 2).mean(axis=0))
    best = int(spread.argmin())
    steps = np.cumsum(damping[best] ** np.arange(1, ahead + 1))
    seasons = season[(len(logs) + np.arange(ahead)) % 12, best]
    return np.expm1(np.maximum(level[best] + steps * trend[best] + seasons, 0)), float(spread[best])


def demand_forecast(demand: DataFrame, until: dt.date, ahead: int = HORIZON, rolling: int = ROLLING) -> DataFrame:
    """Forecast items per category and month from ``monthly_demand``, for ``ahead`` months from that of ``until``.

    ``low`` and ``high`` hold the outcome in about 8 of 10 cases. ``past_error`` is the
    mean absolute error of one-month forecasts of the last ``rolling`` months, each made
    from the months before it; ``last_year_error`` is that of simply taking the same
    month of the year before. Both are NULL with too short a history.
    """
    first = pd.Timestamp(until).to_period("M")

    def forecast(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M")
        sales = pd.Series(rows["items"].to_numpy(dtype=float), index=months)
        sales = sales.reindex(pd.period_range(months.min(), first - 1, freq="M"), fill_value=0.0).to_numpy()
        expected, spread = smooth(sales, ahead)
        wide = _LIKELY * spread * np.sqrt(np.arange(1, ahead + 1))
        again = range(len(sales) - rolling, len(sales))
        past = last_year = None
        if len(sales) >= 12 + rolling:
            past = float(np.mean([abs(smooth(sales[:t], 1)[0][0] - sales[t]) for t in again]))
            last_year = float(np.mean([abs(sales[t - 12] - sales[t]) for t in again]))
        return pd.DataFrame(
            {
                "category": key[0],
                "month": [(first + i).to_timestamp().date() for i in range(ahead)],
                "expected_items": expected,
                "low": np.maximum(np.expm1(np.log1p(expected) - wide), 0),
                "high": np.expm1(np.log1p(expected) + wide),
                "past_error": past,
                "last_year_error": last_year,
            }
        )

    schema = "category string, month date, expected_items double, low double, high double, past_error double, last_year_error double"
    return demand.groupBy("category").applyInPandas(forecast, schema)


# --- spend to come ------------------------------------------------------------


def purchase_histories(shop_orders: DataFrame, buyers: DataFrame, order_payments: DataFrame, until: dt.date) -> DataFrame:
    """One row per person who bought before the month of ``until``.

    ``months`` are those since the first purchase, ``returns`` how many of them had a
    purchase, ``last_return`` which of them was the last to have one (0: none).
    ``spent`` and ``spent_squared`` add up the purchase months' payments and their squares.
    """
    bought = month_start(F.to_date(parse_milestone("order_purchase_timestamp"))).alias("month")
    end = F.trunc(F.lit(until), "month")
    orders = shop_orders.dropDuplicates(["order_id"]).select("order_id", "customer_id", bought).where(F.col("month") < end)
    people = buyers.dropDuplicates(["customer_id"]).select("customer_id", "customer_unique_id")
    paid = order_payment_totals(order_payments).select("order_id", F.col("payment_value").cast("double").alias("paid"))
    months = (
        orders.join(people, "customer_id")
        .join(paid, "order_id", "left")
        .groupBy("customer_unique_id", "month")
        .agg(F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"))
    )
    first, last = F.min("month"), F.max("month")
    return months.groupBy("customer_unique_id").agg(
        (months_apart(end, first) - 1).alias("months"),
        (F.count(F.lit(1)) - 1).cast("int").alias("returns"),
        months_apart(last, first).alias("last_return"),
        F.sum("paid").alias("spent"),
        F.sum(F.col("paid") * F.col("paid")).alias("spent_squared"),
    )


class _LogBeta:
    """``log B(a + x, b + y)`` for whole numbers x and y, from tables of the few values that occur."""

    def __init__(self, a: float, b: float, most: int):
        self._a, self._b, self._both = (np.array([math.lgamma(v + i) for i in range(2 * most + 1)]) for v in (a, b, a + b))

    def __call__(self, x: np.ndarray | int, y: np.ndarray | int) -> np.ndarray:
        return self._a[x] + self._b[y] - self._both[x + y]


def history_likelihood(p: np.ndarray, returns: np.ndarray, last: np.ndarray, months: np.ndarray) -> np.ndarray:
    """Chance of each history if people buy in a month with one chance and leave for good with another.

    Both chances differ between people, by beta laws with the parameters ``p``.
    """
    most = int(months.max(initial=0)) + 1
    buys, leaves = _LogBeta(p[0], p[1], most), _LogBeta(p[2], p[3], most)
    base = buys(0, 0) + leaves(0, 0)
    out = np.exp(buys(returns, months - returns) + leaves(0, months) - base)
    for i in range(int((months - last).max(initial=0))):
        here = np.flatnonzero(i < months - last)
        out[here] += np.exp(buys(returns[here], last[here] - returns[here] + i) + leaves(1, last[here] + i) - base)
    return out


def expected_returns(p: np.ndarray, returns: np.ndarray, last: np.ndarray, months: np.ndarray, ahead: int) -> np.ndarray:
    """Purchase months to expect among the next ``ahead``, by adding up the chance of each."""
    most = int(months.max(initial=0)) + ahead + 1
    buys, leaves = _LogBeta(p[0], p[1], most), _LogBeta(p[2], p[3], most)
    again = buys(returns + 1, months - returns) - buys(0, 0) - leaves(0, 0)
    stays = sum(np.exp(leaves(0, months + i) + again) for i in range(1, ahead + 1))
    return stays / history_likelihood(p, returns, last, months)


def _climb(value: Callable[[np.ndarray], float], start: np.ndarray) -> np.ndarray:
    """Improve one parameter at a time by ever smaller factors, until nothing helps."""
    best, at, step = value(start), start.copy(), 2.0
    while step > 1.005:
        better = False
        for i in range(len(at)):
            for factor in (step, 1 / step):
                trial = at.copy()
                trial[i] = np.clip(trial[i] * factor, 1e-3, 1e4)
                if (score := value(trial)) > best + 1e-9:
                    best, at, better = score, trial, True
        if not better:
            step = math.sqrt(step)
    return at


def customer_lifetime_value(histories: DataFrame, ahead: int = HORIZON) -> DataFrame:
    """Purchase months and spend to expect from each person in the next ``ahead`` months.

    The model of returning and leaving is fitted on counts of equal histories, at
    most one for each triple of month numbers. A person's usual spend leans on
    everyone's, the more the fewer purchases there are to judge by.
    """
    triple = ["returns", "last_return", "months"]
    counts = histories.groupBy(*triple).agg(F.count(F.lit(1)).alias("people")).toPandas()
    sums = histories.agg(
        F.sum(F.col("returns") + 1).alias("n"),
        F.sum("spent").alias("spent"),
        F.sum("spent_squared").alias("squares"),
        F.sum(F.when(F.col("returns") > 0, F.col("spent_squared") - F.col("spent") * F.col("spent") / (F.col("returns") + 1))).alias("within"),
        F.sum("returns").alias("freedom"),
    ).first()
    if not len(counts):
        usual, lean, rates = 0.0, 1.0, np.zeros(0)
    else:
        known = [counts[c].to_numpy(dtype=int) for c in triple]
        people = counts["people"].to_numpy(dtype=float)
        p = _climb(lambda p: float(people @ np.log(np.maximum(history_likelihood(p, *known), 1e-300))), np.array([0.5, 5.0, 0.5, 5.0]))
        rates = expected_returns(p, *known, ahead)
        usual = sums["spent"] / sums["n"]
        # How much a person's own purchases differ, against how much people differ.
        within = sums["within"] / sums["freedom"] if sums["freedom"] else 1.0
        between = max(sums["squares"] / sums["n"] - usual**2 - within, 0.01 * within, 1e-9)
        lean = within / between
    spark = histories.sparkSession
    table = pd.DataFrame({**{c: counts[c] for c in triple}, "expected_purchases": rates}).astype({c: "int32" for c in triple})
    found = spark.createDataFrame(table, "returns int, last_return int, months int, expected_purchases double")
    value = (F.col("spent") + lean * usual) / (F.col("returns") + 1 + lean)
    # One row per history, a number bounded by the calendar.
    return histories.join(F.broadcast(found), triple).select(
        "customer_unique_id",
        (F.col("returns") + 1).alias("purchase_months"),
        "spent",
        "expected_purchases",
        value.alias("usual_spend"),
        (F.col("expected_purchases") * value).alias("expected_spend"),
    )
