"""Late-delivery risk: ranking and calibration on orders the models never saw, and no look into the future."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import counted
from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import risk
from tradewind.sources.marketplace import Marketplace


def test_ranks_and_calibrates_later_orders(spark, sf001):
    rows = jobs.late_delivery_risk(spark, sf001).collect()
    orders = Marketplace(spark, sf001).shop_orders
    wanted = jobs.model.normalize_order_timestamps(orders).where("order_purchase_timestamp >= '2023-07-01' and order_estimated_delivery_date is not null")
    assert sorted(r["order_id"] for r in rows) == sorted(r[0] for r in wanted.select("order_id").distinct().collect())
    known = [r for r in rows if r["is_late"] is not None]
    late, punctual = (np.array([r["late_probability"] for r in known if r["is_late"] == k]) for k in (1, 0))
    ahead = late[:, None] - punctual
    assert ((ahead > 0) + 0.5 * (ahead == 0)).mean() >= 0.75
    assert abs(np.mean([r["late_probability"] for r in known]) - len(late) / len(known)) <= 0.03


def test_later_milestones_change_nothing(spark, sf001, tmp_path):
    m = Marketplace(spark, sf001)
    new = F.col("order_purchase_timestamp") >= "2023-07-01"
    changed = m.shop_orders.select(
        "order_id", "customer_id", F.when(new, "canceled").otherwise(F.col("order_status")).alias("order_status"), "order_purchase_timestamp",
        *[F.when(new, F.lit(v)).otherwise(F.col(c)).alias(c) for c, v in (("order_approved_at", None), ("order_delivered_carrier_date", "x"))],
        F.when(new, "2024-05-01 00:00:00").otherwise(F.col("order_delivered_customer_date")).alias("order_delivered_customer_date"),
        "order_estimated_delivery_date",
    )
    got = [
        {r["order_id"]: r["late_probability"] for r in risk.late_delivery_risk(o, m.order_items, m.buyers, m.sellers, jobs.RISK_FROM, f"{tmp_path}/{i}").collect()}
        for i, o in enumerate((m.shop_orders, changed))
    ]
    assert got[0] == got[1]


def test_histories_count_arrived_orders_only(spark):
    day = lambda n: dt.date(2023, 1, n)
    rows = [("s", day(1), day(5), 1), ("s", day(2), day(3), 0), ("s", day(4), None, None), ("s", day(6), day(7), 1), ("t", day(6), day(6), 0)]
    orders = spark.createDataFrame(rows, "seller_id string, day date, arrived date, is_late int")
    got = {(r["seller_id"], r["day"].day): (r["outcomes"], r["late"]) for r in risk.earlier_outcomes(orders, day(6), "seller_id").collect()}
    assert got == {("s", 1): (0, 0), ("s", 2): (0, 0), ("s", 3): (0, 0), ("s", 4): (1, 0), ("s", 5): (1, 0), ("s", 6): (2, 1), ("t", 6): (0, 0)}


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_rows_and_no_past(spark, folder, tmp_path):
    source = os.path.join(data_root(), folder)
    rows = jobs.late_delivery_risk(spark, source).collect()
    assert len({r["order_id"] for r in rows}) == len(rows) and all(0 <= r["late_probability"] <= 1 for r in rows)
    m = Marketplace(spark, source)
    first = risk.late_delivery_risk(m.shop_orders, m.order_items, m.buyers, m.sellers, dt.date(2000, 1, 1), str(tmp_path))
    assert {r["late_probability"] for r in first.collect()} == {0.5}


def test_orders_are_read_once(spark, sf0001, tmp_path):
    m = Marketplace(spark, sf0001)
    orders, seen = counted(m.shop_orders)
    assert risk.late_delivery_risk(orders, m.order_items, m.buyers, m.sellers, jobs.RISK_FROM, str(tmp_path)).count() > 0
    assert seen.value == m.shop_orders.count()
