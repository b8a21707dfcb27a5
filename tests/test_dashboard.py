"""The sales cube over hand-written rows."""

import datetime as dt

from tradewind.plans import dashboard


def test_cube_counts_orders_and_people_once_per_level(spark, monkeypatch):
    monkeypatch.setattr(dashboard, "_ITEMS_PER_TASK", 1)
    day = dt.date
    # One order with two categories and a repeated one, people who come back and move, and rows without date or person.
    rows = [
        ("ann", "o1", day(2022, 1, 5), "SP", "p1", 1.0),
        ("ann", "o1", day(2022, 1, 5), "SP", "p1", 2.0),
        ("ann", "o1", day(2022, 1, 5), "SP", "p2", 4.0),
        ("ann", "o2", day(2022, 1, 9), "RJ", "p1", 8.0),
        ("ann", "o3", day(2022, 3, 1), "SP", "p1", None),
        ("ann", "o4", day(2023, 3, 1), "SP", "p3", 16.0),
        ("bob", "o5", day(2022, 1, 7), "SP", "p1", 32.0),
        ("bob", "o6", None, "SP", "p1", 64.0),
        ("bob", "o7", None, "SP", "p1", 128.0),
        (None, "o8", day(2022, 1, 7), "SP", "p1", 256.0),
    ]
    schema = "customer_unique_id string, order_id string, order_date date, customer_state string, product_id string, item_total double"
    fact = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame([("p1", "toys"), ("p2", "books")], "product_id string, product_category_name_english string")
    cube = dashboard.dashboard_sales_cube(fact, products, items=37)
    assert "hashpartitioning(customer_unique_id" in (plan := cube._jdf.queryExecution().executedPlan().toString()) and ", 37)" in plan
    got = {tuple(r)[:6]: tuple(r)[6:9] for r in cube.collect()}

    category = {"p1": "toys", "p2": "books"}
    groups = {}
    for person, order, date, state, product, _ in rows:
        for period in ("month", "year", "all"):
            start = date and {"month": date.replace(day=1), "year": date.replace(month=1, day=1), "all": None}[period]
            for c in (False, True):
                for s in (False, True):
                    key = (period, start, c, None if c else category.get(product, "unknown"), s, None if s else state)
                    groups.setdefault(key, []).append((order, person))
    assert got == {k: (len(v), len({o for o, _ in v}), len({p for _, p in v if p})) for k, v in groups.items()}
