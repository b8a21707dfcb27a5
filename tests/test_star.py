"""The published star schema: sound keys, no sale lost or doubled, one switch for all tables."""

import datetime as dt
import os

import pytest

from tests.compare import duckdb_rows, normalize, spark_rows
from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import star
from tradewind.session import WAREHOUSE_CONF


@pytest.fixture()
def root(spark, tmp_path):
    spark.conf.set(WAREHOUSE_CONF, str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset(WAREHOUSE_CONF)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, root, folder):
    source = os.path.join(data_root(), folder)
    got, want = spark_rows(jobs.dashboard_star_schema(spark, source)), duckdb_rows(source, star.RELATIONSHIPS_SQL)
    assert got[0] == want[0] and normalize(got[1]) == normalize(want[1])


@pytest.fixture()
def tables(spark):
    """Made-up raw lines: a repeated item, an unknown buyer, an unreadable time, an item without an order."""
    rows = {
        "shop_orders": [("o1", "c1", "2023-01-01 10:00:00"), ("o1", "c1", "2023-01-01 10:00:00"), ("o2", "c9", "soon"), ("o3", "c2", "2023-01-03")],
        "buyers": [("c1", "p1", "1", "x", "OA"), ("c2", "p1", "1", "x", "OA")],
        "order_items": [("o1", 1, "a", "s1", 5, 1), ("o1", 1, "a", "s1", 5, 1), ("o1", 2, "b", "s9", 7, None), ("o8", 1, "a", "s1", 2, 1)],
        "order_payments": [("o1", 1, "card", 6), ("o1", 2, "card", 6), ("o1", 2, "card", 6), ("o3", 1, "card", 1)],
        "order_reviews": [("o1", 2), ("o1", 4)],
        "products": [("a", "k", 1.0, 1.0, 1.0, 1.0)],
        "sellers": [("s1", "1", "x", "OA")],
        "category_names": [("k", "toys")],
    }
    columns = {
        "shop_orders": "order_id string, customer_id string, order_purchase_timestamp string",
        "buyers": "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string",
        "order_items": "order_id string, order_item_id long, product_id string, seller_id string, price long, freight_value long",
        "order_payments": "order_id string, payment_sequential long, payment_type string, payment_value long",
        "order_reviews": "order_id string, review_score long",
        "products": "product_id string, product_category_name string, product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
        "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
        "category_names": "product_category_name string, product_category_name_english string",
    }
    made = {k: spark.createDataFrame(rows[k], columns[k]) for k in rows}
    for name, column in (("order_items", "price"), ("order_items", "freight_value"), ("order_payments", "payment_value")):
        made[name] = made[name].withColumn(column, made[name][column].cast("decimal(18,2)"))
    made["shop_orders"] = made["shop_orders"].selectExpr("*", "'delivered' as order_status")
    return made


def test_hand_written_tables(spark, root, tables):
    out = star.publish(spark, tables, root)
    none = dt.date(1, 1, 1)
    orders = {r["order_id"]: tuple(r)[1:] for r in out["order_facts"].collect()}
    assert {k: (v[0], v[1], v[3], v[4]) for k, v in orders.items()} == {
        "o1": ("c1", dt.date(2023, 1, 1), 4, 12), "o2": ("-", none, None, None), "o3": ("c2", dt.date(2023, 1, 3), None, 1),
    }
    items = {(r[0], r[1]): (r["customer_id"], r["date_key"], r["product_id"], r["seller_id"], r["item_total"]) for r in out["item_facts"].collect()}
    assert items == {
        ("o1", 1): ("c1", dt.date(2023, 1, 1), "a", "s1", 6), ("o1", 2): ("c1", dt.date(2023, 1, 1), "-", "-", None),
        ("o8", 1): ("-", none, "a", "s1", 3),
    }
    report = {(r[0], r[1]): tuple(r)[2:] for r in star.relationships(out).collect()}
    assert report[("item_facts", "sellers")] == (3, 2, 1, 9) and report[("order_facts", "dates")] == (3, 4, 1, 13)


def test_a_stop_half_way_shows_the_old_schema_whole(spark, root, tables, monkeypatch):
    star.publish(spark, tables, root)
    star.create_views(spark, root, "star_test")

    def shown():
        by_function = {n: star.read_table(spark, root, n).count() for n in (*star.DIMENSION_KEYS, *star.FACT_KEYS)}
        assert by_function == {n: spark.table(f"star_test.{n}").count() for n in by_function}
        return by_function

    before = shown()
    assert before["customers"] == 3 and before["item_facts"] == 3
    fewer = {**tables, "buyers": tables["buyers"].limit(1), "order_items": tables["order_items"].limit(1)}

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(star, "item_facts", stop)
        with pytest.raises(RuntimeError):
            star.publish(spark, fewer, root)
    assert shown() == before
    star.publish(spark, fewer, root)
    after = shown()
    assert after["customers"] == 2 and after["item_facts"] == 1
    spark.sql("DROP DATABASE star_test CASCADE")


def test_unsound_keys_are_refused(spark, root, tables):
    out = star.publish(spark, tables, root)
    with pytest.raises(ValueError, match="unique"):
        star.check_keys({**out, "sellers": out["sellers"].unionAll(out["sellers"])})
    with pytest.raises(ValueError, match="isn't in products"):
        star.check_keys({**out, "products": out["products"].limit(0)})
