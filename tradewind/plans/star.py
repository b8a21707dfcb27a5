"""The dashboard's star schema, published as a whole.

Four dimensions with one row per key and two facts, at order and at item grain.
Every dimension has one extra member; a fact whose key is missing, unreadable or
not in the dimension points there, so inner joins lose no sale and double none.

Each build writes a new release of all six tables. One small commit row then
names the release that readers see, in the table functions here and in the SQL
views alike. A build that stops half-way leaves the release before it in place,
and no reader ever sees tables of two builds together. Files of earlier releases
stay until the storage's own retention removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.numeric import MONEY
from tradewind.functions.timeparse import parse_milestone
from tradewind.plans import model

NO_KEY = "-"  # key of the extra member of customers, products and sellers
NO_DATE = "0001-01-01"  # that of dates

DIMENSION_KEYS = {"customers": "customer_id", "dates": "date_key", "products": "product_id", "sellers": "seller_id"}
FACT_KEYS = {"order_facts": ("customers", "dates"), "item_facts": ("customers", "dates", "products", "sellers")}
_MEASURE = {"order_facts": "payment_value", "item_facts": "item_total"}
_COMMIT = "number bigint, release string"


def _no_key(dimension: str) -> Column:
    return F.lit(NO_DATE).cast("date") if dimension == "dates" else F.lit(NO_KEY)


def _with_extra_member(members: DataFrame, dimension: str) -> DataFrame:
    """One row per key, and the extra member with no attributes."""
    key = DIMENSION_KEYS[dimension]
    members = members.where(F.col(key).isNotNull()).dropDuplicates([key])
    extra = members.sparkSession.range(1).select(_no_key(dimension).alias(key))
    return members.unionByName(extra, allowMissingColumns=True)


def dimensions(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The four dimensions, from the raw tables by name."""
    members = {
        "customers": model.dim_customers(tables["buyers"]),
        "dates": model.dim_calendar_complete(tables["shop_orders"]),
        "products": model.dim_products(tables["products"], tables["category_names"]),
        "sellers": model.dim_sellers(tables["sellers"]),
    }
    return {name: _with_extra_member(df, name) for name, df in members.items()}


def _matched(facts: DataFrame, dimension: str, members: DataFrame) -> DataFrame:
    """``facts`` with the key of ``dimension`` where it has such a member, otherwise that of the extra one."""
    key = DIMENSION_KEYS[dimension]
    known = members.select(key, F.lit(True).alias("_known"))
    return facts.join(known, key, "left").withColumn(key, F.when(F.col("_known"), F.col(key)).otherwise(_no_key(dimension))).drop("_known")


def order_facts(tables: Mapping[str, DataFrame], dims: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order, with its best review and the sum of its payments."""
    orders = tables["shop_orders"].dropDuplicates(["order_id"]).select(
        "order_id",
        "customer_id",
        F.to_date(parse_milestone("order_purchase_timestamp")).alias("date_key"),
        "order_status",
    )
    for name in FACT_KEYS["order_facts"]:
        orders = _matched(orders, name, dims[name])
    payments = model.order_payment_totals(tables["order_payments"]).select("order_id", "payment_value")
    return (
        orders.join(model.order_review_scores(tables["order_reviews"]), "order_id", "left")
        .join(payments, "order_id", "left")
        .select("order_id", "customer_id", "date_key", "order_status", "review_score", "payment_value")
    )


def item_facts(tables: Mapping[str, DataFrame], dims: Mapping[str, DataFrame], orders: DataFrame) -> DataFrame:
    """One row per item sold; customer and date are those of its row in ``orders``."""
    items = (
        tables["order_items"]
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .join(orders.select("order_id", "customer_id", "date_key"), "order_id", "left")
        .withColumn("customer_id", F.coalesce("customer_id", _no_key("customers")))
        .withColumn("date_key", F.coalesce("date_key", _no_key("dates")))
    )
    for name in ("products", "sellers"):
        items = _matched(items, name, dims[name])
    total = (F.col("price") + F.col("freight_value")).cast(MONEY)
    keys = [DIMENSION_KEYS[d] for d in FACT_KEYS["item_facts"]]
    return items.select("order_id", "order_item_id", *keys, "price", "freight_value", total.alias("item_total"))


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/star/{name}"


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_COMMIT).parquet(_path(root, "commits"))


def read_table(spark: SparkSession, root: str, name: str, release: str | None = None) -> DataFrame:
    """A table of the committed release, or of the one named."""
    if release is None:
        release = _commits(spark, root).orderBy(F.desc("number")).first()["release"]
    return spark.read.parquet(f"{_path(root, name)}/release={release}")


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise if a dimension has a key twice or a fact points to no member."""
    for name, key in DIMENSION_KEYS.items():
        if not tables[name].groupBy(key).count().where("count > 1").isEmpty():
            raise ValueError(f"{name}: {key} isn't unique")
    for fact, dims in FACT_KEYS.items():
        for name in dims:
            key = DIMENSION_KEYS[name]
            if not tables[fact].select(key).distinct().join(tables[name], key, "left_anti").isEmpty():
                raise ValueError(f"{fact}: some {key} isn't in {name}")


def publish(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Build a release from the raw tables, check its keys and switch readers to it; returns its tables."""
    release = uuid.uuid4().hex
    out: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> None:
        df.write.parquet(f"{_path(root, name)}/release={release}")
        out[name] = read_table(spark, root, name, release)

    for name, df in dimensions(tables).items():
        write(name, df)
    write("order_facts", order_facts(tables, out))
    write("item_facts", item_facts(tables, out, out["order_facts"]))
    check_keys(out)
    commits = _path(root, "commits")
    # An empty write makes sure that there is a folder to read.
    spark.createDataFrame([], _COMMIT).write.mode("append").parquet(commits)
    number = (_commits(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    spark.createDataFrame([(number, release)], _COMMIT).coalesce(1).write.mode("append").parquet(commits)
    return out


def create_views(spark: SparkSession, root: str, database: str) -> None:
    """SQL views ``database.<table>`` that always show the committed release.

    The release is looked up by each query, so later builds need no new views.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    newest = f"(SELECT max_by(release, number) FROM parquet.`{_path(root, 'commits')}`)"
    for name in (*DIMENSION_KEYS, *FACT_KEYS):
        columns = ", ".join(f"`{c}`" for c in read_table(spark, root, name).columns)
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS "
            f"SELECT {columns} FROM parquet.`{_path(root, name)}` WHERE release = {newest}"
        )


def relationships(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per fact and dimension: rows on both sides, fact rows without a real member, and the fact's total."""
    facts, members = [], []
    for fact, dims in FACT_KEYS.items():
        missing = [F.count_if(F.col(DIMENSION_KEYS[d]) == _no_key(d)).alias(d) for d in dims]
        sums = tables[fact].agg(F.count(F.lit(1)).alias("fact_rows"), F.sum(_MEASURE[fact]).cast(MONEY).alias("fact_total"), *missing)
        facts.append(sums.unpivot(["fact_rows", "fact_total"], list(dims), "dimension", "unmatched_rows").withColumn("fact", F.lit(fact)))
    for name in DIMENSION_KEYS:
        members.append(tables[name].agg(F.lit(name).alias("dimension"), F.count(F.lit(1)).alias("dimension_rows")))
    return (
        reduce(DataFrame.unionByName, facts)
        .join(reduce(DataFrame.unionByName, members), "dimension")
        .select("fact", "dimension", "fact_rows", "dimension_rows", "unmatched_rows", "fact_total")
    )


RELATIONSHIPS_SQL = f"""WITH {model.PARSED_ORDERS_CTE},
days AS (SELECT min(CAST(order_purchase_timestamp AS DATE)) lo, max(CAST(order_purchase_timestamp AS DATE)) hi FROM parsed_orders),
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp IS NULL AS no_date FROM parsed_orders),
pay AS (SELECT order_id, sum(payment_value) v FROM (SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments) GROUP BY 1),
orders_f AS (SELECT o.*, o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM buyers) AS no_customer, pay.v FROM o LEFT JOIN pay USING (order_id)),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price + freight_value AS total FROM order_items),
items_f AS (SELECT i.*, coalesce(no_customer, true) AS no_customer, coalesce(no_date, true) AS no_date,
  product_id NOT IN (SELECT product_id FROM products) AS no_product, seller_id NOT IN (SELECT seller_id FROM sellers) AS no_seller
  FROM i LEFT JOIN orders_f USING (order_id)),
sizes AS (SELECT (SELECT count(DISTINCT customer_id) + 1 FROM buyers) AS customers, (SELECT date_diff('day', lo, hi) + 2 FROM days) AS dates,
  (SELECT count(DISTINCT product_id) + 1 FROM products) AS products, (SELECT count(DISTINCT seller_id) + 1 FROM sellers) AS sellers),
orders_t AS (SELECT count(*) n, count_if(no_customer) c, count_if(no_date) d, CAST(sum(v) AS DECIMAL(18,2)) v FROM orders_f),
items_t AS (SELECT count(*) n, count_if(no_customer) c, count_if(no_date) d, count_if(no_product) p, count_if(no_seller) s,
  CAST(sum(total) AS DECIMAL(18,2)) v FROM items_f)
SELECT 'order_facts' AS fact, 'customers' AS dimension, n AS fact_rows, customers AS dimension_rows, CAST(c AS BIGINT) AS unmatched_rows, v AS fact_total
  FROM orders_t, sizes
UNION ALL SELECT 'order_facts', 'dates', n, dates, d, v FROM orders_t, sizes
UNION ALL SELECT 'item_facts', 'customers', n, customers, c, v FROM items_t, sizes
UNION ALL SELECT 'item_facts', 'dates', n, dates, d, v FROM items_t, sizes
UNION ALL SELECT 'item_facts', 'products', n, products, p, v FROM items_t, sizes
UNION ALL SELECT 'item_facts', 'sellers', n, sellers, s, v FROM items_t, sizes"""
