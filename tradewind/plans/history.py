"""People over time: where they lived at each purchase, and when they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timeparse import parse_milestone
from tradewind.plans.model import FACT_ITEM_GRAIN_CTE, PARSED_ORDERS_CTE


def dim_customer_history(shop_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per person and stay at a postal prefix, with the time from which and until which it holds.

    A person's orders are put in time; those of one moment count as one, whose
    address is that of the largest order id. Each change of the prefix starts a
    version, also a return to an earlier one.
    """
    orders = shop_orders.dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", parse_milestone("order_purchase_timestamp").alias("at")
    )
    homes = buyers.dropDuplicates(["customer_id"]).select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    address = F.struct("order_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    moments = (
        orders.where("at IS NOT NULL")
        .join(homes, "customer_id")
        .groupBy("customer_unique_id", "at")
        .agg(F.max_by(address, "order_id").alias("home"), F.count(F.lit(1)).alias("orders"))
    )
    in_time = Window.partitionBy("customer_unique_id").orderBy("at")
    prefix = F.col("home.customer_zip_code_prefix")
    moved = F.when(F.row_number().over(in_time) == 1, 1).otherwise((~prefix.eqNullSafe(F.lag(prefix).over(in_time))).cast("int"))
    versions = (
        moments.withColumn("moved", moved)
        .withColumn("version", F.sum("moved").over(in_time).cast("int"))
        .groupBy("customer_unique_id", "version")
        .agg(F.max_by("home", "at").alias("home"), F.min("at").alias("valid_from"), F.sum("orders").alias("orders"))
    )
    until = F.lead("valid_from").over(Window.partitionBy("customer_unique_id").orderBy("version"))
    return versions.withColumn("valid_to", until).select(
        "customer_unique_id",
        "version",
        *[F.col(f"home.{c}").alias(c) for c in ("customer_zip_code_prefix", "customer_city", "customer_state")],
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "orders",
    )


DIM_CUSTOMER_HISTORY_SQL = f"""WITH {PARSED_ORDERS_CTE},
o AS (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp AS t FROM parsed_orders WHERE order_purchase_timestamp IS NOT NULL),
b AS (SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix AS zip, customer_city, customer_state FROM buyers),
m AS (SELECT customer_unique_id AS u, t, order_id, zip, customer_city, customer_state, count(*) OVER (PARTITION BY customer_unique_id, t) AS n
  FROM o JOIN b USING (customer_id) QUALIFY row_number() OVER (PARTITION BY customer_unique_id, t ORDER BY order_id DESC) = 1),
c AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR zip IS DISTINCT FROM lag(zip) OVER w THEN 1 ELSE 0 END AS moved FROM m WINDOW w AS (PARTITION BY u ORDER BY t)),
v AS (SELECT *, sum(moved) OVER (PARTITION BY u ORDER BY t) AS version FROM c),
g AS (SELECT u, version, arg_max((zip, customer_city, customer_state), t) AS home, min(t) AS valid_from, sum(n) AS orders FROM v GROUP BY u, version)
SELECT u AS customer_unique_id, CAST(version AS INTEGER) AS version, home[1] AS customer_zip_code_prefix, home[2] AS customer_city,
  home[3] AS customer_state, valid_from, lead(valid_from) OVER (PARTITION BY u ORDER BY version) AS valid_to,
  lead(valid_from) OVER (PARTITION BY u ORDER BY version) IS NULL AS is_current, CAST(orders AS BIGINT) AS orders FROM g"""


def second_purchase_curve(fact: DataFrame) -> DataFrame:
    """Share of first-time buyers back within so many days, by how their first delivery went.

    People whose second purchase may still come count only for as long as they
    have been observed (Kaplan-Meier). ``fact`` has one row per item. People are
    added up per day before the curve is drawn, so it has one row per day at most.
    """
    delivery = (
        F.when(F.col("order_delivered_customer_date").isNull(), "undelivered")
        .when(F.col("is_late_delivery") == 1, "late")
        .otherwise("on_time")
    )
    orders = (
        fact.where("order_date IS NOT NULL")
        .groupBy("customer_unique_id", "order_id")
        .agg(F.min("order_date").alias("day"), F.min(delivery).alias("delivery"))
    )
    first = F.min(F.struct("day", "order_id", "delivery"))
    # The second order is the least but one; only two are kept while merging.
    people = orders.groupBy("customer_unique_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
    again = (
        orders.join(people.where("n > 1"), "customer_unique_id")
        .where("order_id != first.order_id")
        .groupBy("customer_unique_id")
        .agg(F.min("day").alias("second"))
    )
    last = orders.agg(F.max("day").alias("last_day"))
    counts = (
        people.join(again, "customer_unique_id", "left")
        .groupBy(F.col("first.delivery").alias("first_delivery"), F.col("first.day").alias("start"), "second")
        .agg(F.count(F.lit(1)).alias("people"))
        .withColumn("last_day", last.scalar())
        .groupBy("first_delivery", F.date_diff(F.coalesce("second", "last_day"), "start").alias("days"))
        .agg(F.sum("people").alias("leaving"), F.sum(F.when(F.col("second").isNotNull(), F.col("people")).otherwise(0)).alias("returned"))
    )
    in_time = Window.partitionBy("first_delivery").orderBy("days")
    later = Window.partitionBy("first_delivery").orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("leaving").over(later)).where("returned > 0")
    # All returned: nobody stays away, whatever comes after.
    stays = F.when(F.col("returned") < F.col("at_risk"), F.log1p(-F.col("returned") / F.col("at_risk"))).otherwise(F.lit(float("-inf")))
    return at_risk.select(
        "first_delivery", "days", "at_risk", "returned", (-100 * F.expm1(F.sum(stays).over(in_time))).alias("returned_pct")
    )


SECOND_PURCHASE_CURVE_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE},
o AS (SELECT customer_unique_id AS u, order_id, min(order_date) AS d, bool_or(is_late_delivery = 1) AS late,
    bool_or(order_delivered_customer_date IS NOT NULL) AS delivered FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER w AS i, lead(d) OVER w AS second FROM o WINDOW w AS (PARTITION BY u ORDER BY d, order_id)),
p AS (SELECT CASE WHEN NOT delivered THEN 'undelivered' WHEN late THEN 'late' ELSE 'on_time' END AS first_delivery,
    second IS NOT NULL AS back, date_diff('day', d, coalesce(second, (SELECT max(d) FROM o))) AS days FROM r WHERE i = 1),
g AS (SELECT first_delivery, days, count(*) AS n, count_if(back) AS returned FROM p GROUP BY 1, 2),
k AS (SELECT *, sum(n) OVER (PARTITION BY first_delivery ORDER BY days DESC) AS at_risk FROM g)
SELECT first_delivery, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, CAST(returned AS BIGINT) AS returned,
  100 * (1 - CASE WHEN min(at_risk - returned) OVER w = 0 THEN 0 ELSE exp(sum(ln(greatest(1 - returned / at_risk, 1e-300))) OVER w) END) AS returned_pct
FROM k WHERE returned > 0 WINDOW w AS (PARTITION BY first_delivery ORDER BY days)"""
