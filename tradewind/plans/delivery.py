"""Delivery, shipping and review-experience reports.

Durations are exact: the difference of two zone-free timestamps is taken in
whole seconds, and a mean in days or hours is the exact seconds total divided
by ``86400 * n`` or ``3600 * n`` before the half-away-from-zero rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start
from tradewind.functions.numeric import pct_r2, pct_r2_sql, r2_sql, ratio_r2
from tradewind.functions.text import has_text, trim_ws
from tradewind.functions.timeparse import seconds_between
from tradewind.plans.model import PARSED_ORDERS_CTE, normalize_order_timestamps, order_review_scores

DAY = 86400
HOUR = 3600


def _distinct_orders(shop_orders: DataFrame) -> DataFrame:
    return normalize_order_timestamps(shop_orders.distinct())


def delivery_performance_monthly(shop_orders: DataFrame) -> DataFrame:
    """Per purchase month: orders, delivered, late, on-time rate and mean delivery time in days."""
    o = _distinct_orders(shop_orders).where(F.col("order_purchase_timestamp").isNotNull())
    delivered = F.col("order_delivered_customer_date")
    late = delivered > F.col("order_estimated_delivery_date")
    g = o.groupBy(month_start(F.to_date("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(delivered).alias("delivered_orders"),
        F.count_if(delivered.isNotNull() & late).alias("late_orders"),
        F.sum(seconds_between(delivered, F.col("order_purchase_timestamp"))).alias("secs"),
    )
    return g.select(
        "month",
        F.col("orders").cast("bigint"),
        F.col("delivered_orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        pct_r2(F.col("delivered_orders") - F.col("late_orders"), F.col("delivered_orders")).alias("on_time_pct"),
        ratio_r2(F.col("secs"), F.col("delivered_orders") * DAY).alias("avg_delivery_days"),
    )


def _secs_sql(later: str, earlier: str) -> str:
    return f"(epoch_us({later}) - epoch_us({earlier})) // 1000000"


DELIVERY_PERFORMANCE_MONTHLY_SQL = f"""WITH {PARSED_ORDERS_CTE},
o AS (SELECT DISTINCT * FROM parsed_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, count(*) AS orders,
  count(order_delivered_customer_date) AS delivered_orders,
  count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END) AS late_orders,
  {pct_r2_sql('count(order_delivered_customer_date) - count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END)', 'count(order_delivered_customer_date)')} AS on_time_pct,
  {r2_sql(f"sum({_secs_sql('order_delivered_customer_date', 'order_purchase_timestamp')})", f'count(order_delivered_customer_date) * {DAY}')} AS avg_delivery_days
FROM o GROUP BY 1"""


def delivered_orders_with_state(shop_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct delivered order lines (purchase and delivery parsed) with their buyer's state."""
    o = _distinct_orders(shop_orders).where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    )
    people = buyers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    return o.join(people, "customer_id")


def delivery_time_by_state(shop_orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, delivery time, deviation from the promise, late rate."""
    o = delivered_orders_with_state(shop_orders, buyers)
    deliv, est = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    g = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(seconds_between(deliv, F.col("order_purchase_timestamp"))).alias("secs"),
        F.sum(seconds_between(deliv, est)).alias("vs_est_secs"),
        F.count(est).alias("with_est"),
        F.count_if(deliv > est).alias("late"),
    )
    return g.select(
        "customer_state",
        F.col("n").cast("bigint").alias("delivered_orders"),
        ratio_r2(F.col("secs"), F.col("n") * DAY).alias("avg_delivery_days"),
        ratio_r2(F.col("vs_est_secs"), F.col("with_est") * DAY).alias("avg_days_vs_estimate"),
        pct_r2(F.col("late"), F.col("n")).alias("late_pct"),
    )


_DELIVERED_WITH_STATE_CTE = f"""{PARSED_ORDERS_CTE},
o AS (SELECT DISTINCT * FROM parsed_orders
      WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
b AS (SELECT DISTINCT customer_id, customer_state FROM buyers),
d AS (SELECT o.*, b.customer_state FROM o JOIN b ON o.customer_id = b.customer_id)"""

DELIVERY_TIME_BY_STATE_SQL = f"""WITH {_DELIVERED_WITH_STATE_CTE}
SELECT customer_state, count(*) AS delivered_orders,
  {r2_sql(f"sum({_secs_sql('order_delivered_customer_date', 'order_purchase_timestamp')})", f'count(*) * {DAY}')} AS avg_delivery_days,
  {r2_sql(f"sum({_secs_sql('order_delivered_customer_date', 'order_estimated_delivery_date')})", f'count(order_estimated_delivery_date) * {DAY}')} AS avg_days_vs_estimate,
  {pct_r2_sql('count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END)', 'count(*)')} AS late_pct
FROM d GROUP BY customer_state"""


def approx_delivery_days_quantiles(shop_orders: DataFrame, buyers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer state: delivered orders and approximate median and 90th percentile of delivery days.

    ``percentile_approx`` keeps a bounded quantile summary per state and merges
    summaries across tasks; its rank error is at most ``1 / accuracy`` of the rows.
    """
    o = delivered_orders_with_state(shop_orders, buyers)
    days = seconds_between(F.col("order_delivered_customer_date"), F.col("order_purchase_timestamp")) / F.lit(
        float(DAY)
    )
    g = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered_orders"),
        F.percentile_approx(days, [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select(
        "customer_state",
        "delivered_orders",
        F.col("q")[0].cast("double").alias("p50_days"),
        F.col("q")[1].cast("double").alias("p90_days"),
    )


def seller_shipping_sla(order_items: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Per seller: items, shipped items, items handed to the carrier after the limit, handover speed."""
    items = order_items.distinct().select("order_id", "seller_id", "shipping_limit_date")
    orders = _distinct_orders(shop_orders).select(
        "order_id", "order_purchase_timestamp", "order_delivered_carrier_date"
    )
    j = items.join(orders, "order_id")
    carrier, purchase = F.col("order_delivered_carrier_date"), F.col("order_purchase_timestamp")
    g = j.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count(carrier).alias("shipped"),
        F.count_if(carrier > F.col("shipping_limit_date")).alias("late"),
        F.sum(seconds_between(carrier, purchase)).alias("secs"),
        F.count_if(carrier.isNotNull() & purchase.isNotNull()).alias("timed"),
    )
    return g.select(
        "seller_id",
        F.col("items").cast("bigint"),
        F.col("shipped").cast("bigint").alias("shipped_items"),
        F.col("late").cast("bigint").alias("late_handover_items"),
        pct_r2(F.col("late"), F.col("shipped")).alias("late_handover_pct"),
        ratio_r2(F.col("secs"), F.col("timed") * HOUR).alias("avg_hours_to_handover"),
    )


SELLER_SHIPPING_SLA_SQL = f"""WITH {PARSED_ORDERS_CTE},
it AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT * FROM parsed_orders),
j AS (SELECT it.seller_id, it.shipping_limit_date, o.order_purchase_timestamp AS p, o.order_delivered_carrier_date AS c
      FROM it JOIN o ON it.order_id = o.order_id)
SELECT seller_id, count(*) AS items, count(c) AS shipped_items,
  count(CASE WHEN c > shipping_limit_date THEN 1 END) AS late_handover_items,
  {pct_r2_sql('count(CASE WHEN c > shipping_limit_date THEN 1 END)', 'count(c)')} AS late_handover_pct,
  {r2_sql(f"sum({_secs_sql('c', 'p')})", f'count(CASE WHEN c IS NOT NULL AND p IS NOT NULL THEN 1 END) * {HOUR}')} AS avg_hours_to_handover
FROM j GROUP BY seller_id"""


# Lateness buckets by hours of delivery after the estimate: upper bound (inclusive) and label.
DELAY_BUCKETS = ((0, "on_time"), (24, "late_1_day"), (72, "late_2_3_days"), (168, "late_4_7_days"))
LAST_DELAY_BUCKET = "late_8_plus_days"
UNDELIVERED = "undelivered"


def review_score_by_delay(shop_orders: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """Per lateness bucket: orders, reviewed orders, mean score and share of 1-2 star scores."""
    o = _distinct_orders(shop_orders)
    deliv, est = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    secs = seconds_between(deliv, est)
    bucket = F.when(deliv.isNull() | est.isNull(), F.lit(UNDELIVERED))
    for hours, label in DELAY_BUCKETS:
        bucket = bucket.when(secs <= hours * HOUR, F.lit(label))
    bucket = bucket.otherwise(F.lit(LAST_DELAY_BUCKET))
    scores = order_reviews.groupBy("order_id").agg(F.max("review_score").alias("score"))
    j = o.select("order_id", bucket.alias("delay_bucket")).join(scores, "order_id", "left")
    g = j.groupBy("delay_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("score").alias("reviewed"),
        F.sum("score").alias("score_sum"),
        F.count_if(F.col("score") <= 2).alias("low"),
    )
    return g.select(
        "delay_bucket",
        F.col("orders").cast("bigint"),
        F.col("reviewed").cast("bigint").alias("reviewed_orders"),
        ratio_r2(F.col("score_sum"), F.col("reviewed")).alias("avg_review_score"),
        pct_r2(F.col("low"), F.col("reviewed")).alias("low_score_pct"),
    )


_BUCKET_SQL = (
    "CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'undelivered' "
    + " ".join(
        f"WHEN {_secs_sql('order_delivered_customer_date', 'order_estimated_delivery_date')} <= {h * HOUR} THEN '{label}'"
        for h, label in DELAY_BUCKETS
    )
    + f" ELSE '{LAST_DELAY_BUCKET}' END"
)

REVIEW_SCORE_BY_DELAY_SQL = f"""WITH {PARSED_ORDERS_CTE},
o AS (SELECT DISTINCT * FROM parsed_orders),
s AS (SELECT order_id, max(review_score) AS score FROM order_reviews GROUP BY order_id),
j AS (SELECT {_BUCKET_SQL} AS delay_bucket, s.score FROM o LEFT JOIN s ON o.order_id = s.order_id)
SELECT delay_bucket, count(*) AS orders, count(score) AS reviewed_orders,
  {r2_sql('sum(score)', 'count(score)')} AS avg_review_score,
  {pct_r2_sql('count(CASE WHEN score <= 2 THEN 1 END)', 'count(score)')} AS low_score_pct
FROM j GROUP BY delay_bucket"""


def review_profile_by_score(order_reviews: DataFrame) -> DataFrame:
    """Per review score: volume, written comments, comment length and answer speed."""
    r = order_reviews.distinct()
    msg, title = F.col("review_comment_message"), F.col("review_comment_title")
    answered = F.col("review_answer_timestamp")
    g = r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(has_text(msg)).alias("with_message"),
        F.count_if(has_text(title)).alias("with_title"),
        F.sum(F.when(has_text(msg), F.length(trim_ws(msg)))).alias("chars"),
        F.count(answered).alias("answered"),
        F.sum(seconds_between(answered, F.col("review_creation_date"))).alias("answer_secs"),
        F.count_if(answered.isNotNull() & F.col("review_creation_date").isNotNull()).alias("timed"),
    )
    return g.select(
        "review_score",
        F.col("reviews").cast("bigint"),
        F.col("with_message").cast("bigint"),
        F.col("with_title").cast("bigint"),
        ratio_r2(F.col("chars"), F.col("with_message")).alias("avg_message_chars"),
        F.col("answered").cast("bigint"),
        ratio_r2(F.col("answer_secs"), F.col("timed") * HOUR).alias("avg_answer_hours"),
    )


def _trim_ws_sql(c: str) -> str:
    return f"regexp_replace({c}, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"


REVIEW_PROFILE_BY_SCORE_SQL = f"""WITH r AS (SELECT DISTINCT * FROM order_reviews)
SELECT review_score, count(*) AS reviews,
  count(CASE WHEN length({_trim_ws_sql('review_comment_message')}) > 0 THEN 1 END) AS with_message,
  count(CASE WHEN length({_trim_ws_sql('review_comment_title')}) > 0 THEN 1 END) AS with_title,
  {r2_sql(f"sum(CASE WHEN length({_trim_ws_sql('review_comment_message')}) > 0 THEN length({_trim_ws_sql('review_comment_message')}) END)", f"count(CASE WHEN length({_trim_ws_sql('review_comment_message')}) > 0 THEN 1 END)")} AS avg_message_chars,
  count(review_answer_timestamp) AS answered,
  {r2_sql(f"sum({_secs_sql('review_answer_timestamp', 'review_creation_date')})", f'count(CASE WHEN review_answer_timestamp IS NOT NULL AND review_creation_date IS NOT NULL THEN 1 END) * {HOUR}')} AS avg_answer_hours
FROM r GROUP BY review_score"""


def weekday_hour_orders(shop_orders: DataFrame) -> DataFrame:
    """Distinct orders by weekday (0 = Sunday) and hour of the written purchase time."""
    o = normalize_order_timestamps(shop_orders).where(F.col("order_purchase_timestamp").isNotNull())
    ts = F.col("order_purchase_timestamp")
    return o.groupBy(
        (F.dayofweek(ts) - 1).cast("int").alias("day_of_week"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.countDistinct("order_id").cast("bigint").alias("orders"))


WEEKDAY_HOUR_ORDERS_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT CAST(dayofweek(order_purchase_timestamp) AS INTEGER) AS day_of_week,
  CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour, count(DISTINCT order_id) AS orders
FROM parsed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2"""


def late_delivery_causes(
    shop_orders: DataFrame, order_items: DataFrame, buyers: DataFrame, order_reviews: DataFrame
) -> DataFrame:
    """Per customer state and cause: late orders, their share of the state's, how late they were and how they were rated.

    The seller held an order up if it reached the carrier after the shipping
    limit of one of its items; otherwise the carrier did. The cause is unknown
    without a handover time or without items. Only late orders go into the joins.
    """
    carrier, deliv, est = (
        F.col(c) for c in ("order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date")
    )
    late = _distinct_orders(shop_orders).where(deliv > est)
    people = buyers.select("customer_id", "customer_state").dropDuplicates(["customer_id"])
    limits = order_items.groupBy("order_id").agg(F.min("shipping_limit_date").alias("first_limit"))
    cause = (
        F.when(carrier.isNull() | F.col("first_limit").isNull(), "unknown")
        .when(carrier > F.col("first_limit"), "seller")
        .otherwise("carrier")
    )
    g = (
        late.join(people, "customer_id", "left")
        .join(limits, "order_id", "left")
        .join(order_review_scores(order_reviews), "order_id", "left")
        .groupBy("customer_state", cause.alias("cause"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(seconds_between(deliv, est)).alias("secs"),
            F.sum("review_score").alias("score"),
            F.count("review_score").alias("scored"),
        )
    )
    # At most three rows per state.
    of_state = F.sum("n").over(Window.partitionBy("customer_state"))
    return g.select(
        "customer_state",
        "cause",
        F.col("n").alias("late_orders"),
        pct_r2(F.col("n"), of_state).alias("state_share_pct"),
        ratio_r2(F.col("secs"), F.col("n") * DAY).alias("avg_days_late"),
        ratio_r2(F.col("score"), F.col("scored")).alias("avg_review_score"),
    )


LATE_DELIVERY_CAUSES_SQL = f"""WITH {PARSED_ORDERS_CTE},
late AS (SELECT DISTINCT * FROM parsed_orders WHERE order_delivered_customer_date > order_estimated_delivery_date),
b AS (SELECT DISTINCT customer_id, customer_state FROM buyers),
l AS (SELECT order_id, min(shipping_limit_date) AS first_limit FROM order_items GROUP BY order_id),
r AS (SELECT order_id, max(review_score) AS score FROM order_reviews GROUP BY order_id),
c AS (SELECT customer_state, score,
    {_secs_sql('order_delivered_customer_date', 'order_estimated_delivery_date')} AS secs,
    CASE WHEN order_delivered_carrier_date IS NULL OR first_limit IS NULL THEN 'unknown'
      WHEN order_delivered_carrier_date > first_limit THEN 'seller' ELSE 'carrier' END AS cause
  FROM late LEFT JOIN b USING (customer_id) LEFT JOIN l USING (order_id) LEFT JOIN r USING (order_id)),
states AS (SELECT customer_state, count(*) AS n FROM c GROUP BY customer_state)
SELECT c.customer_state, cause, count(*) AS late_orders, {pct_r2_sql('count(*)', 'max(states.n)')} AS state_share_pct,
  {r2_sql('sum(secs)', f'count(*) * {DAY}')} AS avg_days_late, {r2_sql('sum(score)', 'count(score)')} AS avg_review_score
FROM c JOIN states ON c.customer_state IS NOT DISTINCT FROM states.customer_state GROUP BY c.customer_state, cause"""
