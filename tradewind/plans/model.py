"""Star schema: the four dimensions, the calendar and the two order-item facts.

``fact_order_items`` is the project's fact exactly as modelled: every review
and payment line of an order multiplies its item rows ("fan-out"), which every
downstream report inherits. ``fact_item_grain`` is the corrected fact with one
row per sold item; reviews and payments are collapsed per order first.

Join plan: orders meet buyers on ``customer_id`` first (both are order-sized),
so the item, review and payment joins that follow all share one
``order_id`` hash partitioning and the largest table, ``order_items``, is
shuffled exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.calendar import CALENDAR_SQL_COLUMNS, calendar_attributes
from tradewind.functions.numeric import MONEY
from tradewind.functions.timeparse import (
    MILESTONES,
    parse_milestone,
    parse_milestone_sql,
    whole_days_between,
)

FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "order_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "price",
    "freight_value",
    "item_total",
    "is_late_delivery",
    "delivery_delay_days",
    "review_score",
    "payment_type",
    "payment_value",
)


def normalize_order_timestamps(shop_orders: DataFrame) -> DataFrame:
    """Every order line with its five milestones parsed into ``timestamp_ntz``."""
    return shop_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_milestone(c).alias(c) for c in MILESTONES],
    )


def dim_customers(buyers: DataFrame) -> DataFrame:
    """Customer dimension: buyer lines projected, unchanged and not deduplicated."""
    return buyers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def dim_sellers(sellers: DataFrame) -> DataFrame:
    """Seller dimension: seller lines projected, unchanged and not deduplicated."""
    return sellers.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Products with their English category name, ``'unknown'`` when there is none.

    The translation list is a fixed-size lookup (one line per category), so it
    is small, so the planner broadcasts it and the product side is not shuffled.
    """
    lookup = category_names.select("product_category_name", "product_category_name_english")
    joined = products.join(lookup, "product_category_name", "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("product_category_name_english"), F.lit("unknown")).alias(
            "product_category_name_english"
        ),
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def purchase_dates(shop_orders: DataFrame) -> DataFrame:
    """Each order line's parsed purchase time and its calendar date (a conversion spot check)."""
    ts = parse_milestone("order_purchase_timestamp")
    return shop_orders.select(ts.alias("order_purchase_timestamp"), F.to_date(ts).alias("date"))


def dim_date(shop_orders: DataFrame) -> DataFrame:
    """Calendar attributes of every day with a parsed purchase time.

    Dates are deduplicated before formatting, so the string work runs once per day.
    """
    days = (
        shop_orders.select(F.to_date(parse_milestone("order_purchase_timestamp")).alias("d"))
        .where(F.col("d").isNotNull())
        .distinct()
    )
    return days.select(*calendar_attributes(F.col("d")))


def dim_calendar_complete(shop_orders: DataFrame) -> DataFrame:
    """Gap-free calendar from the first to the last purchase day, with order lines per day.

    The per-day counts are aggregated first (one row per day), and the day
    range is generated from their min and max, so its size is bounded by the
    span of the calendar rather than by the data volume.
    """
    per_day = (
        shop_orders.select(F.to_date(parse_milestone("order_purchase_timestamp")).alias("d"))
        .where(F.col("d").isNotNull())
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("order_lines"))
    )
    span = per_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
    joined = days.join(per_day, "d", "left")
    return joined.select(
        *calendar_attributes(F.col("d")),
        F.coalesce(F.col("order_lines"), F.lit(0)).cast("bigint").alias("order_lines"),
    )


def _fact_select(joined: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    deliv = F.col("order_delivered_customer_date")
    est = F.col("order_estimated_delivery_date")
    measures: dict[str, Column] = {
        "order_date": F.to_date("order_purchase_timestamp"),
        "item_total": (F.col("price") + F.col("freight_value")).cast(MONEY),
        "is_late_delivery": F.when(deliv > est, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "delivery_delay_days": whole_days_between(deliv, est),
    }
    cols = [measures[c].alias(c) if c in measures else F.col(c) for c in FACT_COLUMNS]
    return joined.select(*cols, *extra)


def _orders_with_buyers(orders: DataFrame, buyers: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    parsed = normalize_order_timestamps(orders).drop("order_status")
    return parsed.join(buyers.select("customer_id", "customer_unique_id", *extra), "customer_id")


def fact_order_items(
    order_items: DataFrame,
    shop_orders: DataFrame,
    buyers: DataFrame,
    order_reviews: DataFrame,
    order_payments: DataFrame,
) -> DataFrame:
    """The project's fact: items joined to order, buyer, reviews and payments, fan-out kept.

    An order yields items x max(1, reviews) x max(1, payments) rows; repeat
    lines multiply too. Unmatched items, orders or buyers drop out.
    """
    items = order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    reviews = order_reviews.select("order_id", "review_score")
    payments = order_payments.select("order_id", "payment_type", "payment_value")
    joined = (
        items.join(_orders_with_buyers(shop_orders, buyers), "order_id")
        .join(reviews, "order_id", "left")
        .join(payments, "order_id", "left")
    )
    return _fact_select(joined)


def order_review_scores(order_reviews: DataFrame) -> DataFrame:
    """Highest review score per order (NULL scores skipped)."""
    return order_reviews.groupBy("order_id").agg(F.max("review_score").alias("review_score"))


def order_payment_totals(order_payments: DataFrame) -> DataFrame:
    """Per order: summed value of its distinct payment lines and the type of its largest line.

    Ties on the largest value go to the alphabetically first type. The
    aggregation is map-side combined, so hot orders never gather in one task.
    """
    lines = order_payments.select("order_id", "payment_sequential", "payment_type", "payment_value").distinct()
    largest = F.min(F.struct((-F.col("payment_value")).alias("v"), F.col("payment_type").alias("t")))
    return lines.groupBy("order_id").agg(
        F.sum("payment_value").cast(MONEY).alias("payment_value"),
        largest.getField("t").alias("payment_type"),
    )


def fact_item_grain(
    order_items: DataFrame,
    shop_orders: DataFrame,
    buyers: DataFrame,
    order_reviews: DataFrame,
    order_payments: DataFrame,
    buyer_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Corrected fact: exactly one row per matched (order_id, order_item_id).

    Repeat lines of items, orders and buyers count once; reviews collapse to
    the highest score and payments to their sum, so revenue is never multiplied.
    Items are hash-partitioned by ``order_id`` before their de-duplication,
    which then satisfies the joins on ``order_id`` without a second shuffle.

    ``buyer_columns`` appends place columns of the row's buyer line (for
    example ``customer_state``) from the same join, saving a second pass.
    """
    items = (
        order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
    )
    orders = shop_orders.dropDuplicates(["order_id"])
    people = buyers.dropDuplicates(["customer_id"])
    joined = (
        items.join(_orders_with_buyers(orders, people, buyer_columns), "order_id")
        .join(order_review_scores(order_reviews), "order_id", "left")
        .join(order_payment_totals(order_payments), "order_id", "left")
    )
    return _fact_select(joined, buyer_columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views by name).
# ---------------------------------------------------------------------------

PARSED_ORDERS_CTE = f"""parsed_orders AS (
  SELECT order_id, customer_id, order_status,
    {parse_milestone_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
    {parse_milestone_sql('order_approved_at')} AS order_approved_at,
    {parse_milestone_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {parse_milestone_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
    {parse_milestone_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM shop_orders)"""

_FACT_SELECT_SQL = """SELECT i.order_id, i.order_item_id, o.customer_id, b.customer_unique_id, i.product_id, i.seller_id,
    CAST(o.order_purchase_timestamp AS DATE) AS order_date,
    o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
    o.order_estimated_delivery_date, i.price, i.freight_value,
    CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS item_total,
    CAST(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER)
      AS is_late_delivery,
    CAST(extract(day FROM (o.order_delivered_customer_date - o.order_estimated_delivery_date)) AS BIGINT)
      AS delivery_delay_days,
    r.review_score, p.payment_type, p.payment_value"""

# CTE "fact": the fan-out fact over the raw tables.
FACT_ORDER_ITEMS_CTE = f"""{PARSED_ORDERS_CTE},
fact AS (
  {_FACT_SELECT_SQL}
  FROM order_items i
  JOIN parsed_orders o ON i.order_id = o.order_id
  JOIN buyers b ON b.customer_id = o.customer_id
  LEFT JOIN order_reviews r ON i.order_id = r.order_id
  LEFT JOIN order_payments p ON i.order_id = p.order_id)"""

# CTE "fact": the one-row-per-item fact over the raw tables.
FACT_ITEM_GRAIN_CTE = f"""{PARSED_ORDERS_CTE},
items_d AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value FROM order_items),
orders_d AS (SELECT DISTINCT * FROM parsed_orders),
buyers_d AS (SELECT DISTINCT customer_id, customer_unique_id FROM buyers),
review_d AS (SELECT order_id, max(review_score) AS review_score FROM order_reviews GROUP BY order_id),
pay_lines AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_value FROM order_payments),
pay_d AS (
  SELECT order_id, CAST(sum(payment_value) AS DECIMAL(18,2)) AS payment_value,
    arg_min(payment_type, (-payment_value, payment_type)) AS payment_type
  FROM pay_lines GROUP BY order_id),
fact AS (
  {_FACT_SELECT_SQL}
  FROM items_d i
  JOIN orders_d o ON i.order_id = o.order_id
  JOIN buyers_d b ON b.customer_id = o.customer_id
  LEFT JOIN review_d r ON i.order_id = r.order_id
  LEFT JOIN pay_d p ON i.order_id = p.order_id)"""

FACT_ORDER_ITEMS_SQL = f"WITH {FACT_ORDER_ITEMS_CTE}\nSELECT * FROM fact"
FACT_ITEM_GRAIN_SQL = f"WITH {FACT_ITEM_GRAIN_CTE}\nSELECT * FROM fact"

NORMALIZE_ORDER_TIMESTAMPS_SQL = f"WITH {PARSED_ORDERS_CTE}\nSELECT * FROM parsed_orders"

DIM_CUSTOMERS_SQL = """SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM buyers"""

DIM_SELLERS_SQL = "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers"

DIM_PRODUCTS_SQL = """SELECT p.product_id, p.product_category_name,
  COALESCE(t.product_category_name_english, 'unknown') AS product_category_name_english,
  p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products p LEFT JOIN category_names t ON p.product_category_name = t.product_category_name"""

# CTE "dim_products_v" for reports that join products.
DIM_PRODUCTS_CTE = f"dim_products_v AS ({DIM_PRODUCTS_SQL})"

PURCHASE_DATES_SQL = f"""WITH {PARSED_ORDERS_CTE}
SELECT order_purchase_timestamp, CAST(order_purchase_timestamp AS DATE) AS date FROM parsed_orders"""

DIM_DATE_SQL = f"""WITH {PARSED_ORDERS_CTE},
days AS (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM parsed_orders
         WHERE order_purchase_timestamp IS NOT NULL)
SELECT {CALENDAR_SQL_COLUMNS}
FROM days"""

DIM_CALENDAR_COMPLETE_SQL = f"""WITH {PARSED_ORDERS_CTE},
per_day AS (SELECT CAST(order_purchase_timestamp AS DATE) AS d, count(*) AS order_lines
            FROM parsed_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM per_day)
SELECT {CALENDAR_SQL_COLUMNS},
  CAST(coalesce(per_day.order_lines, 0) AS BIGINT) AS order_lines
FROM days LEFT JOIN per_day USING (d)"""
