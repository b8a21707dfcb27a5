"""Sales, seller, category and geography reports over a fact.

Every report takes the fact as input, so the same code serves the fan-out
fact (the project's numbers) and the item-grain fact (true revenue).

Scale notes: reports that count distinct orders first collapse the fact to
one row per order with a map-side-combined aggregation, so the distinct
counts run over order-sized data instead of fan-out rows. Grouping by a
possibly hot key (one seller holds a tenth of all lines) is always an
aggregation with partial combine before the shuffle, never a window or a
collect over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start
from tradewind.functions.numeric import money, pct_r2, pct_r2_sql, r2_sql, ratio_r2
from tradewind.functions.text import canonical_city, canonical_state
from tradewind.operators.topn import top_n, top_rank_per_group
from tradewind.plans.model import DIM_PRODUCTS_CTE, FACT_ITEM_GRAIN_CTE, FACT_ORDER_ITEMS_CTE


def money_pct_r2(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` for two money amounts, rounded half away from zero."""
    return ratio_r2(part * 10000, whole * 100)


def _double_ratio(num: Column, den: Column) -> Column:
    """Unrounded ratio of exact totals, as a double (NULL over a zero denominator)."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# ---------------------------------------------------------------------------
# Monthly sales
# ---------------------------------------------------------------------------


def sales_summary(fact: DataFrame) -> DataFrame:
    """Monthly orders, customers, revenue, order value, rating and late-delivery rate.

    Ratings are averaged over fact rows (orders with more rows weigh more), as
    modelled. Rows with no order date form one NULL month, sorted last.
    """
    per_order = fact.groupBy(
        month_start(F.col("order_date")).alias("month"), "order_id", "customer_id"
    ).agg(
        F.sum("item_total").alias("revenue"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_n"),
        F.max("is_late_delivery").alias("late"),
    )
    monthly = per_order.groupBy("month").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("revenue"),
        F.sum("review_sum").alias("review_sum"),
        F.sum("review_n").alias("review_n"),
        F.countDistinct(F.when(F.col("late") == 1, F.col("order_id"))).alias("late_orders"),
    )
    return monthly.select(
        "month",
        F.col("total_orders").cast("bigint"),
        F.col("unique_customers").cast("bigint"),
        money(F.col("revenue")).alias("total_revenue"),
        ratio_r2(F.col("revenue"), F.col("total_orders")).alias("avg_order_value"),
        ratio_r2(F.col("review_sum"), F.col("review_n")).alias("avg_review_score"),
        pct_r2(F.col("late_orders"), F.col("total_orders")).alias("late_delivery_pct"),
    ).orderBy(F.col("month").asc_nulls_last())


def _sales_summary_sql(fact_cte: str) -> str:
    return f"""WITH {fact_cte}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
  count(DISTINCT order_id) AS total_orders,
  count(DISTINCT customer_id) AS unique_customers,
  CAST(sum(item_total) AS DECIMAL(18,2)) AS total_revenue,
  {r2_sql('sum(item_total)', 'count(DISTINCT order_id)')} AS avg_order_value,
  {r2_sql('sum(review_score)', 'count(review_score)')} AS avg_review_score,
  {pct_r2_sql('count(DISTINCT CASE WHEN is_late_delivery = 1 THEN order_id END)', 'count(DISTINCT order_id)')}
    AS late_delivery_pct
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST"""


MONTHLY_SALES_SQL = _sales_summary_sql(FACT_ORDER_ITEMS_CTE)
MONTHLY_SALES_ITEM_GRAIN_SQL = _sales_summary_sql(FACT_ITEM_GRAIN_CTE)


# ---------------------------------------------------------------------------
# Seller scorecard
# ---------------------------------------------------------------------------


def seller_order_summary(fact: DataFrame) -> DataFrame:
    """One row per (seller, order): revenue, highest review, largest delay, late flag."""
    return fact.groupBy("seller_id", "order_id").agg(
        money(F.sum("item_total")).alias("order_total_revenue"),
        F.max("review_score").alias("order_review_score"),
        F.max("delivery_delay_days").alias("order_delivery_delay"),
        F.max("is_late_delivery").alias("order_late_delivery"),
    )


SELLER_ORDER_SUMMARY_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}
SELECT seller_id, order_id, CAST(sum(item_total) AS DECIMAL(18,2)) AS order_total_revenue,
  max(review_score) AS order_review_score, max(delivery_delay_days) AS order_delivery_delay,
  max(is_late_delivery) AS order_late_delivery
FROM fact GROUP BY seller_id, order_id"""


def seller_performance(fact: DataFrame, sellers_dim: DataFrame) -> DataFrame:
    """Seller scorecard over seller orders joined to every seller line, revenue first.

    Sellers without sales are absent; an order with two sellers counts for both.
    Orders are added up per seller before the join, so a hot seller's orders never
    meet in one task; a repeated seller line then counts them again.
    """
    per_seller = seller_order_summary(fact).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_total_revenue").alias("revenue"),
        F.count("order_total_revenue").alias("revenue_n"),
        F.sum("order_review_score").alias("review_sum"),
        F.count("order_review_score").alias("review_n"),
        F.sum("order_delivery_delay").alias("delay_sum"),
        F.count("order_delivery_delay").alias("delay_n"),
        F.sum("order_late_delivery").alias("late_sum"),
        F.count_if(F.col("order_review_score") >= 4).alias("high_rated_orders"),
    )
    g = (
        per_seller.join(sellers_dim.select("seller_id", "seller_state"), "seller_id")
        .groupBy("seller_id", "seller_state")
        .agg(*[F.sum(c).alias(c) for c in per_seller.columns if c != "seller_id"])
    )
    return g.select(
        "seller_id",
        "seller_state",
        F.col("total_orders").cast("bigint"),
        money(F.col("revenue")).alias("total_revenue"),
        ratio_r2(F.col("revenue"), F.col("revenue_n")).alias("avg_order_value"),
        ratio_r2(F.col("review_sum"), F.col("review_n")).alias("avg_review_score"),
        ratio_r2(F.col("delay_sum"), F.col("delay_n")).alias("avg_delivery_delay"),
        pct_r2(F.col("late_sum"), F.col("total_orders")).alias("late_delivery_pct"),
        F.col("high_rated_orders").cast("bigint"),
    ).orderBy(F.col("total_revenue").desc_nulls_first())


SELLER_PERFORMANCE_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
sos AS (
  SELECT seller_id, order_id, sum(item_total) AS order_total_revenue, max(review_score) AS order_review_score,
    max(delivery_delay_days) AS order_delivery_delay, max(is_late_delivery) AS order_late_delivery
  FROM fact GROUP BY seller_id, order_id)
SELECT s.seller_id, s.seller_state, count(*) AS total_orders,
  CAST(sum(o.order_total_revenue) AS DECIMAL(18,2)) AS total_revenue,
  {r2_sql('sum(o.order_total_revenue)', 'count(o.order_total_revenue)')} AS avg_order_value,
  {r2_sql('sum(o.order_review_score)', 'count(o.order_review_score)')} AS avg_review_score,
  {r2_sql('sum(o.order_delivery_delay)', 'count(o.order_delivery_delay)')} AS avg_delivery_delay,
  {pct_r2_sql('sum(o.order_late_delivery)', 'count(*)')} AS late_delivery_pct,
  count(CASE WHEN o.order_review_score >= 4 THEN 1 END) AS high_rated_orders
FROM sos o JOIN sellers s ON o.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_state
ORDER BY total_revenue DESC NULLS FIRST"""


# ---------------------------------------------------------------------------
# Category scorecard
# ---------------------------------------------------------------------------


def product_order_summary(fact: DataFrame) -> DataFrame:
    """One row per (product, order, customer): revenue, highest price, highest review."""
    return fact.groupBy("product_id", "order_id", "customer_id").agg(
        money(F.sum("item_total")).alias("order_revenue"),
        F.max("price").alias("price"),
        F.max("review_score").alias("review_score"),
    )


PRODUCT_ORDER_SUMMARY_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}
SELECT product_id, order_id, customer_id, CAST(sum(item_total) AS DECIMAL(18,2)) AS order_revenue,
  max(price) AS price, max(review_score) AS review_score
FROM fact GROUP BY product_id, order_id, customer_id"""


def category_performance(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Category scorecard per English category ('unknown' included); nothing is rounded."""
    joined = product_order_summary(fact).join(
        products_dim.select("product_id", F.col("product_category_name_english").alias("category")),
        "product_id",
    )
    g = joined.groupBy("category").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("order_revenue").alias("revenue"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_n"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.count("product_id").alias("total_items_sold"),
    )
    return g.select(
        "category",
        F.col("total_orders").cast("bigint"),
        money(F.col("revenue")).alias("total_revenue"),
        _double_ratio(F.col("price_sum"), F.col("price_n")).alias("avg_item_price"),
        _double_ratio(F.col("review_sum"), F.col("review_n")).alias("avg_rating"),
        F.col("unique_customers").cast("bigint"),
        _double_ratio(F.col("revenue"), F.col("total_orders")).alias("avg_order_value_from_category"),
        F.col("total_items_sold").cast("bigint"),
    ).orderBy(F.col("total_revenue").desc_nulls_first())


CATEGORY_PERFORMANCE_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}, {DIM_PRODUCTS_CTE},
pos AS (
  SELECT product_id, order_id, customer_id, sum(item_total) AS order_revenue, max(price) AS price,
    max(review_score) AS review_score
  FROM fact GROUP BY product_id, order_id, customer_id)
SELECT p.product_category_name_english AS category, count(DISTINCT o.order_id) AS total_orders,
  CAST(sum(o.order_revenue) AS DECIMAL(18,2)) AS total_revenue,
  CAST(sum(o.price) AS DOUBLE) / CAST(count(o.price) AS DOUBLE) AS avg_item_price,
  CAST(sum(o.review_score) AS DOUBLE) / CAST(count(o.review_score) AS DOUBLE) AS avg_rating,
  count(DISTINCT o.customer_id) AS unique_customers,
  CAST(sum(o.order_revenue) AS DOUBLE) / CAST(count(DISTINCT o.order_id) AS DOUBLE) AS avg_order_value_from_category,
  count(o.product_id) AS total_items_sold
FROM pos o JOIN dim_products_v p ON o.product_id = p.product_id
GROUP BY p.product_category_name_english
ORDER BY total_revenue DESC NULLS FIRST"""


# ---------------------------------------------------------------------------
# Geography
# ---------------------------------------------------------------------------


def _with_customer_rows(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Fact rows joined to every customer line with the same ``customer_id``."""
    return fact.join(customers_dim.select("customer_id", "customer_state"), "customer_id")


def state_order_revenue(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Revenue and late flag per customer state (as loaded) and order."""
    return (
        _with_customer_rows(fact, customers_dim)
        .groupBy("customer_state", "order_id")
        .agg(
            money(F.sum("item_total")).alias("order_revenue"),
            F.max("is_late_delivery").alias("is_late_delivery"),
        )
    )


STATE_ORDER_REVENUE_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE}
SELECT c.customer_state, o.order_id, CAST(sum(o.item_total) AS DECIMAL(18,2)) AS order_revenue,
  max(o.is_late_delivery) AS is_late_delivery
FROM fact o JOIN buyers c ON c.customer_id = o.customer_id
GROUP BY c.customer_state, o.order_id"""


def state_performance(fact: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """State scorecard: orders, revenue, late-delivery rate and rating per customer state."""
    per_order = (
        _with_customer_rows(fact, customers_dim)
        .groupBy("customer_state", "order_id")
        .agg(
            F.sum("item_total").alias("revenue"),
            F.max("review_score").alias("review"),
            F.max("is_late_delivery").alias("late"),
        )
    )
    g = per_order.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("late").alias("late_sum"),
        F.sum("review").alias("review_sum"),
        F.count("review").alias("review_n"),
    )
    return g.select(
        "customer_state",
        F.col("total_orders").cast("bigint"),
        money(F.col("revenue")).alias("total_revenue"),
        pct_r2(F.col("late_sum"), F.col("total_orders")).alias("late_delivery_pct"),
        ratio_r2(F.col("review_sum"), F.col("review_n")).alias("avg_review_score"),
    )


STATE_PERFORMANCE_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
per_order AS (
  SELECT c.customer_state, o.order_id, sum(o.item_total) AS revenue, max(o.review_score) AS review,
    max(o.is_late_delivery) AS late
  FROM fact o JOIN buyers c ON c.customer_id = o.customer_id
  GROUP BY c.customer_state, o.order_id)
SELECT customer_state, count(*) AS total_orders, CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue,
  {pct_r2_sql('sum(late)', 'count(*)')} AS late_delivery_pct,
  {r2_sql('sum(review)', 'count(review)')} AS avg_review_score
FROM per_order GROUP BY customer_state"""


# ---------------------------------------------------------------------------
# Headline figures
# ---------------------------------------------------------------------------


def executive_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline figures; undelivered orders count as on time.

    The fact is read once. An order has one row per person, nearly always one, and
    its own figures stand on the first.
    """
    per_order = fact.groupBy("order_id").agg(
        F.sum("item_total").alias("revenue"),
        F.max("review_score").alias("review"),
        F.max("is_late_delivery").alias("late"),
        F.collect_set("customer_unique_id").alias("people"),
    )
    rows = per_order.select("revenue", "review", "late", F.posexplode_outer("people").alias("nth", "person"))
    first = F.coalesce(F.col("nth"), F.lit(0)) == 0
    g = rows.agg(
        F.sum(F.when(first, F.col("revenue"))).alias("revenue"),
        F.count_if(first).alias("orders"),
        F.sum(F.when(first, F.col("review"))).alias("review_sum"),
        F.count(F.when(first, F.col("review"))).alias("review_n"),
        F.count_if(first & (F.col("late") == 0)).alias("on_time"),
        F.countDistinct("person").alias("people"),
    )
    return g.select(
        money(F.col("revenue")).alias("total_revenue"),
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("people").cast("bigint").alias("total_customers"),
        ratio_r2(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        ratio_r2(F.col("review_sum"), F.col("review_n")).alias("avg_review_score"),
        pct_r2(F.col("on_time"), F.col("orders")).alias("on_time_pct"),
    )


EXECUTIVE_KPIS_SQL = f"""WITH {FACT_ORDER_ITEMS_CTE},
per_order AS (
  SELECT order_id, sum(item_total) AS revenue, max(review_score) AS review, max(is_late_delivery) AS late
  FROM fact GROUP BY order_id)
SELECT CAST(sum(revenue) AS DECIMAL(18,2)) AS total_revenue, count(*) AS total_orders,
  (SELECT count(DISTINCT customer_unique_id) FROM fact) AS total_customers,
  {r2_sql('sum(revenue)', 'count(*)')} AS avg_order_value,
  {r2_sql('sum(review)', 'count(review)')} AS avg_review_score,
  {pct_r2_sql('count(CASE WHEN late = 0 THEN 1 END)', 'count(*)')} AS on_time_pct
FROM per_order"""


# ---------------------------------------------------------------------------
# Leaders by revenue
# ---------------------------------------------------------------------------


def top_by_revenue(rows: DataFrame, key: str, n: int = 10, alias: str | None = None) -> DataFrame:
    """The ``n`` groups of ``key`` with the highest summed ``item_total``.

    Revenue descending with NULLs last, then key ascending. The aggregation is
    map-side combined and the top-n is a distributed take-ordered, so no
    partition ever holds more than ``n`` candidate rows after the sort.
    """
    name = alias or key
    g = rows.groupBy(F.col(key).alias(name)).agg(money(F.sum("item_total")).alias("total_revenue"))
    return top_n(g, [F.col("total_revenue").desc_nulls_last(), F.col(name).asc_nulls_last()], n)


def _item_total_per(fact: DataFrame, key: str) -> DataFrame:
    """``item_total`` added up per key, to be joined with the key's dimension lines.

    Joining the fact itself would bring all rows of a hot key to one task.
    """
    return fact.groupBy(key).agg(F.sum("item_total").alias("item_total"))


def top_categories_by_revenue(fact: DataFrame, products_dim: DataFrame, n: int = 10) -> DataFrame:
    products = products_dim.select("product_id", "product_category_name_english")
    rows = _item_total_per(fact, "product_id").join(products, "product_id")
    return top_by_revenue(rows, "product_category_name_english", n, alias="category")


def top_products_by_revenue(fact: DataFrame, products_dim: DataFrame, n: int = 10) -> DataFrame:
    rows = _item_total_per(fact, "product_id").join(products_dim.select("product_id"), "product_id")
    return top_by_revenue(rows, "product_id", n)


def top_states_by_revenue(fact: DataFrame, customers_dim: DataFrame, n: int = 10) -> DataFrame:
    return top_by_revenue(_with_customer_rows(fact, customers_dim), "customer_state", n)


def top_sellers_by_revenue(fact: DataFrame, sellers_dim: DataFrame, n: int = 10) -> DataFrame:
    rows = _item_total_per(fact, "seller_id").join(sellers_dim.select("seller_id"), "seller_id")
    return top_by_revenue(rows, "seller_id", n)


def _top_sql(key_expr: str, key_name: str, from_clause: str) -> str:
    return f"""WITH {FACT_ORDER_ITEMS_CTE}, {DIM_PRODUCTS_CTE}
SELECT {key_expr} AS {key_name}, CAST(sum(f.item_total) AS DECIMAL(18,2)) AS total_revenue
FROM {from_clause}
GROUP BY 1 ORDER BY total_revenue DESC NULLS LAST, {key_name} ASC NULLS LAST LIMIT 10"""


TOP_CATEGORIES_SQL = _top_sql(
    "p.product_category_name_english", "category", "fact f JOIN dim_products_v p ON f.product_id = p.product_id"
)
TOP_PRODUCTS_SQL = _top_sql("f.product_id", "product_id", "fact f JOIN products p ON f.product_id = p.product_id")
TOP_STATES_SQL = _top_sql("c.customer_state", "customer_state", "fact f JOIN buyers c ON f.customer_id = c.customer_id")
TOP_SELLERS_SQL = _top_sql("f.seller_id", "seller_id", "fact f JOIN sellers s ON f.seller_id = s.seller_id")


# ---------------------------------------------------------------------------
# Payments
# ---------------------------------------------------------------------------


def payment_mix(order_payments: DataFrame) -> DataFrame:
    """Payment methods by lines, orders, value share and mean installments."""
    lines = order_payments.distinct()
    grand_total = lines.select(F.sum("payment_value")).scalar()
    g = lines.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").alias("total_value"),
        F.sum("payment_installments").alias("inst_sum"),
        F.count("payment_installments").alias("inst_n"),
    )
    return g.select(
        "payment_type",
        F.col("payments").cast("bigint"),
        F.col("orders").cast("bigint"),
        money(F.col("total_value")).alias("total_value"),
        money_pct_r2(F.col("total_value"), grand_total).alias("value_pct"),
        ratio_r2(F.col("inst_sum"), F.col("inst_n")).alias("avg_installments"),
    )


PAYMENT_MIX_SQL = f"""WITH lines AS (SELECT DISTINCT * FROM order_payments),
total AS (SELECT sum(payment_value) AS t FROM lines)
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
  CAST(sum(payment_value) AS DECIMAL(18,2)) AS total_value,
  {r2_sql('sum(payment_value) * 10000', 'any_value(total.t) * 100')} AS value_pct,
  {r2_sql('sum(payment_installments)', 'count(payment_installments)')} AS avg_installments
FROM lines, total GROUP BY payment_type"""


# ---------------------------------------------------------------------------
# Item-grain reports
# ---------------------------------------------------------------------------


def _with_category(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    return fact.join(
        products_dim.select("product_id", F.col("product_category_name_english").alias("category")), "product_id"
    )


def category_monthly_revenue(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue, items and orders per English category and month."""
    return (
        _with_category(fact, products_dim)
        .groupBy(month_start(F.col("order_date")).alias("month"), "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.countDistinct("order_id").cast("bigint").alias("orders"),
            money(F.sum("item_total")).alias("revenue"),
        )
    )


CATEGORY_MONTHLY_REVENUE_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE}, {DIM_PRODUCTS_CTE}
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.product_category_name_english AS category,
  count(*) AS items, count(DISTINCT f.order_id) AS orders, CAST(sum(f.item_total) AS DECIMAL(18,2)) AS revenue
FROM fact f JOIN dim_products_v p ON f.product_id = p.product_id GROUP BY 1, 2"""

# Price band edges: [0, 50), [50, 100), [100, 200), [200, 500), [500, inf).
PRICE_BANDS = (("0-50", 50), ("50-100", 100), ("100-200", 200), ("200-500", 500))
TOP_PRICE_BAND = "500+"


def price_band(price: Column) -> Column:
    expr = None
    for label, upper in PRICE_BANDS:
        expr = (F.when(price < upper, F.lit(label))) if expr is None else expr.when(price < upper, F.lit(label))
    return expr.when(price.isNotNull(), F.lit(TOP_PRICE_BAND))


def price_band_mix(fact: DataFrame) -> DataFrame:
    """Items, revenue, freight and ratings by item price band."""
    g = fact.groupBy(price_band(F.col("price")).alias("price_band")).agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("item_total").alias("revenue"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("freight_value").alias("freight_n"),
        F.sum("review_score").alias("review_sum"),
        F.count("review_score").alias("review_n"),
    )
    return g.select(
        "price_band",
        F.col("items").cast("bigint"),
        F.col("orders").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
        ratio_r2(F.col("freight_sum"), F.col("freight_n")).alias("avg_freight"),
        ratio_r2(F.col("review_sum"), F.col("review_n")).alias("avg_review_score"),
    )


_BAND_SQL = (
    "CASE "
    + " ".join(f"WHEN price < {upper} THEN '{label}'" for label, upper in PRICE_BANDS)
    + f" WHEN price IS NOT NULL THEN '{TOP_PRICE_BAND}' END"
)

PRICE_BAND_MIX_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE}
SELECT {_BAND_SQL} AS price_band, count(*) AS items, count(DISTINCT order_id) AS orders,
  CAST(sum(item_total) AS DECIMAL(18,2)) AS revenue,
  {r2_sql('sum(freight_value)', 'count(freight_value)')} AS avg_freight,
  {r2_sql('sum(review_score)', 'count(review_score)')} AS avg_review_score
FROM fact GROUP BY 1"""


def state_category_revenue(fact_with_buyer: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue and orders per customer state (as loaded) and English category.

    Expects the item-grain fact carrying ``customer_state`` of its buyer line.
    """
    return (
        _with_category(fact_with_buyer, products_dim)
        .groupBy("customer_state", "category")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("items"),
            F.countDistinct("order_id").cast("bigint").alias("orders"),
            money(F.sum("item_total")).alias("revenue"),
        )
    )


# CTE "fact_b": item-grain fact rows with their distinct buyer line's place columns.
_FACT_WITH_BUYER_CTE = f"""{FACT_ITEM_GRAIN_CTE},
buyer_place AS (SELECT DISTINCT customer_id, customer_zip_code_prefix, customer_city, customer_state FROM buyers),
fact_b AS (SELECT f.*, b.customer_zip_code_prefix, b.customer_city, b.customer_state
           FROM fact f JOIN buyer_place b ON f.customer_id = b.customer_id)"""

STATE_CATEGORY_REVENUE_SQL = f"""WITH {_FACT_WITH_BUYER_CTE}, {DIM_PRODUCTS_CTE}
SELECT f.customer_state, p.product_category_name_english AS category, count(*) AS items,
  count(DISTINCT f.order_id) AS orders, CAST(sum(f.item_total) AS DECIMAL(18,2)) AS revenue
FROM fact_b f JOIN dim_products_v p ON f.product_id = p.product_id GROUP BY 1, 2"""


def customer_city_revenue(fact_with_buyer: DataFrame) -> DataFrame:
    """Persons, orders and revenue per customer city with spellings unified.

    Case, accents and surrounding blanks of city or state do not split a group.
    """
    keyed = fact_with_buyer.select(
        canonical_state(F.col("customer_state")).alias("customer_state"),
        canonical_city(F.col("customer_city")).alias("city"),
        "customer_unique_id",
        "order_id",
        "item_total",
    )
    return keyed.groupBy("customer_state", "city").agg(
        F.countDistinct("customer_unique_id").cast("bigint").alias("persons"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        money(F.sum("item_total")).alias("revenue"),
    )


CUSTOMER_CITY_REVENUE_SQL = f"""WITH {_FACT_WITH_BUYER_CTE}
SELECT upper(regexp_replace(customer_state, '^\\s+|\\s+$', '', 'g')) AS customer_state,
  regexp_replace(strip_accents(lower(regexp_replace(customer_city, '^\\s+|\\s+$', '', 'g'))), '\\s+', ' ', 'g') AS city,
  count(DISTINCT customer_unique_id) AS persons, count(DISTINCT order_id) AS orders,
  CAST(sum(item_total) AS DECIMAL(18,2)) AS revenue
FROM fact_b GROUP BY 1, 2"""


def seller_monthly_rank(fact: DataFrame, k: int = 10) -> DataFrame:
    """Each month's leading sellers by revenue; ties share a rank, so a month can exceed ``k`` rows."""
    per_seller = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start(F.col("order_date")).alias("month"), "seller_id")
        .agg(money(F.sum("item_total")).alias("revenue"), F.countDistinct("order_id").cast("bigint").alias("orders"))
    )
    ranked = top_rank_per_group(per_seller, ["month"], F.col("revenue").desc_nulls_last(), k, salt_key="seller_id")
    return ranked.select("month", "seller_id", "revenue", "orders", F.col("rank").cast("int"))


SELLER_MONTHLY_RANK_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE},
per_seller AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, seller_id,
    CAST(sum(item_total) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS orders
  FROM fact WHERE order_date IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank
           FROM per_seller)
SELECT * FROM ranked WHERE rank <= 10"""


def freight_share_by_state(fact_with_buyer: DataFrame) -> DataFrame:
    """Freight as a share of what customers pay, per customer state."""
    g = fact_with_buyer.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )
    return g.select(
        "customer_state",
        F.col("items").cast("bigint"),
        money(F.col("total_price")).alias("total_price"),
        money(F.col("total_freight")).alias("total_freight"),
        money_pct_r2(F.col("total_freight"), F.col("total_price") + F.col("total_freight")).alias("freight_pct"),
    )


FREIGHT_SHARE_BY_STATE_SQL = f"""WITH {_FACT_WITH_BUYER_CTE}
SELECT customer_state, count(*) AS items, CAST(sum(price) AS DECIMAL(18,2)) AS total_price,
  CAST(sum(freight_value) AS DECIMAL(18,2)) AS total_freight,
  {r2_sql('sum(freight_value) * 10000', '(sum(price) + sum(freight_value)) * 100')} AS freight_pct
FROM fact_b GROUP BY customer_state"""


def seller_customer_state_flows(fact_with_buyer: DataFrame, sellers: DataFrame) -> DataFrame:
    """Item flows from seller state to customer state with revenue, freight and late share."""
    seller_lines = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    g = (
        fact_with_buyer.join(seller_lines, "seller_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("item_total").alias("revenue"),
            F.sum("freight_value").alias("freight_sum"),
            F.count("freight_value").alias("freight_n"),
            F.sum("is_late_delivery").alias("late_sum"),
        )
    )
    return g.select(
        "seller_state",
        "customer_state",
        F.col("items").cast("bigint"),
        F.col("orders").cast("bigint"),
        money(F.col("revenue")).alias("revenue"),
        ratio_r2(F.col("freight_sum"), F.col("freight_n")).alias("avg_freight"),
        pct_r2(F.col("late_sum"), F.col("items")).alias("late_item_pct"),
    )


SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""WITH {_FACT_WITH_BUYER_CTE},
seller_lines AS (SELECT DISTINCT seller_id, seller_state FROM sellers)
SELECT s.seller_state, f.customer_state, count(*) AS items, count(DISTINCT f.order_id) AS orders,
  CAST(sum(f.item_total) AS DECIMAL(18,2)) AS revenue,
  {r2_sql('sum(f.freight_value)', 'count(f.freight_value)')} AS avg_freight,
  {pct_r2_sql('sum(f.is_late_delivery)', 'count(*)')} AS late_item_pct
FROM fact_b f JOIN seller_lines s ON f.seller_id = s.seller_id GROUP BY 1, 2"""
