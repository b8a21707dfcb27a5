"""Figures behind the dashboard's slicers and trend pages, over the one-row-per-item fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import MONEY, r2_sql, ratio_r2
from tradewind.plans.model import DIM_PRODUCTS_CTE, FACT_ITEM_GRAIN_CTE

PERIODS = ("month", "year", "all")
_ACTIVE_DAYS = 365
_ITEMS_PER_TASK = 200_000


def dashboard_sales_cube(fact: DataFrame, products_dim: DataFrame, items: int = 0) -> DataFrame:
    """Items, orders, customers and revenue by period, category and state, at all twelve levels of detail.

    Distinct counts can't be added up across groups. So rows are dealt by person
    once, and each is marked at every level where it is the first of its person or
    order. Marks are found by sorting, which needs far less memory than a table of
    all persons and orders at all levels, and can be added up. What is shuffled
    after that is one row per group and task. All counts are exact. ``items``, about
    how many rows the fact has, sets the number of tasks, so that each stays small.
    """
    tasks = max(fact.sparkSession.sparkContext.defaultParallelism, -(-items // _ITEMS_PER_TASK))
    category = products_dim.select("product_id", F.col("product_category_name_english").alias("category"))
    rows = (
        fact.join(category, "product_id", "left")
        .select("customer_unique_id", "order_id", "order_date", "customer_state", F.coalesce("category", F.lit("unknown")).alias("category"), "item_total")
        .repartition(tasks, "customer_unique_id")
    )

    def start(period: str, date: str) -> Column:
        return F.lit(None).cast("date") if period == "all" else F.trunc(date, period)

    def periods_begun(*keys: str) -> Column:
        """In how many of the row's periods, shortest first, none of its kind came before it."""
        by_date = Window.partitionBy(*keys).orderBy("order_date")
        before = F.lag("order_date").over(by_date)
        begun = F.when(F.row_number().over(by_date) == 1, len(PERIODS))
        for i in range(len(PERIODS) - 1, 0, -1):
            period = PERIODS[i - 1]
            begun = begun.when(~F.trunc("order_date", period).eqNullSafe(F.trunc(before, period)), i)
        return begun.otherwise(0).cast("tinyint")

    levels = []
    for c, all_categories in enumerate((False, True)):
        for s, all_states in enumerate((False, True)):
            group = [*([] if all_categories else ["category"]), *([] if all_states else ["customer_state"])]
            rows = rows.withColumn(f"order_{c}{s}", periods_begun("customer_unique_id", "order_id", *group))
            rows = rows.withColumn(f"person_{c}{s}", periods_begun("customer_unique_id", *group))
            for i, period in enumerate(PERIODS):
                levels.append(
                    F.struct(
                        F.lit(period).alias("period_type"),
                        start(period, "order_date").alias("period_start"),
                        F.lit(all_categories).alias("all_categories"),
                        (F.lit(None).cast("string") if all_categories else F.col("category")).alias("category"),
                        F.lit(all_states).alias("all_states"),
                        (F.lit(None).cast("string") if all_states else F.col("customer_state")).alias("customer_state"),
                        ((F.col(f"order_{c}{s}") > i) & F.col("order_id").isNotNull()).alias("new_order"),
                        ((F.col(f"person_{c}{s}") > i) & F.col("customer_unique_id").isNotNull()).alias("new_person"),
                    )
                )
    return (
        rows.select("item_total", F.inline(F.array(*levels)))
        .groupBy("period_type", "period_start", "all_categories", "category", "all_states", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if("new_order").alias("orders"),
            F.count_if("new_person").alias("customers"),
            F.sum("item_total").cast(MONEY).alias("revenue"),
        )
    )


DASHBOARD_SALES_CUBE_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE}, {DIM_PRODUCTS_CTE},
b AS (SELECT DISTINCT customer_id, customer_state FROM buyers),
f AS (SELECT f.*, b.customer_state, coalesce(p.product_category_name_english, 'unknown') AS category,
    CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(date_trunc('year', order_date) AS DATE) AS year
  FROM fact f JOIN b USING (customer_id) LEFT JOIN dim_products_v p ON p.product_id = f.product_id)
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period_type,
  CASE WHEN grouping(month) = 0 THEN month WHEN grouping(year) = 0 THEN year END AS period_start,
  grouping(category) = 1 AS all_categories, category, grouping(customer_state) = 1 AS all_states, customer_state,
  count(*) AS items, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS customers,
  CAST(sum(item_total) AS DECIMAL(18,2)) AS revenue
FROM f GROUP BY GROUPING SETS (
  (month, category, customer_state), (month, category), (month, customer_state), (month),
  (year, category, customer_state), (year, category), (year, customer_state), (year),
  (category, customer_state), (category), (customer_state), ())"""


def sales_time_intelligence(fact: DataFrame) -> DataFrame:
    """Each day's revenue, to-date sums, growth on the year before and customers active in the last 365 days.

    A person is active from a purchase until 364 days later. Where such spells
    touch they are one, so each person adds 1 when a spell starts and takes it away
    when it ends; a running sum over days then counts everyone once. The windows
    over days run on one row per day.
    """
    dated = fact.where("order_date IS NOT NULL")
    person_days = dated.select("customer_unique_id", F.col("order_date").alias("d")).distinct()
    visits = Window.partitionBy("customer_unique_id").orderBy("d")
    previous, following = F.col("previous"), F.col("following")
    starts = F.when(previous.isNull() | (F.date_diff("d", previous) >= _ACTIVE_DAYS), F.struct(F.col("d").alias("day"), F.lit(1).alias("change")))
    ends = F.when(
        following.isNull() | (F.date_diff(following, "d") >= _ACTIVE_DAYS),
        F.struct(F.date_add("d", _ACTIVE_DAYS).alias("day"), F.lit(-1).alias("change")),
    )
    changes = (
        person_days.where("customer_unique_id IS NOT NULL")
        .select("d", F.lag("d").over(visits).alias("previous"), F.lead("d").over(visits).alias("following"))
        .select(F.explode(F.array_compact(F.array(starts, ends))).alias("c"))
        .groupBy(F.col("c.day").alias("date_key"))
        .agg(F.sum("c.change").alias("change"))
    )
    sold = dated.groupBy(F.col("order_date").alias("date_key")).agg(F.sum("item_total").alias("revenue"))
    days = sold.agg(F.explode(F.sequence(F.min("date_key"), F.max("date_key"))).alias("date_key"))

    def to_date(period: str) -> Column:
        part = Window.partitionBy(F.trunc("date_key", period)).orderBy("date_key")
        return F.sum("revenue").over(part).cast(MONEY)

    # One row per day of the calendar, whatever the number of sales.
    daily = (
        days.join(sold, "date_key", "left")
        .join(changes, "date_key", "left")
        .select("date_key", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"), F.coalesce("change", F.lit(0)).alias("change"))
        .select(
            "date_key",
            "revenue",
            to_date("month").alias("month_to_date"),
            to_date("year").alias("year_to_date"),
            F.sum("change").over(Window.orderBy("date_key")).alias("active_customers"),
        )
    )
    year_before = daily.select(F.col("date_key").alias("before"), F.col("year_to_date").alias("previous_year_to_date"))
    grown, base = F.col("year_to_date") - F.col("previous_year_to_date"), F.col("previous_year_to_date")
    return daily.join(year_before, F.col("before") == F.add_months("date_key", -12), "left").select(
        "date_key",
        "revenue",
        "month_to_date",
        "year_to_date",
        "previous_year_to_date",
        ratio_r2(grown * 10000, base * 100).alias("growth_pct"),
        "active_customers",
    )


SALES_TIME_INTELLIGENCE_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE},
f AS (SELECT order_date AS d, customer_unique_id AS u, item_total FROM fact WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM f),
s AS (SELECT days.d, CAST(coalesce(sum(item_total), 0) AS DECIMAL(18,2)) AS revenue FROM days LEFT JOIN f USING (d) GROUP BY 1),
a AS (SELECT days.d, count(DISTINCT u) AS active FROM days JOIN (SELECT DISTINCT d, u FROM f) f ON f.d > days.d - {_ACTIVE_DAYS} AND f.d <= days.d GROUP BY 1),
t AS (SELECT d, revenue, CAST(sum(revenue) OVER (PARTITION BY date_trunc('month', d) ORDER BY d) AS DECIMAL(18,2)) AS mtd,
    CAST(sum(revenue) OVER (PARTITION BY year(d) ORDER BY d) AS DECIMAL(18,2)) AS ytd FROM s)
SELECT t.d AS date_key, t.revenue, t.mtd AS month_to_date, t.ytd AS year_to_date, p.ytd AS previous_year_to_date,
  {r2_sql('(t.ytd - p.ytd) * 10000', 'p.ytd * 100')} AS growth_pct, coalesce(active, 0) AS active_customers
FROM t LEFT JOIN t p ON p.d = CAST(t.d - INTERVAL 1 YEAR AS DATE) LEFT JOIN a ON a.d = t.d"""
