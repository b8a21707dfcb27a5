"""What reviews say: words that mark complaints, and how sellers' ratings develop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start, months_apart
from tradewind.functions.numeric import r2_sql, ratio_r2
from tradewind.plans.model import DIM_PRODUCTS_CTE, FACT_ITEM_GRAIN_CTE

WORD = r"[\p{L}\p{M}]+"
LOW_SCORE = 2


def review_complaint_words(order_reviews: DataFrame, order_items: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per category and word: low and all reviews with the word, and how much more often than others these are low.

    A word is a run of letters with their accents, whatever its case. A review
    counts once per word and once for each category in its order. Words are split
    inside Spark, and counted before they are shuffled.
    """
    reviews = (
        order_reviews.where("review_score IS NOT NULL AND review_comment_message IS NOT NULL")
        .dropDuplicates(["review_id", "order_id"])
        .select(
            "order_id",
            (F.col("review_score") <= LOW_SCORE).cast("int").alias("low"),
            F.array_distinct(F.regexp_extract_all(F.lower("review_comment_message"), F.lit(WORD), F.lit(0))).alias("words"),
        )
        .where(F.size("words") > 0)
    )
    categories = (
        order_items.select("order_id", "product_id")
        .join(products_dim.select("product_id", F.col("product_category_name_english").alias("category")), "product_id")
        .select("order_id", "category")
        .distinct()
    )
    of_category = reviews.join(categories, "order_id")
    totals = of_category.groupBy("category").agg(F.sum("low").alias("all_low"), F.count(F.lit(1)).alias("all_reviews"))
    return (
        of_category.select("category", "low", F.explode("words").alias("word"))
        .groupBy("category", "word")
        .agg(F.sum("low").alias("low_reviews"), F.count(F.lit(1)).alias("reviews"))
        .where("low_reviews > 0")
        .join(totals, "category")
        .select(
            "category",
            "word",
            "low_reviews",
            "reviews",
            (F.col("low_reviews") / F.col("reviews") / (F.col("all_low") / F.col("all_reviews"))).alias("lift"),
        )
    )


REVIEW_COMPLAINT_WORDS_SQL = f"""WITH {DIM_PRODUCTS_CTE},
r AS (SELECT review_id, order_id, max(CAST(review_score <= {LOW_SCORE} AS INTEGER)) AS low,
    max(list_distinct(regexp_extract_all(lower(review_comment_message), '{WORD}'))) AS words
  FROM order_reviews WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL GROUP BY 1, 2),
c AS (SELECT DISTINCT order_id, product_category_name_english AS category FROM order_items JOIN dim_products_v USING (product_id)),
rc AS (SELECT category, low, words FROM r JOIN c USING (order_id) WHERE len(words) > 0),
totals AS (SELECT category, avg(low) AS share FROM rc GROUP BY category),
w AS (SELECT category, low, unnest(words) AS word FROM rc)
SELECT category, word, CAST(sum(low) AS BIGINT) AS low_reviews, count(*) AS reviews, sum(low) / count(*) / max(share) AS lift
FROM w JOIN totals USING (category) GROUP BY category, word HAVING sum(low) > 0"""


def seller_review_trend(fact: DataFrame) -> DataFrame:
    """Per seller and month: rated orders, their mean rating and its change from the month before.

    ``fact`` has one row per item with its order's best review. Without ratings
    in the month directly before there is no change to report.
    """
    orders = (
        fact.where("review_score IS NOT NULL AND order_date IS NOT NULL")
        .select("seller_id", "order_id", month_start(F.col("order_date")).alias("month"), "review_score")
        .distinct()
    )
    months = orders.groupBy("seller_id", "month").agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"))
    # One row per month, however many orders a seller has.
    before = Window.partitionBy("seller_id").orderBy("month")
    last = F.lag(F.struct("month", "n", "score")).over(before)
    change = ratio_r2(F.col("score") * F.col("last.n") - F.col("last.score") * F.col("n"), F.col("n") * F.col("last.n"))
    return months.withColumn("last", last).select(
        "seller_id",
        "month",
        F.col("n").alias("reviewed_orders"),
        ratio_r2(F.col("score"), F.col("n")).alias("avg_review_score"),
        F.when(months_apart(F.col("month"), F.col("last.month")) == 1, change).alias("score_change"),
    )


SELLER_REVIEW_TREND_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE},
o AS (SELECT DISTINCT seller_id, order_id, CAST(date_trunc('month', order_date) AS DATE) AS month, review_score FROM fact
  WHERE review_score IS NOT NULL AND order_date IS NOT NULL),
m AS (SELECT seller_id, month, count(*) AS n, sum(review_score) AS score FROM o GROUP BY 1, 2)
SELECT m.seller_id, m.month, m.n AS reviewed_orders, {r2_sql('m.score', 'm.n')} AS avg_review_score,
  {r2_sql('m.score * p.n - p.score * m.n', 'm.n * p.n')} AS score_change
FROM m LEFT JOIN m p ON p.seller_id = m.seller_id AND p.month = m.month - INTERVAL 1 MONTH"""
