"""How likely a new order arrives after its promised date.

Boosted trees learn from past orders what was known at purchase: the promised
time, the basket, and how punctual its sellers and its route had been until then.
These histories count an earlier order only from the day it arrived, so an
order never sees its own outcome nor a later one. Two models are fitted, each on one
half of the past orders, and the other half turns its scores into calibrated
probabilities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timeparse import seconds_between
from tradewind.plans.model import normalize_order_timestamps

FEATURES = (
    "promised_days",
    "purchase_hour",
    "purchase_weekday",
    "purchase_month",
    "items",
    "sellers",
    "price",
    "freight",
    "handover_days",
    "same_state",
    "seller_late_rate",
    "seller_outcomes",
    "route_late_rate",
)
_STEPS = 1000  # score steps told apart by the calibration
_PRIOR_ORDERS = 20  # weight of the overall late share in a history's rate


def orders_at_purchase(shop_orders: DataFrame, order_items: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per order and seller with what is known at purchase, and ``is_late`` and ``arrived`` for learning.

    An order without items has one row without a seller.
    """
    parsed = normalize_order_timestamps(shop_orders.dropDuplicates(["order_id"]))
    bought, promised = F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date")
    delivered = F.col("order_delivered_customer_date")
    orders = parsed.where(bought.isNotNull() & promised.isNotNull()).select(
        "order_id",
        "customer_id",
        bought.alias("purchased"),
        F.to_date(bought).alias("day"),
        (seconds_between(promised, bought) / 86400).alias("promised_days"),
        F.hour(bought).alias("purchase_hour"),
        F.dayofweek(bought).alias("purchase_weekday"),
        F.month(bought).alias("purchase_month"),
        F.to_date(delivered).alias("arrived"),
        F.when(delivered.isNotNull(), (delivered > promised).cast("int")).alias("is_late"),
    )
    homes = buyers.dropDuplicates(["customer_id"]).select("customer_id", F.upper("customer_state").alias("customer_state"))
    places = sellers.dropDuplicates(["seller_id"]).select("seller_id", F.upper("seller_state").alias("seller_state"))
    baskets = (
        order_items.select("order_id", "order_item_id", "seller_id", "price", "freight_value", "shipping_limit_date")
        .repartition("order_id")
        .dropDuplicates(["order_id", "order_item_id"])
        .groupBy("order_id", "seller_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.col("price").cast("double")).alias("price"),
            F.sum(F.col("freight_value").cast("double")).alias("freight"),
            F.max(F.to_date("shipping_limit_date")).alias("limit"),
        )
    )
    return (
        orders.join(homes, "customer_id", "left")
        .join(baskets, "order_id", "left")
        .join(places, "seller_id", "left")
        .withColumn("handover_days", F.least(F.date_diff("limit", "day"), F.lit(60)))
        .withColumn("route", F.concat_ws(">", "seller_state", "customer_state"))
        .drop("customer_id", "customer_state", "limit")
        .withColumn("same_state", (F.substring_index("route", ">", 1) == F.substring_index("route", ">", -1)).cast("int"))
    )


def earlier_outcomes(orders: DataFrame, learned_until: dt.date, key: str) -> DataFrame:
    """``(key, day, outcomes, late)``: orders under ``key`` that had arrived before each day on which one is placed.

    Only orders placed before ``learned_until`` count. Outcomes are added up per
    day first, so even a seller with a third of all orders has one row per day.
    """
    known = orders.where((F.col("day") < F.lit(learned_until)) & F.col("is_late").isNotNull())
    happened = known.groupBy(key, F.col("arrived").alias("day")).agg(
        F.count(F.lit(1)).alias("outcomes"), F.sum("is_late").alias("late")
    )
    asked = orders.select(key, "day").distinct().select(key, "day", F.lit(0).alias("outcomes"), F.lit(0).alias("late"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = happened.unionByName(asked).groupBy(key, "day").agg(F.sum("outcomes").alias("outcomes"), F.sum("late").alias("late"))
    return days.select(key, "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("outcomes", "late")])


def purchase_features(parts: DataFrame, learned_until: dt.date, late_share: float) -> DataFrame:
    """One row per order: its features, ``purchased``, ``day`` and ``is_late``."""
    for key in ("seller", "route"):
        column = "seller_id" if key == "seller" else "route"
        history = earlier_outcomes(parts.where(F.col(column).isNotNull()), learned_until, column)
        rate = (F.col("late") + _PRIOR_ORDERS * late_share) / (F.col("outcomes") + _PRIOR_ORDERS)
        history = history.select(column, "day", rate.alias(f"{key}_late_rate"), F.col("outcomes").alias(f"{key}_outcomes"))
        parts = parts.join(history, [column, "day"], "left")
    order = ["order_id", "purchased", "day", "is_late", "promised_days", "purchase_hour", "purchase_weekday", "purchase_month"]
    measures = {
        "items": F.sum("items"),
        "sellers": F.count("seller_id"),
        "price": F.sum("price"),
        "freight": F.sum("freight"),
        "handover_days": F.max("handover_days"),
        "same_state": F.min("same_state"),
        "seller_late_rate": F.max("seller_late_rate"),
        "seller_outcomes": F.min("seller_outcomes"),
        "route_late_rate": F.max("route_late_rate"),
    }
    unknown = {"seller_late_rate": late_share, "route_late_rate": late_share}
    return parts.groupBy(*order).agg(
        *[F.coalesce(v.cast("double"), F.lit(unknown.get(k, 0.0))).alias(k) for k, v in measures.items()]
    )


def _raw_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's score in steps, as the column ``score``."""
    late = vector_to_array(F.col("probability"))[1]
    scored = model.transform(rows).withColumn("score", F.floor(late * _STEPS) / _STEPS)
    return scored.drop("features", "rawPrediction", "probability", "prediction")


def late_delivery_risk(
    shop_orders: DataFrame,
    order_items: DataFrame,
    buyers: DataFrame,
    sellers: DataFrame,
    score_from: dt.date,
    model_path: str,
    seed: int = 11,
) -> DataFrame:
    """``(order_id, is_late, late_probability)`` of every order placed on or after ``score_from``.

    Models learn from earlier orders only and are saved below ``model_path``, a new
    folder on shared storage. ``is_late`` is what happened since, NULL without a
    delivery time; it has no part in any probability. Orders without a parsed
    purchase time or estimate are left out. Without an earlier late and an
    earlier punctual order in both halves, every order gets the late share so far.
    """
    # Histories, their days and the features all read it.
    parts = orders_at_purchase(shop_orders, order_items, buyers, sellers).checkpoint()
    past = F.col("day") < F.lit(score_from)
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)).cast("int")
    outcomes = parts.where(past & F.col("is_late").isNotNull()).select("order_id", "is_late", half.alias("half")).distinct()
    seen = {r["half"]: r for r in outcomes.groupBy("half").agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late")).collect()}
    total = sum(r["n"] for r in seen.values())
    late_share = sum(r["late"] for r in seen.values()) / total if total else 0.5
    # In a fixed order, so that the same orders always give the same models.
    rows = purchase_features(parts, score_from, late_share).repartition("order_id").sortWithinPartitions("order_id").checkpoint()
    new = rows.where(~past)
    if len(seen) < 2 or any(r["late"] in (0, r["n"]) for r in seen.values()):
        return new.select("order_id", "is_late", F.lit(late_share).alias("late_probability"))

    learned = rows.where(past & F.col("is_late").isNotNull()).withColumn("half", half)
    trees = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(labelCol="is_late", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=10, seed=seed),
        ]
    )
    chances = []
    for i in (0, 1):
        trees.fit(learned.where(F.col("half") == i)).save(f"{model_path}/trees-{i}")
        # A loaded model refers to no session, so it can be sent to executors.
        model = PipelineModel.load(f"{model_path}/trees-{i}")
        steps = _raw_score(model, learned.where(F.col("half") != i)).groupBy("score").agg(
            F.avg("is_late").alias("share"), F.count(F.lit(1)).cast("double").alias("weight")
        )
        # One row per score step at most, whatever the number of orders.
        rising = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol=f"chance_{i}").fit(steps)
        new = rising.transform(_raw_score(model, new)).drop("score")
        chances.append(F.col(f"chance_{i}"))
    return new.select("order_id", "is_late", F.round(sum(chances) / 2, 6).alias("late_probability"))
