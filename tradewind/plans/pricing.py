"""How demand reacts to price."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.calendar import month_start
from tradewind.functions.numeric import ratio_r2

# Executors get the functions below with the plan and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NO_VARIATION = 1e-9


def slope_without_constants(months: np.ndarray, x: np.ndarray, y: np.ndarray, xx: float, xy: float) -> float | None:
    """Slope of y over x after taking out one constant per month, from sums over points centred by product.

    ``months`` holds how the months' constants depend on each other, ``x`` and ``y`` the
    sums per month, ``xx`` and ``xy`` the sums of products. None if the constants
    leave nothing of x.
    """
    constants = np.linalg.pinv(months, rcond=1e-10, hermitian=True) @ np.stack([x, y], axis=1)
    left = xx - x @ constants[:, 0]
    return float((xy - x @ constants[:, 1]) / left) if left >= _NO_VARIATION else None


def category_price_elasticity(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per category: how a product's monthly sales follow its price, and the mean rating.

    The elasticity is the slope of log units over log price with a constant for
    each product and each month, so neither dear products nor busy months count as an
    effect of price. Product constants go by centring each product's points; what
    the months leave is solved from sums with one row per pair of months, which the
    calendar bounds. ``fact`` has one row per item.
    """
    sold = (
        fact.where("order_date IS NOT NULL AND price > 0")
        .join(products_dim.select("product_id", F.col("product_category_name_english").alias("category")), "product_id")
        .select("product_id", "category", month_start(F.col("order_date")).alias("month"), F.col("price").cast("double"), "review_score")
    )
    points = sold.groupBy("category", "product_id", "month").agg(
        F.log(F.avg("price")).alias("x"), F.log(F.count(F.lit(1))).alias("y"), F.sum("review_score").alias("score"), F.count("review_score").alias("scored")
    )
    profile = points.groupBy("category").agg(F.count(F.lit(1)).alias("points"), F.sum("score").alias("score"), F.sum("scored").alias("scored"))
    # A product has one point per month at most; one with a single point says nothing.
    products = (
        points.groupBy("category", "product_id")
        .agg(F.collect_list(F.struct("month", "x", "y")).alias("p"), F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    centred = products.select("category", "mx", "my", F.explode("p").alias("p")).select(
        "category", F.col("p.month").alias("a"), (F.col("p.x") - F.col("mx")).alias("x"), (F.col("p.y") - F.col("my")).alias("y")
    )
    singles = centred.groupBy("category", "a").agg(
        F.count(F.lit(1)).cast("double").alias("weight"), *[F.sum(v).alias(k) for k, v in {"x": F.col("x"), "y": F.col("y"), "xx": F.col("x") * F.col("x"), "xy": F.col("x") * F.col("y")}.items()]
    )
    both = F.transform("p", lambda a: F.transform("p", lambda b: F.struct(a["month"].alias("a"), b["month"].alias("b"))))
    pairs = (
        products.select("category", "n", F.explode(F.flatten(both)).alias("m"))
        .groupBy("category", "m.a", "m.b")
        .agg((-F.sum(1 / F.col("n"))).alias("weight"))
    )

    def solve(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        single = rows[rows["b"].isna()].sort_values("a")
        place = {m: i for i, m in enumerate(single["a"])}
        months = np.diag(single["weight"].to_numpy(dtype=float))
        pair = rows[rows["b"].notna()]
        np.add.at(months, (pair["a"].map(place).to_numpy(), pair["b"].map(place).to_numpy()), pair["weight"].to_numpy(dtype=float))
        x, y, xx, xy = (single[c].to_numpy(dtype=float) for c in ("x", "y", "xx", "xy"))
        return pd.DataFrame({"category": [key[0]], "elasticity": [slope_without_constants(months, x, y, xx.sum(), xy.sum())]})

    slopes = singles.unionByName(pairs, allowMissingColumns=True).groupBy("category").applyInPandas(solve, "category string, elasticity double")
    return profile.join(slopes, "category", "left").select(
        "category", "points", "elasticity", ratio_r2(F.col("score"), F.col("scored")).alias("avg_review_score")
    )
