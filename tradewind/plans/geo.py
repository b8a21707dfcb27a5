"""Postal-prefix centroids and shipping distances.

Location samples repeat heavily (the same point is exported many times), so
samples are first collapsed to distinct points per prefix with a weight, and
all later work runs over those weighted points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.geo import haversine_km, in_country_box
from tradewind.operators.ranking import require_checkpoint_dir
from tradewind.plans.model import FACT_ITEM_GRAIN_CTE

PREFIX = "geolocation_zip_code_prefix"


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """One plausible point per postal prefix: mean of in-country distinct samples, and their usual state.

    Two aggregations, no join: sums per (prefix, state) first, then per prefix
    the combined mean and the most frequent state (alphabetically first on ties).
    """
    kept = geolocation.distinct().where(in_country_box(F.col("geolocation_lat"), F.col("geolocation_lng")))
    per_state = kept.groupBy(PREFIX, "geolocation_state").agg(
        F.sum("geolocation_lat").alias("lat_sum"),
        F.sum("geolocation_lng").alias("lng_sum"),
        F.count(F.lit(1)).alias("n"),
    )
    g = per_state.groupBy(PREFIX).agg(
        F.sum("lat_sum").alias("lat_sum"),
        F.sum("lng_sum").alias("lng_sum"),
        F.sum("n").alias("samples"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("geolocation_state").alias("state"))).alias("mode"),
    )
    return g.select(
        F.col(PREFIX).alias("zip_code_prefix"),
        (F.col("lat_sum") / F.col("samples")).alias("lat"),
        (F.col("lng_sum") / F.col("samples")).alias("lng"),
        F.col("samples").cast("bigint"),
        F.col("mode.state").alias("state"),
    )


GEOLOCATION_ZIP_CENTROIDS_SQL = """WITH kept AS (
  SELECT DISTINCT * FROM geolocation
  WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30),
per_state AS (SELECT geolocation_zip_code_prefix AS p, geolocation_state AS s, count(*) AS n FROM kept GROUP BY 1, 2),
mode AS (SELECT p, arg_min(s, (-n, s)) AS state FROM per_state GROUP BY p)
SELECT k.geolocation_zip_code_prefix AS zip_code_prefix, avg(k.geolocation_lat) AS lat, avg(k.geolocation_lng) AS lng,
  count(*) AS samples, any_value(mode.state) AS state
FROM kept k JOIN mode ON k.geolocation_zip_code_prefix = mode.p GROUP BY 1"""


def robust_zip_centroids(
    geolocation: DataFrame, radius_km: float = 50.0, max_rounds: int = 20
) -> DataFrame:
    """Per prefix, iteratively keep the samples within ``radius_km`` of the current mean point.

    The kept set starts as all distinct samples and the point as their mean.
    Each round keeps the samples within the radius of the point and moves the
    point to their mean, until the kept set stops changing or ``max_rounds``
    rounds have run; a round that would keep nothing is not applied.

    Every round is two aggregations keyed by prefix (map-side combined, so a
    prefix holding a third of all samples is reduced inside each task) and a
    join of points to their prefix state; the state is checkpointed each round
    so the lineage stays one round deep. The loop ends early once no prefix
    changes, which usually happens after a few rounds.
    """
    require_checkpoint_dir(geolocation)
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = (
        geolocation.distinct()
        .groupBy(PREFIX, "geolocation_lat", "geolocation_lng")
        .agg(F.count(F.lit(1)).alias("w"))
        .withColumn("kept", F.lit(True))
        .checkpoint()
    )
    centers = (
        points.groupBy(PREFIX)
        .agg(
            (F.sum(lat * F.col("w")) / F.sum("w")).alias("c_lat"),
            (F.sum(lng * F.col("w")) / F.sum("w")).alias("c_lng"),
        )
        .withColumn("active", F.lit(True))
        .checkpoint()
    )
    for _ in range(max_rounds):
        if centers.where("active").isEmpty():
            break
        within = haversine_km(lat, lng, F.col("c_lat"), F.col("c_lng")) <= F.lit(radius_km)
        proposed = points.join(centers, PREFIX).withColumn(
            "proposed", F.when(F.col("active"), within).otherwise(F.col("kept"))
        )
        stats = proposed.groupBy(PREFIX).agg(
            F.sum(F.when(F.col("proposed"), F.col("w")).otherwise(0)).alias("n_kept"),
            F.max((F.col("proposed") != F.col("kept")).cast("int")).alias("changed"),
            F.sum(F.when(F.col("proposed"), lat * F.col("w"))).alias("lat_w"),
            F.sum(F.when(F.col("proposed"), lng * F.col("w"))).alias("lng_w"),
        )
        applies = F.col("active") & (F.col("n_kept") > 0) & (F.col("changed") == 1)
        centers = (
            centers.join(stats, PREFIX)
            .select(
                PREFIX,
                F.when(applies, F.col("lat_w") / F.col("n_kept")).otherwise(F.col("c_lat")).alias("c_lat"),
                F.when(applies, F.col("lng_w") / F.col("n_kept")).otherwise(F.col("c_lng")).alias("c_lng"),
                applies.alias("active"),
            )
            .checkpoint()
        )
        points = (
            proposed.join(centers.select(PREFIX, F.col("active").alias("applied")), PREFIX)
            .select(
                PREFIX,
                "geolocation_lat",
                "geolocation_lng",
                "w",
                F.when(F.col("applied"), F.col("proposed")).otherwise(F.col("kept")).alias("kept"),
            )
            .checkpoint()
        )
    tally = points.groupBy(PREFIX).agg(
        F.sum(F.when(F.col("kept"), F.col("w")).otherwise(0)).alias("kept"),
        F.sum(F.when(~F.col("kept"), F.col("w")).otherwise(0)).alias("dropped"),
    )
    return centers.join(tally, PREFIX).select(
        F.col(PREFIX).alias("zip_code_prefix"),
        F.col("c_lat").alias("lat"),
        F.col("c_lng").alias("lng"),
        F.col("kept").cast("bigint"),
        F.col("dropped").cast("bigint"),
    )


def seller_customer_distance(
    fact_with_buyer: DataFrame, sellers: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Per customer state: items, mean seller-to-customer distance, mean freight and freight per 1000 km.

    Expects the item-grain fact carrying ``customer_zip_code_prefix`` and
    ``customer_state`` of its buyer line; rows whose prefixes lack a centroid
    are left out.
    """
    seller_zip = sellers.select("seller_id", "seller_zip_code_prefix").dropDuplicates(["seller_id"])
    pts = centroids.select("zip_code_prefix", "lat", "lng")
    s_pt = pts.select(
        F.col("zip_code_prefix").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")
    )
    c_pt = pts.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")
    )
    j = (
        fact_with_buyer.select("seller_id", "customer_zip_code_prefix", "customer_state", "freight_value")
        .join(seller_zip, "seller_id")
        .join(s_pt, "seller_zip_code_prefix")
        .join(c_pt, "customer_zip_code_prefix")
        .withColumn("d", haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng")))
    )
    freight = F.col("freight_value")
    g = j.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("d").alias("d_sum"),
        F.sum(freight).alias("f_sum"),
        F.count(freight).alias("f_n"),
        F.sum(F.when(freight.isNotNull(), F.col("d"))).alias("d_with_f"),
    )
    return g.select(
        "customer_state",
        F.col("items").cast("bigint"),
        (F.col("d_sum") / F.col("items")).alias("avg_distance_km"),
        (F.col("f_sum").cast("double") / F.col("f_n").cast("double")).alias("avg_freight"),
        (F.col("f_sum").cast("double") / F.col("d_with_f") * 1000.0).alias("freight_per_1000km"),
    )


def _haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    h = (
        f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin((radians({lng2}) - radians({lng1})) / 2), 2)"
    )
    return f"(2 * 6371.0 * asin(least(1.0, sqrt({h}))))"


SELLER_CUSTOMER_DISTANCE_SQL = f"""WITH {FACT_ITEM_GRAIN_CTE},
cent AS ({GEOLOCATION_ZIP_CENTROIDS_SQL}),
bp AS (SELECT DISTINCT customer_id, customer_zip_code_prefix, customer_state FROM buyers),
sp AS (SELECT DISTINCT seller_id, seller_zip_code_prefix FROM sellers),
j AS (
  SELECT bp.customer_state, f.freight_value,
    {_haversine_sql('s.lat', 's.lng', 'c.lat', 'c.lng')} AS d
  FROM fact f JOIN bp ON f.customer_id = bp.customer_id JOIN sp ON f.seller_id = sp.seller_id
  JOIN cent s ON sp.seller_zip_code_prefix = s.zip_code_prefix
  JOIN cent c ON bp.customer_zip_code_prefix = c.zip_code_prefix)
SELECT customer_state, count(*) AS items, sum(d) / count(*) AS avg_distance_km,
  CAST(sum(freight_value) AS DOUBLE) / CAST(count(freight_value) AS DOUBLE) AS avg_freight,
  CAST(sum(freight_value) AS DOUBLE) / sum(CASE WHEN freight_value IS NOT NULL THEN d END) * 1000.0 AS freight_per_1000km
FROM j GROUP BY customer_state"""
