"""Building the warehouse: raw load, checks, dimensions and fact, published reports.

Also the two jobs that keep cleaned data in tables: the timestamp quarantine
split and the incremental, resumable refresh of the item-grain fact.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradewind.functions.timeparse import MILESTONES, parse_milestone
from tradewind.plans import customers, model, quality, sales
from tradewind.plans.layers import ensure_layers, publish_view, write_table
from tradewind.sources.ingest import export_manifest, raw_ingest
from tradewind.sources.schemas import RAW_TABLES, expected_columns

log = logging.getLogger(__name__)

BUILD_REPORT_SCHEMA = "layer string, name string, kind string, row_count bigint"

# Sort order of the published reports that have one.
REPORT_ORDER = {
    "sales_summary": "month ASC NULLS LAST",
    "rfm_marketing": "rfm_score DESC NULLS FIRST",
    "seller_performance": "total_revenue DESC NULLS FIRST",
    "category_performance": "total_revenue DESC NULLS FIRST",
}


def _observed_write(df: DataFrame, layer: str, name: str, root: str) -> int:
    seen = Observation(f"write_{layer}_{name}")
    write_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), layer, name, root)
    return int(seen.get["rows"])


def _observed_view(df: DataFrame, name: str, root: str, order: str | None) -> int:
    seen = Observation(f"publish_{name}")
    publish_view(df.observe(seen, F.count(F.lit(1)).alias("rows")), name, root, order=order)
    return int(seen.get["rows"])


def write_fact_order_items(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Build the fan-out fact from the exports, write it once as ``cleaned.fact_order_items`` and read it back."""
    read = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in RAW_TABLES}
    fact = model.fact_order_items(
        read["order_items"], read["shop_orders"], read["buyers"], read["order_reviews"], read["order_payments"]
    )
    name = write_table(fact, "cleaned", "fact_order_items", root)
    return spark.table(name)


def warehouse_build(spark: SparkSession, source_dir: str, root: str, as_of: dt.date) -> DataFrame:
    """Create the layers, load raw tables, build dimensions and fact, publish reports.

    Stops before loading anything when an export lacks a column the jobs read
    or carries it with another type. Every object is replaced, so a second run
    leaves the same objects and rows. Returns one row per published object.
    """
    ensure_layers(spark, root)
    sources = {t: spark.read.parquet(f"{source_dir.rstrip('/')}/{t}.parquet") for t in RAW_TABLES}
    quality.assert_raw_schema(quality.raw_schema_check(sources, {t: expected_columns(t) for t in RAW_TABLES}))

    report: list[tuple[str, str, str, int]] = []
    loaded = raw_ingest(spark, export_manifest(source_dir, RAW_TABLES), root).collect()
    report += [("raw", r.table_name, "table", r.row_count) for r in loaded]
    raw = {t: spark.table(f"raw.{t}") for t in RAW_TABLES}

    bad_texts = quality.invalid_purchase_timestamps(raw["shop_orders"]).count()
    log.info("purchase-time check: %d order lines do not start like an ISO date", bad_texts)

    dims = {
        "dim_customers": model.dim_customers(raw["buyers"]),
        "dim_products": model.dim_products(raw["products"], raw["category_names"]),
        "dim_sellers": model.dim_sellers(raw["sellers"]),
        "dim_date": model.dim_date(raw["shop_orders"]),
        "fact_order_items": model.fact_order_items(
            raw["order_items"], raw["shop_orders"], raw["buyers"], raw["order_reviews"], raw["order_payments"]
        ),
    }
    for name, df in dims.items():
        report.append(("cleaned", name, "table", _observed_write(df, "cleaned", name, root)))
    fact = spark.table("cleaned.fact_order_items")
    tiles = customers.rfm_tiles(customers.customer_metrics(fact, as_of))
    reports = {
        "sales_summary": sales.sales_summary(fact),
        "rfm_marketing": customers.marketing_scores(tiles),
        "rfm_lifecycle": customers.lifecycle_scores(tiles),
        "seller_performance": sales.seller_performance(fact, spark.table("cleaned.dim_sellers")),
        "category_performance": sales.category_performance(fact, spark.table("cleaned.dim_products")),
        "state_order_revenue": sales.state_order_revenue(fact, spark.table("cleaned.dim_customers")),
    }
    for name, df in reports.items():
        report.append(("analytics", name, "view", _observed_view(df, name, root, REPORT_ORDER.get(name))))
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


RAW_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in RAW_TABLES
) + "\nORDER BY table_name"

RAW_INGEST_REPORT_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS row_count, "
        f"CAST({len(expected_columns(t))} AS BIGINT) AS column_count FROM {t}"
        for t in RAW_TABLES
    )
    + "\nUNION ALL\nSELECT 'absent_export', 'missing', CAST(NULL AS BIGINT), CAST(NULL AS BIGINT)"
)


# --- timestamp quarantine -------------------------------------------------------

QUARANTINE_SCHEMA = "order_id string, column_name string, raw_value string"


def quarantine_flags(shop_orders: DataFrame) -> DataFrame:
    """Order lines with a ``_failed`` array naming each milestone whose text does not parse."""
    failed = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & parse_milestone(c).isNull(), F.lit(c))
                for c in MILESTONES
            ]
        )
    )
    return shop_orders.withColumn("_failed", failed)


def order_timestamp_quarantine(shop_orders: DataFrame, root: str) -> DataFrame:
    """Write clean lines with parsed times to ``cleaned.orders`` and failing lines unchanged to
    ``cleaned.orders_quarantine``; return one row per distinct failing (order, column, text).

    Both tables come from the same per-line flag, so every line lands in exactly one.
    """
    flagged = quarantine_flags(shop_orders)
    is_bad = F.size("_failed") > 0
    clean = model.normalize_order_timestamps(flagged.where(~is_bad).drop("_failed"))
    write_table(clean, "cleaned", "orders", root)
    write_table(flagged.where(is_bad).drop("_failed"), "cleaned", "orders_quarantine", root)
    spark = shop_orders.sparkSession
    held = quarantine_flags(spark.table("cleaned.orders_quarantine"))
    return (
        held.select("order_id", F.explode("_failed").alias("column_name"), *MILESTONES)
        .select(
            "order_id",
            "column_name",
            F.expr(
                "CASE column_name "
                + " ".join(f"WHEN '{c}' THEN {c}" for c in MILESTONES)
                + " END"
            ).alias("raw_value"),
        )
        .distinct()
    )


QUARANTINED_MILESTONES_SQL = """WITH lines AS (SELECT * FROM shop_orders),
u AS (
  SELECT order_id, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS raw_value FROM lines
  UNION ALL SELECT order_id, 'order_approved_at', order_approved_at FROM lines
  UNION ALL SELECT order_id, 'order_delivered_carrier_date', order_delivered_carrier_date FROM lines
  UNION ALL SELECT order_id, 'order_delivered_customer_date', order_delivered_customer_date FROM lines
  UNION ALL SELECT order_id, 'order_estimated_delivery_date', order_estimated_delivery_date FROM lines)
SELECT DISTINCT order_id, column_name, raw_value FROM u
WHERE raw_value IS NOT NULL AND NOT (
  regexp_full_match(trim(raw_value), '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d)?')
  AND TRY_CAST(trim(raw_value) AS TIMESTAMP) IS NOT NULL)"""


# --- incremental item-grain fact --------------------------------------------------

MONTH_KEY = "order_month"
NO_MONTH = "none"
_BROADCAST_ORDERS = 5_000_000  # a larger batch is joined with the fact by a shuffle


def month_key(ts_col: str) -> Column:
    """Partition value of an order: ``m<yyyy-MM>`` of its parsed purchase time, or ``none``."""
    return F.coalesce(F.concat(F.lit("m"), F.date_format(parse_milestone(ts_col), "yyyy-MM")), F.lit(NO_MONTH))


def merge_batch(spark: SparkSession, batch_id: str, batch: Mapping[str, DataFrame], state_dir: str) -> bool:
    """Merge one batch of raw lines into the item-grain fact kept under ``state_dir``.

    The batch holds ``order_items, shop_orders, buyers, order_reviews,
    order_payments`` lines of its orders. Rows of every order in the batch
    replace that order's earlier rows, also if it moved to another month or lost
    its items, and new orders are inserted. The fact is partitioned by purchase
    month. The months a batch touches are written to a new folder; then one small
    commit file says which folder holds each month. Until it is there, readers see
    the state before the batch, so a stop at any point loses nothing. A committed
    batch is skipped, so replays and restarts change nothing. Returns True when
    the batch was applied.
    """
    commits = f"{state_dir}/commits"
    if _read_commits(spark, f"{commits}/{batch_id}") is not None:
        return False
    fresh = model.fact_item_grain(
        batch["order_items"], batch["shop_orders"], batch["buyers"], batch["order_reviews"], batch["order_payments"]
    )
    months = batch["shop_orders"].select("order_id", month_key("order_purchase_timestamp").alias(MONTH_KEY))
    months = months.dropDuplicates(["order_id"])
    merged = fresh.join(months, "order_id")
    found = batch["shop_orders"].select(month_key("order_purchase_timestamp").alias(MONTH_KEY))
    number, folders = _latest_commit(spark, commits)
    current = _read_months(spark, state_dir, folders, merged.schema) if folders else None
    if current is not None:
        found = found.union(_months_of_orders(current, batch["shop_orders"]))
    # At most one row per month.
    touched = sorted(r[0] for r in found.distinct().collect())
    if not folders.keys().isdisjoint(touched):
        kept = current.where(F.col(MONTH_KEY).isin(touched)).join(months, "order_id", "left_anti")
        merged = kept.unionByName(merged)
    folder = f"{batch_id}-{uuid.uuid4().hex}"
    merged.write.partitionBy(MONTH_KEY).parquet(f"{state_dir}/data/written={folder}")
    # A touched month without rows has no files in the folder, and reads as empty.
    rows = [(number + 1, m, f) for m, f in (folders | dict.fromkeys(touched, folder)).items()] or [(number + 1, None, None)]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("overwrite").parquet(f"{commits}/{batch_id}")
    return True


def _months_of_orders(fact: DataFrame, shop_orders: DataFrame) -> DataFrame:
    """Months of the fact rows that belong to a batch's orders.

    Hashes of the batch's ids are sent to the fact, so that the fact isn't shuffled
    for every batch. Two ids with the same hash only add a month to be rewritten.
    """
    ids = shop_orders.select(F.xxhash64("order_id").alias("id"))
    ids = F.broadcast(ids) if ids.count() <= _BROADCAST_ORDERS else ids
    return fact.select(MONTH_KEY, F.xxhash64("order_id").alias("id")).join(ids, "id", "left_semi").select(MONTH_KEY)


_COMMIT = "number bigint, month string, folder string"


def _read_commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The commits under a path, or None where there are none; looks at no file's content yet."""
    try:
        return spark.read.schema(_COMMIT).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _latest_commit(spark: SparkSession, commits: str) -> tuple[int, dict[str, str]]:
    """Number of the last commit and the folder of each month."""
    rows = _read_commits(spark, f"{commits}/*")
    if rows is None:
        return 0, {}
    months = F.collect_list(F.struct("month", "folder")).alias("months")
    last = rows.groupBy("number").agg(months).orderBy(F.desc("number")).first()
    return (last["number"], {m["month"]: m["folder"] for m in last["months"] if m["month"]}) if last else (0, {})


def _read_months(spark: SparkSession, state_dir: str, folders: Mapping[str, str], schema: StructType | None = None) -> DataFrame:
    """The committed folder of each month; other folders are pruned by their names."""
    current = F.concat_ws("/", "written", MONTH_KEY).isin([f"{f}/{m}" for m, f in sorted(folders.items())])
    reader = spark.read.schema(StructType([*schema, StructField("written", StringType())])) if schema else spark.read
    return reader.parquet(f"{state_dir}/data").where(current).drop("written")


def refresh_fact(spark: SparkSession, batches: Iterable[tuple[str, Mapping[str, DataFrame]]], state_dir: str) -> DataFrame:
    """Merge batches in order (skipping committed ones) and return the fact table."""
    for batch_id, batch in batches:
        merge_batch(spark, batch_id, batch, state_dir)
    return read_fact(spark, state_dir)


def read_fact(spark: SparkSession, state_dir: str) -> DataFrame:
    """The merged fact with the published 19 columns."""
    _, folders = _latest_commit(spark, f"{state_dir}/commits")
    try:
        if folders:
            return _read_months(spark, state_dir, folders).select(*model.FACT_COLUMNS)
    except AnalysisException as err:
        if err.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    raise ValueError(f"no committed rows under {state_dir}")
