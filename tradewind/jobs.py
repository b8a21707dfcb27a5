"""Runnable reports: one function per report, taking ``(spark, source_dir)``.

``source_dir`` holds the raw exports as ``<table>.parquet``. Each function
builds the report lazily from the raw tables and returns its DataFrame; only
the jobs that publish tables, run streams or log what they found in the raw
tables perform work before returning.
The reporting date of the snapshot, used for recency, is ``REPORT_AS_OF``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tradewind.plans import approx, customers, dashboard, delivery, forecast, geo, history, layers, learning, model, pricing, quality, reviews, risk, sales, star, warehouse
from tradewind.session import run_folder, warehouse_root
from tradewind.streaming import jobs as streaming
from tradewind.sources import ingest
from tradewind.sources.ingest import export_manifest
from tradewind.sources.marketplace import Marketplace
from tradewind.sources.schemas import RAW_TABLES, expected_columns

log = logging.getLogger(__name__)

# The exports cover purchases up to the end of 2023; recency is measured from the next day.
REPORT_AS_OF = dt.date(2024, 1, 1)
# Late-delivery risk is learned from orders before this day and given for those from then on.
RISK_FROM = dt.date(2023, 7, 1)


def _fact(m: Marketplace) -> DataFrame:
    return model.fact_order_items(*m.fact_inputs())


def _item_fact(m: Marketplace, buyer_columns: tuple[str, ...] = ()) -> DataFrame:
    return model.fact_item_grain(*m.fact_inputs(), buyer_columns=buyer_columns)


def _products(m: Marketplace) -> DataFrame:
    return model.dim_products(m.products, m.category_names)


# --- model ------------------------------------------------------------------


def normalize_order_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with parsed milestones; logs how many texts of each milestone don't parse."""
    orders = Marketplace(spark, source_dir).shop_orders
    for column, count in quality.milestone_parse_failures(orders).items():
        log.log(logging.WARNING if count else logging.INFO, "%s: %d texts are no timestamps and become NULL", column, count)
    return model.normalize_order_timestamps(orders)


def purchase_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.purchase_dates(Marketplace(spark, source_dir).shop_orders)


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_customers(Marketplace(spark, source_dir).buyers)


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_sellers(Marketplace(spark, source_dir).sellers)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _products(Marketplace(spark, source_dir))


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_date(Marketplace(spark, source_dir).shop_orders)


def dim_calendar_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_calendar_complete(Marketplace(spark, source_dir).shop_orders)


def fact_item_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _item_fact(Marketplace(spark, source_dir))


# --- sales ------------------------------------------------------------------


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_summary(_fact(Marketplace(spark, source_dir)))


def sales_summary_item_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_summary(_item_fact(Marketplace(spark, source_dir)))


def seller_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.seller_order_summary(_fact(Marketplace(spark, source_dir)))


def seller_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.seller_performance(_fact(m), model.dim_sellers(m.sellers))


def product_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.product_order_summary(_fact(Marketplace(spark, source_dir)))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.category_performance(_fact(m), _products(m))


def state_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.state_order_revenue(_fact(m), model.dim_customers(m.buyers))


def state_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.state_performance(_fact(m), model.dim_customers(m.buyers))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.executive_kpis(_fact(Marketplace(spark, source_dir)))


def top_categories_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.top_categories_by_revenue(_fact(m), _products(m))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.top_products_by_revenue(_fact(m), _products(m))


def top_states_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.top_states_by_revenue(_fact(m), model.dim_customers(m.buyers))


def top_sellers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.top_sellers_by_revenue(_fact(m), model.dim_sellers(m.sellers))


def payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.payment_mix(Marketplace(spark, source_dir).order_payments)


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.category_monthly_revenue(_item_fact(m), _products(m))


def price_band_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.price_band_mix(_item_fact(Marketplace(spark, source_dir)))


def state_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.state_category_revenue(_item_fact(m, ("customer_state",)), _products(m))


def customer_city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.customer_city_revenue(_item_fact(m, ("customer_city", "customer_state")))


def seller_monthly_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.seller_monthly_rank(_item_fact(Marketplace(spark, source_dir)))


def freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.freight_share_by_state(_item_fact(m, ("customer_state",)))


def seller_customer_state_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return sales.seller_customer_state_flows(_item_fact(m, ("customer_state",)), m.sellers)


# --- customers --------------------------------------------------------------


def _metrics(m: Marketplace) -> DataFrame:
    return customers.customer_metrics(_fact(m), REPORT_AS_OF)


def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return _metrics(Marketplace(spark, source_dir))


def rfm_marketing(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_marketing(_metrics(Marketplace(spark, source_dir)))


def rfm_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_lifecycle(_metrics(Marketplace(spark, source_dir)))


def repeat_purchase_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.repeat_purchase_rate(_metrics(Marketplace(spark, source_dir)))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.segment_summary(customers.rfm_lifecycle(_metrics(Marketplace(spark, source_dir))))


def rfm_score_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_score_matrix(customers.rfm_lifecycle(_metrics(Marketplace(spark, source_dir))))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(_fact(Marketplace(spark, source_dir)))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_monthly(_item_fact(Marketplace(spark, source_dir)))


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_order_gaps(_item_fact(Marketplace(spark, source_dir)))


def first_purchase_category(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return customers.first_purchase_category(_item_fact(m), _products(m))


def category_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return customers.category_pair_affinity(_item_fact(m), _products(m))


# --- quality ----------------------------------------------------------------


def _raw_tables(m: Marketplace) -> dict[str, DataFrame]:
    return {name: m.table(name) for name in RAW_TABLES}


def order_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_completeness(Marketplace(spark, source_dir).shop_orders)


def invalid_purchase_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invalid_purchase_timestamps(Marketplace(spark, source_dir).shop_orders)


def order_milestone_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_milestone_consistency(Marketplace(spark, source_dir).shop_orders)


def order_status_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return quality.order_status_funnel(m.shop_orders, m.order_items, m.order_payments)


def payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return quality.payment_reconciliation(m.shop_orders, m.order_items, m.order_payments)


def category_translation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return quality.category_translation_coverage(m.products, m.category_names)


def duplicate_row_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_row_report(_raw_tables(Marketplace(spark, source_dir)))


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_key_report(_raw_tables(Marketplace(spark, source_dir)))


def column_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.column_null_profile(_raw_tables(Marketplace(spark, source_dir)))


# --- delivery and reviews ---------------------------------------------------


def delivery_performance_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.delivery_performance_monthly(Marketplace(spark, source_dir).shop_orders)


def delivery_time_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return delivery.delivery_time_by_state(m.shop_orders, m.buyers)


def approx_delivery_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return delivery.approx_delivery_days_quantiles(m.shop_orders, m.buyers)


def seller_shipping_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return delivery.seller_shipping_sla(m.order_items, m.shop_orders)


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return delivery.review_score_by_delay(m.shop_orders, m.order_reviews)


def review_profile_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.review_profile_by_score(Marketplace(spark, source_dir).order_reviews)


def weekday_hour_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery.weekday_hour_orders(Marketplace(spark, source_dir).shop_orders)


# --- geography ----------------------------------------------------------------


def geolocation_zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.zip_centroids(Marketplace(spark, source_dir).geolocation)


def geolocation_robust_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.robust_zip_centroids(Marketplace(spark, source_dir).geolocation)


def seller_customer_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    fact = _item_fact(m, ("customer_zip_code_prefix", "customer_state"))
    return geo.seller_customer_distance(fact, m.sellers, geo.zip_centroids(m.geolocation))


def late_delivery_causes(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return delivery.late_delivery_causes(m.shop_orders, m.order_items, m.buyers, m.order_reviews)


def review_complaint_words(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return reviews.review_complaint_words(m.order_reviews, m.order_items, _products(m))


def seller_review_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews.seller_review_trend(_item_fact(Marketplace(spark, source_dir)))


# --- dashboard --------------------------------------------------------------


def dashboard_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return dashboard.dashboard_sales_cube(_item_fact(m, ("customer_state",)), _products(m), m.order_items.count())


def sales_time_intelligence(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.sales_time_intelligence(_item_fact(Marketplace(spark, source_dir)))


def second_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.second_purchase_curve(_item_fact(Marketplace(spark, source_dir)))


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the person dimension with address history to the cleaned layer and return it."""
    m = Marketplace(spark, source_dir)
    people = history.dim_customer_history(m.shop_orders, m.buyers)
    return spark.table(layers.write_table(people, "cleaned", "dim_customer_history", warehouse_root(spark)))


def category_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return pricing.category_price_elasticity(_item_fact(m), _products(m))


# --- approximate figures --------------------------------------------------------


def approx_distinct_buyers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_buyers_monthly(_item_fact(Marketplace(spark, source_dir)))


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.heavy_hitter_products(_item_fact(Marketplace(spark, source_dir)))


# --- warehouse ----------------------------------------------------------------

ABSENT_EXPORT = "absent_export"


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the nine exports (plus one manifest entry whose file is absent) into the raw layer."""
    manifest = export_manifest(source_dir, (*RAW_TABLES, ABSENT_EXPORT))
    return ingest.raw_ingest(spark, manifest, warehouse_root(spark))


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    ingest.raw_ingest(spark, export_manifest(source_dir, RAW_TABLES), warehouse_root(spark))
    return layers.table_row_counts(spark, "raw")


def raw_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return quality.raw_schema_check(_raw_tables(m), {t: expected_columns(t) for t in RAW_TABLES})


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.warehouse_build(spark, source_dir, warehouse_root(spark), REPORT_AS_OF)


def order_timestamp_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.order_timestamp_quarantine(Marketplace(spark, source_dir).shop_orders, warehouse_root(spark))


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.write_fact_order_items(spark, source_dir, warehouse_root(spark))


def dashboard_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    return star.relationships(star.publish(spark, _raw_tables(m), warehouse_root(spark)))


# --- streaming ------------------------------------------------------------------
# Each run lands in a fresh folder under the warehouse root, with its own checkpoint;
# re-running a stream with the same folders resumes it instead.


def streaming_order_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-ingest")
    return streaming.stream_ingest(spark, source_dir, f"{run}/raw", f"{run}/checkpoint")


def streaming_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-sales")
    return streaming.stream_sales_summary(spark, source_dir, f"{run}/out", f"{run}/checkpoint")


def streaming_daily_delivery_status(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-delivery")
    return streaming.stream_daily_delivery_status(spark, source_dir, f"{run}/out", f"{run}/checkpoint")


def streaming_low_review_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    run = run_folder(spark, "stream-alerts")
    items = Marketplace(spark, source_dir).order_items
    return streaming.stream_low_review_alerts(spark, source_dir, items, f"{run}/out", f"{run}/checkpoint")


# --- model-based analytics ------------------------------------------------------


def rfm_cluster_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return learning.rfm_cluster_segments(_metrics(Marketplace(spark, source_dir)))


def review_sentiment_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    model_path = f"{run_folder(spark, 'review-sentiment')}/model"
    return learning.review_sentiment_classifier(Marketplace(spark, source_dir).order_reviews, model_path)


def late_delivery_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    model_path = f"{run_folder(spark, 'late-delivery-risk')}/models"
    return risk.late_delivery_risk(m.shop_orders, m.order_items, m.buyers, m.sellers, RISK_FROM, model_path)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    demand = forecast.monthly_demand(m.order_items, m.shop_orders, _products(m), REPORT_AS_OF)
    return forecast.demand_forecast(demand, REPORT_AS_OF)


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    m = Marketplace(spark, source_dir)
    histories = forecast.purchase_histories(m.shop_orders, m.buyers, m.order_payments, REPORT_AS_OF)
    return forecast.customer_lifetime_value(histories)
