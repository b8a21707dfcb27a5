"""Raw layer, published layers, quarantine split and schema checks."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalize, spark_rows
from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import layers, model, warehouse
from tradewind.session import WAREHOUSE_CONF
from tradewind.sources.ingest import raw_ingest
from tradewind.sources.schemas import RAW_TABLES, expected_columns


@pytest.fixture()
def root(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(WAREHOUSE_CONF, folder)
    yield folder
    spark.conf.unset(WAREHOUSE_CONF)


def _source_counts(src):
    return {t: len(__import__("pyarrow.parquet").parquet.read_table(os.path.join(src, f"{t}.parquet"))) for t in RAW_TABLES}


def test_raw_ingest_reports_loaded_and_missing(spark, sf001, root):
    rows = {r.table_name: r for r in jobs.raw_ingest(spark, sf001).collect()}
    counts = _source_counts(sf001)
    assert rows["absent_export"].status == "missing"
    assert rows["absent_export"].row_count is None and rows["absent_export"].column_count is None
    for t in RAW_TABLES:
        assert rows[t].status == "loaded"
        assert rows[t].row_count == counts[t]
        assert rows[t].column_count == len(expected_columns(t))
        assert spark.table(f"raw.{t}").count() == counts[t]


def test_rerun_replaces_and_missing_file_keeps_table(spark, sf001, sf0001, root):
    raw_ingest(spark, {"buyers": os.path.join(sf0001, "buyers.parquet")}, root)
    raw_ingest(spark, {"buyers": os.path.join(sf001, "buyers.parquet")}, root)
    expected = _source_counts(sf001)["buyers"]
    assert spark.table("raw.buyers").count() == expected
    report = raw_ingest(spark, {"buyers": os.path.join(sf001, "no_such_export.parquet")}, root).collect()
    assert report[0].status == "missing"
    assert spark.table("raw.buyers").count() == expected


def test_raw_table_keeps_text_unchanged(spark, sf001, root):
    jobs.raw_ingest(spark, sf001)
    src = spark.read.parquet(os.path.join(sf001, "shop_orders.parquet"))
    assert spark.table("raw.shop_orders").exceptAll(src).count() == 0
    assert src.exceptAll(spark.table("raw.shop_orders")).count() == 0


def test_table_row_counts(spark, sf001, root):
    got = [tuple(r) for r in jobs.table_row_counts(spark, sf001).collect()]
    counts = _source_counts(sf001)
    assert got == sorted(counts.items())
    assert got == [tuple(r) for r in duckdb_rows(sf001, warehouse.RAW_ROW_COUNTS_SQL)[1]]


def test_raw_ingest_matches_sql(spark, sf001, root):
    s_cols, s_rows = spark_rows(jobs.raw_ingest(spark, sf001))
    d_cols, d_rows = duckdb_rows(sf001, warehouse.RAW_INGEST_REPORT_SQL)
    assert s_cols == d_cols and normalize(s_rows) == normalize(d_rows)


def test_warehouse_build_twice_is_identical(spark, sf001, root):
    first = sorted(tuple(r) for r in jobs.warehouse_build(spark, sf001).collect())
    second = sorted(tuple(r) for r in jobs.warehouse_build(spark, sf001).collect())
    assert first == second
    names = {(r[0], r[1], r[2]) for r in first}
    assert ("cleaned", "fact_order_items", "table") in names
    assert ("analytics", "rfm_lifecycle", "view") in names
    assert len(first) == 9 + 5 + 6
    for layer, name, _, n in first:
        assert spark.table(f"{layer}.{name}").count() == n
    tables = {t.name: t.tableType for t in spark.catalog.listTables("analytics")}
    assert tables["sales_summary"] == "VIEW"
    months = [r.month for r in spark.table("analytics.sales_summary").collect()]
    assert months == sorted(months, key=lambda m: (m is None, m))
    revenue = [r.total_revenue for r in spark.table("analytics.seller_performance").collect()]
    assert revenue == sorted(revenue, reverse=True)


def test_raw_schema_check_all_ok(spark, sf001):
    rows = jobs.raw_schema_check(spark, sf001).collect()
    assert rows and all(r.status == "ok" for r in rows)
    assert len(rows) == sum(len(expected_columns(t)) for t in RAW_TABLES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_splits_every_line_once(spark, root, folder):
    src = os.path.join(data_root(), folder)
    got = jobs.order_timestamp_quarantine(spark, src)
    s_cols, s_rows = spark_rows(got)
    d_cols, d_rows = duckdb_rows(src, warehouse.QUARANTINED_MILESTONES_SQL)
    assert s_cols == d_cols and normalize(s_rows) == normalize(d_rows)
    lines = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    clean, held = spark.table("cleaned.orders"), spark.table("cleaned.orders_quarantine")
    assert clean.count() + held.count() == lines.count()
    assert held.exceptAll(lines).count() == 0
    parsed = model.normalize_order_timestamps(lines)
    assert parsed.exceptAll(clean.unionByName(model.normalize_order_timestamps(held))).count() == 0


def test_fact_order_items_written_once(spark, sf001, root):
    df = jobs.fact_order_items(spark, sf001)
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sf001, model.FACT_ORDER_ITEMS_SQL)
    assert s_cols == d_cols and normalize(s_rows) == normalize(d_rows)
    assert spark.catalog.getTable("cleaned.fact_order_items").tableType == "EXTERNAL"


def test_failed_load_keeps_the_earlier_table(spark, root):
    layers.write_table(spark.range(3), "raw", "reloaded", root)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("broken line"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="broken line"):
        layers.write_table(broken, "raw", "reloaded", root)
    assert spark.table("raw.reloaded").count() == 3
    layers.write_table(spark.range(2).withColumn("added", F.lit("x")), "raw", "reloaded", root)
    assert [tuple(r) for r in spark.table("raw.reloaded").orderBy("id").collect()] == [(0, "x"), (1, "x")]
    spark.sql("DROP TABLE raw.reloaded")


def test_published_view_keeps_its_order(spark, root):
    rows = spark.range(100).repartition(7)
    layers.publish_view(rows, "sorted_view", root, order="id DESC")
    assert [r.id for r in spark.table("analytics.sorted_view").collect()] == list(range(99, -1, -1))
    spark.sql("DROP VIEW analytics.sorted_view")


def test_layers_listing_skips_views(spark, root):
    spark.range(3).createOrReplaceTempView("scratch_view")
    layers.write_table(spark.range(2), "raw", "only_table", root)
    layers.publish_view(spark.range(5), "only_view", root, layer="raw")
    got = {r.table_name: r.row_count for r in layers.table_row_counts(spark, "raw").collect()}
    assert got["only_table"] == 2 and "only_view" not in got and "scratch_view" not in got
    spark.sql("DROP VIEW raw.only_view")
    spark.sql("DROP TABLE raw.only_table")


def test_batches_without_items_leave_the_fact_empty_until_some_arrive(spark, sf0001, tmp_path):
    from tradewind.plans.warehouse import merge_batch, read_fact

    names = ("shop_orders", "order_items", "buyers", "order_reviews", "order_payments")
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in names}
    state = str(tmp_path)
    assert merge_batch(spark, "no-items", tables | {"order_items": tables["order_items"].limit(0)}, state)
    with pytest.raises(ValueError, match="no committed rows"):
        read_fact(spark, state)
    assert merge_batch(spark, "items", tables, state)
    sold = tables["order_items"].join(tables["shop_orders"], "order_id", "left_semi").select("order_id").distinct()
    known = tables["shop_orders"].join(tables["buyers"], "customer_id", "left_semi").select("order_id")
    assert read_fact(spark, state).select("order_id").distinct().count() == sold.join(known, "order_id", "left_semi").count()


def test_orders_of_a_batch_are_found_without_shuffling_the_fact(spark):
    from tradewind.plans.warehouse import _months_of_orders

    fact = spark.createDataFrame([("a", "m1"), ("b", "m2"), ("b", "m2"), ("c", "m3")], "order_id string, order_month string")
    batch = spark.createDataFrame([("b",), ("c",), ("d",)], "order_id string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if both tables were large
    try:
        found = _months_of_orders(fact, batch)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r[0] for r in found.collect()) == ["m2", "m2", "m3"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
