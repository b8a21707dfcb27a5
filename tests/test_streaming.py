"""Streaming jobs reach the batch answer, including across a stop and restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import data_root
from tradewind import jobs
from tradewind.plans import model, sales
from tradewind.sources.marketplace import Marketplace
from tradewind.streaming import jobs as streaming

TABLES = ("shop_orders", "buyers", "order_items", "order_reviews", "order_payments")


def _split(src, tables, parts):
    """Copy each table's lines, in file order, into ``parts`` consecutive files per table."""
    chunks = {}
    for t in tables:
        tbl = pq.read_table(os.path.join(src, f"{t}.parquet"))
        size = -(-tbl.num_rows // parts)
        chunks[t] = [tbl.slice(i * size, size) for i in range(parts)]
    return chunks


def _land(landing, chunks, upto):
    for t, pieces in chunks.items():
        for i, piece in enumerate(pieces[:upto]):
            path = os.path.join(landing, f"{t}-{i:04d}.parquet")
            if not os.path.exists(path):
                pq.write_table(piece, path)


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.fixture(scope="module")
def src():
    return os.path.join(data_root(), "odd")


def test_ingest_counts_equal_lines_across_restart(spark, src):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(src, streaming.INGEST_TABLES, 3)
    _land(landing, chunks, 1)
    streaming.stream_ingest(spark, landing, f"{out}/raw", f"{out}/ck")
    _land(landing, chunks, 3)
    got = dict(streaming.stream_ingest(spark, landing, f"{out}/raw", f"{out}/ck").collect())
    again = dict(streaming.stream_ingest(spark, landing, f"{out}/raw", f"{out}/ck").collect())
    for t in streaming.INGEST_TABLES:
        assert got[t] == pq.read_metadata(os.path.join(src, f"{t}.parquet")).num_rows
    assert again == got
    landed = spark.read.parquet(f"{out}/raw/shop_orders")
    source = spark.read.parquet(os.path.join(src, "shop_orders.parquet"))
    assert _rows(landed) == _rows(source)


@pytest.mark.parametrize(
    "name, column", [("order_reviews", "review_score"), ("order_items", "price"), ("order_items", "shipping_limit_date"), ("shop_orders", "order_status")]
)
def test_a_file_without_a_column_is_refused(spark, src, tmp_path, name, column):
    lines = pq.read_table(os.path.join(src, f"{name}.parquet"))
    landing, out, checkpoint = (str(tmp_path / d) for d in ("in", "out", "checkpoint"))
    os.mkdir(landing)
    pq.write_table(lines.slice(0, 50), f"{landing}/{name}-0.parquet")

    def ingest():
        return streaming.stream_ingest(spark, landing, out, checkpoint, (name,)).first()["row_count"]

    assert ingest() == 50
    pq.write_table(lines.slice(50, 50).drop_columns([column]), f"{landing}/{name}-1.parquet")
    with pytest.raises(Exception, match=f"{name}-1.parquet has no column {column}"):
        ingest()
    assert spark.read.parquet(f"{out}/{name}").count() == 50
    pq.write_table(lines.slice(50, 50), f"{landing}/{name}-1.parquet")
    assert ingest() == 100


def test_sales_summary_stream_equals_batch(spark, src):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(src, TABLES, 2)
    # Items arrive before their orders: land the second half of items first.
    _land(landing, {"order_items": chunks["order_items"]}, 2)
    streaming.stream_sales_summary(spark, landing, out, f"{out}/ck")
    _land(landing, chunks, 2)
    got = streaming.stream_sales_summary(spark, landing, out, f"{out}/ck")
    expected = jobs.sales_summary_item_grain(spark, src)
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)


def test_daily_delivery_stream_equals_batch(spark, src):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(src, ("shop_orders",), 3)
    _land(landing, chunks, 2)
    streaming.stream_daily_delivery_status(spark, landing, f"{out}/res", f"{out}/ck")
    _land(landing, chunks, 3)
    got = streaming.stream_daily_delivery_status(spark, landing, f"{out}/res", f"{out}/ck")
    batch = streaming.daily_delivery_status(Marketplace(spark, src).shop_orders)
    expected = streaming._with_late_pct(batch)
    assert _rows(got) == _rows(expected)


def test_low_review_alerts_stream_equals_batch(spark, src):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    chunks = _split(src, ("order_reviews",), 3)
    m = Marketplace(spark, src)
    _land(landing, chunks, 1)
    streaming.stream_low_review_alerts(spark, landing, m.order_items, f"{out}/res", f"{out}/ck")
    _land(landing, chunks, 3)
    got = streaming.stream_low_review_alerts(spark, landing, m.order_items, f"{out}/res", f"{out}/ck")
    low = m.order_reviews.dropDuplicates(["review_id", "order_id"]).where(F.col("review_score").isin(1, 2))
    expected = (
        low.join(m.order_items.select("order_id", "seller_id").distinct(), "order_id")
        .groupBy("seller_id", F.to_date(F.date_trunc("week", "review_creation_date")).alias("week"))
        .agg(F.count(F.lit(1)).alias("low_reviews"))
        .where("low_reviews >= 3")
    )
    assert _rows(got) == _rows(expected)


def test_driver_streams_on_plain_exports(spark, sf0001):
    counts = dict(jobs.streaming_order_ingest(spark, sf0001).collect())
    assert counts["order_items"] == pq.read_metadata(os.path.join(sf0001, "order_items.parquet")).num_rows
    got = jobs.streaming_sales_summary(spark, sf0001)
    assert _rows(got) == _rows(jobs.sales_summary_item_grain(spark, sf0001))


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.streaming_order_ingest, streaming.LANDED_LINE_COUNTS_SQL),
        (jobs.streaming_daily_delivery_status, streaming.DAILY_DELIVERY_STATUS_SQL),
        (jobs.streaming_low_review_alerts, streaming.LOW_REVIEW_ALERTS_SQL),
    ],
)
def test_stream_jobs_match_sql(spark, sf001, job, sql):
    from tests.compare import duckdb_rows

    got = job(spark, sf001)
    cols, rows = duckdb_rows(sf001, sql)
    assert got.columns == cols
    assert _rows(got) == normalize(rows)
