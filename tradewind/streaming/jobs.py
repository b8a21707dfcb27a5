"""Structured Streaming jobs over arriving export files.

Every job reads file streams with the declared raw schemas, keeps its
progress in a checkpoint folder (so a restart resumes where it stopped) and
writes through sinks whose effect is idempotent per micro-batch, so a batch
replayed after a failure lands once. ``trigger_once=True`` processes what
has arrived and stops (``availableNow``), which is how the jobs run on a
schedule; without it they keep running.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tradewind.functions.numeric import pct_r2, pct_r2_sql
from tradewind.functions.timeparse import parse_milestone
from tradewind.plans import model, sales
from tradewind.sources.schemas import raw_schema

FACT_TABLES = ("shop_orders", "buyers", "order_items", "order_reviews", "order_payments")
INGEST_TABLES = ("shop_orders", "order_items", "order_payments", "order_reviews")
NO_MONTH = "none"


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep unbounded de-duplication state in RocksDB (on local disk, checkpointed) rather than the heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "", "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def read_stream(
    spark: SparkSession, directory: str, name: str, pattern: str | None = None, files_per_batch: int = 1000
) -> DataFrame:
    """Lines of exports of table ``name`` arriving in ``directory``, single files or folders of part files.

    Files are read with the declared schema. A damaged file, or one that lacks a column
    or has it with another type, stops the stream with an error that names it, so no
    line is lost or changed unnoticed; the stream resumes there once the file is mended
    or taken away.
    """
    declared = raw_schema(name)
    # A column that a file lacks is read as its default, which no real line has.
    marked = StructType(
        [StructField(f.name, f.dataType, True, dict.fromkeys(("CURRENT_DEFAULT", "EXISTS_DEFAULT"), _absent(f.dataType))) for f in declared]
    )
    lines = (
        spark.readStream.schema(marked)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{directory.rstrip('/')}/{pattern or f'{name}*.parquet'}")
    )

    def checked(field: StructField) -> Column:
        error = F.raise_error(F.concat(F.col("_metadata.file_path"), F.lit(f" has no column {field.name}")))
        value = F.when(F.col(field.name) == F.expr(_absent(field.dataType)), error).otherwise(F.col(field.name))
        return value.cast(field.dataType).alias(field.name, metadata={})

    return lines.select(*[checked(f) for f in declared])


def _absent(kind: DataType) -> str:
    """A value outside the exports' range, in SQL."""
    if isinstance(kind, StringType):
        return "'\\u0001 no such column'"
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        return f"{kind.simpleString().upper()} '0001-01-01 00:00:00'"
    return f"CAST(-987654321987654 AS {kind.simpleString()})"


def _run(writer, trigger_once: bool) -> StreamingQuery:
    query = (writer.trigger(availableNow=True) if trigger_once else writer).start()
    if trigger_once:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


# --- landing raw lines ----------------------------------------------------------


def stream_ingest(
    spark: SparkSession,
    directory: str,
    target: str,
    checkpoint: str,
    tables: tuple[str, ...] = INGEST_TABLES,
    trigger_once: bool = True,
) -> DataFrame:
    """Append every accepted line, unchanged, to ``<target>/<table>`` (exactly once per file).

    The Parquet file sink records committed files in its own log, so a
    restart after a stop neither loses nor duplicates lines. Returns the row
    count of each landed table.
    """
    for name in tables:
        writer = (
            read_stream(spark, directory, name)
            .writeStream.format("parquet")
            .option("path", f"{target}/{name}")
            .option("checkpointLocation", f"{checkpoint}/{name}")
        )
        _run(writer, trigger_once)
    counts = [
        spark.read.parquet(f"{target}/{name}").select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in tables
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# --- running daily delivery status --------------------------------------------------


def daily_delivery_status(orders: DataFrame) -> DataFrame:
    """Per delivery day: distinct delivered orders and late ones (works on a stream or a table)."""
    o = model.normalize_order_timestamps(orders.dropDuplicates(["order_id"]))
    deliv = F.col("order_delivered_customer_date")
    return (
        o.where(deliv.isNotNull())
        .groupBy(F.to_date(deliv).alias("delivery_date"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(deliv > F.col("order_estimated_delivery_date")).alias("late_orders"),
        )
    )


def _with_late_pct(df: DataFrame) -> DataFrame:
    return df.select(
        "delivery_date",
        F.col("delivered_orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        pct_r2(F.col("late_orders"), F.col("delivered_orders")).alias("late_pct"),
    )


def stream_daily_delivery_status(
    spark: SparkSession, directory: str, target: str, checkpoint: str, trigger_once: bool = True
) -> DataFrame:
    """Keep a per-day delivered/late table current as order lines stream in.

    Repeated order ids are dropped in flight (state kept across restarts in
    the checkpoint). The aggregate is bounded by the number of calendar days,
    so each micro-batch rewrites the whole small result.
    """
    use_disk_state_store(spark)
    agg = daily_delivery_status(read_stream(spark, directory, "shop_orders"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _with_late_pct(batch).write.mode("overwrite").parquet(target)

    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    _run(writer, trigger_once)
    return spark.read.parquet(target)


# --- low review alerts ----------------------------------------------------------------

ALERT_THRESHOLD = 3


def stream_low_review_alerts(
    spark: SparkSession,
    directory: str,
    order_items: DataFrame,
    target: str,
    checkpoint: str,
    trigger_once: bool = True,
) -> DataFrame:
    """Flag sellers with at least three low (1-2 star) reviews in a week as reviews stream in.

    A review counts once per seller on the order (the item table is a static
    lookup of distinct order-seller pairs); the week starts on Monday of the
    review's creation date. Each micro-batch appends the seller-weeks whose
    count reached the threshold or grew beyond it; the current alert per
    seller-week is its largest count.
    """
    use_disk_state_store(spark)
    reviews = read_stream(spark, directory, "order_reviews")
    low = reviews.dropDuplicates(["review_id", "order_id"]).where(F.col("review_score").isin(1, 2))
    sellers = order_items.select("order_id", "seller_id").distinct()
    counts = (
        low.join(sellers, "order_id")
        .groupBy("seller_id", F.to_date(F.date_trunc("week", F.col("review_creation_date"))).alias("week"))
        .agg(F.count(F.lit(1)).alias("low_reviews"))
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.where(F.col("low_reviews") >= ALERT_THRESHOLD)
        alerts.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return current_alerts(spark, target)


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    try:
        emitted = spark.read.parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], "seller_id string, week date, low_reviews bigint")
    return emitted.groupBy("seller_id", "week").agg(F.max("low_reviews").cast("bigint").alias("low_reviews"))


# --- monthly sales summary kept current ----------------------------------------------------

_FEED_SCHEMA = "table_name string, order_id string, customer_id string, line string"


def _change_feed(spark: SparkSession, directory: str) -> DataFrame:
    """All five tables as one stream of (table, order id, customer id, line as JSON)."""
    parts = []
    for name in FACT_TABLES:
        s = read_stream(spark, directory, name)
        order_id = F.col("order_id") if "order_id" in s.columns else F.lit(None).cast("string")
        customer_id = F.col("customer_id") if "customer_id" in s.columns else F.lit(None).cast("string")
        parts.append(
            s.select(
                F.lit(name).alias("table_name"),
                order_id.alias("order_id"),
                customer_id.alias("customer_id"),
                F.to_json(F.struct(*s.columns)).alias("line"),
            )
        )
    feed = parts[0]
    for p in parts[1:]:
        feed = feed.unionByName(p)
    return feed


def _landed(spark: SparkSession, landed: str, name: str) -> DataFrame:
    schema = raw_schema(name)
    try:
        lines = spark.read.parquet(f"{landed}/{name}")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return lines.select(*schema.fieldNames())


def _month_key(date_col: str) -> Column:
    return F.coalesce(F.concat(F.lit("m"), F.date_format(F.col(date_col), "yyyy-MM")), F.lit(NO_MONTH))


def stream_sales_summary(
    spark: SparkSession, directory: str, target: str, checkpoint: str, trigger_once: bool = True
) -> DataFrame:
    """Keep the item-grain monthly sales summary current as any of the five tables' lines arrive.

    Each micro-batch lands its lines (idempotently, under its batch id), finds
    the orders they touch (a buyer line touches the orders of its customer
    id), and recomputes only the months of those orders from everything
    landed so far, replacing those months in the published summary. Late
    lines are never dropped: a line for an old order simply recomputes that
    order's month.
    """
    landed = f"{target}/landed"
    summary = f"{target}/summary"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        keys = f"{landed}/_keys/batch_id={batch_id}"
        batch.select("table_name", "order_id", "customer_id").write.mode("overwrite").parquet(keys)
        for name in FACT_TABLES:
            typed = batch.where(F.col("table_name") == name).select(
                F.from_json("line", raw_schema(name)).alias("r")
            )
            typed.select("r.*").write.mode("overwrite").parquet(f"{landed}/{name}/batch_id={batch_id}")
        new = spark.read.parquet(keys)
        orders = _landed(spark, landed, "shop_orders")
        direct = new.where(F.col("order_id").isNotNull()).select("order_id")
        via_buyer = orders.join(
            new.where(F.col("table_name") == "buyers").select("customer_id"), "customer_id", "left_semi"
        ).select("order_id")
        touched = direct.union(via_buyer).distinct()
        months = (
            orders.join(touched, "order_id", "left_semi")
            .select(_month_key_of_purchase().alias("month_key"))
            .distinct()
            .cache()
        )
        if months.isEmpty():
            months.unpersist()
            return
        in_months = orders.withColumn("month_key", _month_key_of_purchase()).join(months, "month_key", "left_semi")
        ids = in_months.select("order_id")
        fact = model.fact_item_grain(
            _landed(spark, landed, "order_items").join(ids, "order_id", "left_semi"),
            in_months.drop("month_key"),
            _landed(spark, landed, "buyers").join(in_months.select("customer_id"), "customer_id", "left_semi"),
            _landed(spark, landed, "order_reviews").join(ids, "order_id", "left_semi"),
            _landed(spark, landed, "order_payments").join(ids, "order_id", "left_semi"),
        )
        rows = sales.sales_summary(fact).withColumn("month_key", _month_key("month"))
        staged = f"{target}/staging/{batch_id}"
        rows.write.mode("overwrite").partitionBy("month_key").parquet(staged)
        (
            spark.read.parquet(staged)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_key")
            .parquet(summary)
        )
        months.unpersist()

    writer = _change_feed(spark, directory).writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    _run(writer, trigger_once)
    return read_summary(spark, summary)


def _month_key_of_purchase() -> Column:
    ts = parse_milestone("order_purchase_timestamp")
    return F.coalesce(F.concat(F.lit("m"), F.date_format(F.to_date(ts), "yyyy-MM")), F.lit(NO_MONTH))


SUMMARY_SCHEMA = (
    "month date, total_orders bigint, unique_customers bigint, total_revenue decimal(18,2), "
    "avg_order_value decimal(18,2), avg_review_score decimal(18,2), late_delivery_pct decimal(18,2)"
)


def read_summary(spark: SparkSession, summary: str) -> DataFrame:
    """The published summary, months ascending with the undated month last."""
    try:
        rows = spark.read.parquet(summary)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    cols = [c.split(" ")[0] for c in SUMMARY_SCHEMA.split(", ")]
    return rows.select(*cols).orderBy(F.col("month").asc_nulls_last())



# --- reference SQL (DuckDB, over the whole input as tables) ------------------------------

LANDED_LINE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in INGEST_TABLES
)

DAILY_DELIVERY_STATUS_SQL = f"""WITH {model.PARSED_ORDERS_CTE},
o AS (SELECT DISTINCT * FROM parsed_orders WHERE order_delivered_customer_date IS NOT NULL)
SELECT CAST(order_delivered_customer_date AS DATE) AS delivery_date, count(*) AS delivered_orders,
  count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END) AS late_orders,
  {pct_r2_sql('count(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 END)', 'count(*)')}
    AS late_pct
FROM o GROUP BY 1"""

LOW_REVIEW_ALERTS_SQL = """WITH low AS (
  SELECT DISTINCT review_id, order_id, review_creation_date FROM order_reviews WHERE review_score IN (1, 2)),
s AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT s.seller_id, CAST(date_trunc('week', l.review_creation_date) AS DATE) AS week, count(*) AS low_reviews
FROM low l JOIN s ON l.order_id = s.order_id
GROUP BY 1, 2 HAVING count(*) >= 3"""
