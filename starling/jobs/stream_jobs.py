"""Streaming jobs over the sale message topic, and the jobs that build messages.

Most jobs publish the input message table into a fresh topic folder (the transport) and run the
Structured Streaming query over it until everything available is consumed. `stream_star_live`
keeps one query running while messages are published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.columns import file_number
from starling.functions.keys import dense_number
from starling.session import scratch_path
from starling.sources.tables import sale_csv_files, sale_messages, sale_records
from starling.streaming import messages as MSG
from starling.streaming.star_stream import (STREAM_DIMENSIONS, StopRequested, StreamOptions,
                                            Warehouse, run_stream_star, start_stream_star,
                                            table_counts)
from starling.streaming.price_check import recorded_prices, run_price_check
from starling.streaming.replay import RepairedWarehouse, replay_quarantine, table_changes
from starling.streaming.revenue import run_revenue_by_month
from starling.streaming.topic import csv_messages, publish, read_topic

CHUNK_ROWS, LEAST_CHUNK_ROWS = 10_000, 1_000
# The job to be stopped takes its messages in small pieces: a tenth of the topic in a batch, or 1,000
# messages of a small one. The restarted job takes what is left in batches of the usual size.
RESTART_CHUNK_ROWS, RESTART_CHUNKS, RESTART_FILES = 500, 20, 2


def _topic(spark: SparkSession, folder: str, root: str, chunk_rows: int = CHUNK_ROWS) -> str:
    topic = os.path.join(root, "topic")
    publish(sale_messages(spark, folder), topic, chunk_rows)
    return topic


def _run(spark: SparkSession, folder: str, options: StreamOptions | None = None
         ) -> Warehouse:
    root = scratch_path(spark, "stream")
    topic = _topic(spark, folder, root)
    run_stream_star(spark, read_topic(spark, topic), os.path.join(root, "warehouse"),
                    os.path.join(root, "checkpoint"), options)
    return Warehouse(spark, os.path.join(root, "warehouse"))


def stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The topic consumed as a stream into an exactly-once file sink, read back."""
    root = scratch_path(spark, "source")
    topic = _topic(spark, folder, root)
    out = os.path.join(root, "messages")
    query = (read_topic(spark, topic).writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder, StreamOptions(tables=[])).rows("quarantine").drop("topic_partition")


def stream_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sale rows of the good messages, consumed as a stream."""
    root = scratch_path(spark, "decode")
    topic = _topic(spark, folder, root)
    out = os.path.join(root, "decoded")
    decoded = MSG.decode(MSG.classify(read_topic(spark, topic)))
    query = (decoded.writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.parquet(out)


def _dimension(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _run(spark, folder, StreamOptions(tables=[table])).current(table)


def stream_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_date")


def stream_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_customer")


def stream_dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_seller")


def stream_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_product")


def stream_dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_store")


def stream_dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension(spark, folder, "dim_supplier")


def stream_enrich(spark: SparkSession, folder: str) -> DataFrame:
    facts = _run(spark, folder, StreamOptions(tables=["fact_sales"])).rows("fact_sales")
    return facts.select("msg_offset", "date_sk", "customer_sk", "seller_sk", "product_sk",
                        "store_sk", "supplier_sk", "sale_quantity", "sale_total_price",
                        "unit_price")


def resolved_facts(wh: Warehouse) -> DataFrame:
    """The fact table with its keys resolved to business keys through the dimensions."""
    facts = wh.rows("fact_sales")
    out = facts.join(wh.current("dim_date").select("date_sk", "sale_date"), "date_sk", "left")
    for dim in STREAM_DIMENSIONS:
        side = wh.current(dim.table).select(dim.sk, F.col(dim.key).alias(
            {"dim_store": "store_name", "dim_supplier": "supplier_name"}.get(dim.table,
                                                                            dim.key)))
        out = out.join(side, dim.sk, "left")
    return out.select("sale_sk", "sale_date", "customer_id", "seller_id", "product_id",
                      "store_name", "supplier_name", "sale_quantity", "sale_total_price",
                      "unit_price")


def stream_fact_sink(spark: SparkSession, folder: str) -> DataFrame:
    return resolved_facts(_run(spark, folder))


def stream_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Totals seen by the tap over the whole topic (rows are printed as they pass)."""
    wh = _run(spark, folder, StreamOptions(tables=["fact_sales"], tap=True, print_tap=True))
    return wh.rows("tap").agg(F.sum("messages").cast("long").alias("messages"),
                              F.sum("total_quantity").cast("long").alias("total_quantity"),
                              F.sum("total_price").cast("decimal(38,2)").alias("total_price"))


def stream_star(spark: SparkSession, folder: str) -> DataFrame:
    wh = _run(spark, folder)
    return table_counts(spark, wh.root)


def stream_star_restart(spark: SparkSession, folder: str, stop_batch: int = 0,
                        stop_stage: str = "dim_product") -> DataFrame:
    """Stop the streaming star inside a batch, restart it from its checkpoint, and report.

    The first run is stopped in batch `stop_batch` after the named table was written but before
    the batch committed; the second run resumes from the saved progress and replays that batch.
    """
    root = scratch_path(spark, "restart")
    chunk_rows = max(RESTART_CHUNK_ROWS, sale_messages(spark, folder).count() // RESTART_CHUNKS)
    topic = _topic(spark, folder, root, min(chunk_rows, CHUNK_ROWS))
    warehouse, checkpoint = os.path.join(root, "warehouse"), os.path.join(root, "checkpoint")
    try:
        run_stream_star(spark, read_topic(spark, topic, RESTART_FILES), warehouse, checkpoint,
                        StreamOptions(stop_at=(stop_batch, stop_stage)))
    except Exception as exc:  # the requested stop surfaces as a failed streaming query
        if "StopRequested" not in str(exc) and not isinstance(exc, StopRequested):
            raise
    run_stream_star(spark, read_topic(spark, topic), warehouse, checkpoint)
    return table_counts(spark, warehouse)


def stream_star_live(spark: SparkSession, folder: str, interval: str = "1 second") -> DataFrame:
    """Keep one streaming run up while messages are published month by month; report the tables
    after each month.

    The run starts on an empty topic and applies what has arrived whenever `interval` has passed.
    A month is read only once all of its messages are applied.
    """
    root = scratch_path(spark, "live")
    topic, warehouse, stored = (os.path.join(root, name) for name in ("topic", "warehouse", "months"))
    star = Warehouse(spark, warehouse)
    # Stored by month first, so that publishing a month doesn't read all the others again.
    messages = sale_messages(spark, folder).withColumn("month", F.trunc("published_at", "month"))
    messages.write.partitionBy("month").parquet(stored)
    messages = spark.read.schema(messages.schema).parquet(stored)
    publish(messages.limit(0), topic)
    waves = messages.groupBy("month").count().orderBy("month").collect()
    query = start_stream_star(spark, read_topic(spark, topic), warehouse,
                              os.path.join(root, "checkpoint"), interval=interval)
    rows, published, facts, quarantined, read = [], 0, 0, 0, -1
    try:
        for wave in waves:
            # A chunk is read by one task, so there are enough of them for all cores.
            share = wave["count"] // (2 * spark.sparkContext.defaultParallelism)
            publish(messages.where(F.col("month") == F.lit(wave["month"])), topic,
                    min(max(share, LEAST_CHUNK_ROWS), CHUNK_ROWS))
            published += wave["count"]
            query.processAllAvailable()
            held = {r["table_name"]: r["rows"] for r in table_counts(
                spark, warehouse, ["fact_sales", "quarantine", "dim_customer", "dim_product"], read).collect()}
            read = star.last_commit()[0]
            facts, quarantined = facts + held["fact_sales"], quarantined + held["quarantine"]
            rows.append((wave["month"].year, wave["month"].month, published, facts, quarantined,
                         held["dim_customer"], held["dim_product"]))
    finally:
        query.stop()
    return spark.createDataFrame(rows, "year int, month int, messages long, facts long, "
                                       "quarantined long, customers long, products long")


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming star over the topic, then bring quarantined sales back that merely lack an
    optional number; what this changed in each table."""
    star = RepairedWarehouse(spark, _run(spark, folder).root)
    before = star.tables()
    replay_quarantine(star)
    return table_changes(before, star.tables())


def stream_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and sales per sale month, kept by a stateful streaming aggregation."""
    root = scratch_path(spark, "revenue")
    topic = _topic(spark, folder, root)
    out = os.path.join(root, "revenue_by_month")
    run_revenue_by_month(spark, read_topic(spark, topic), out,
                         os.path.join(root, "checkpoint"))
    return spark.read.parquet(out)


def stream_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed sales whose unit price differs from the product's last recorded one."""
    root = scratch_path(spark, "price-check")
    topic, prices, out = (os.path.join(root, name) for name in ("topic", "prices", "differences"))
    publish(sale_messages(spark, folder), topic, CHUNK_ROWS)
    recorded_prices(sale_records(spark, folder)).write.parquet(prices)
    run_price_check(spark, read_topic(spark, topic), spark.read.parquet(prices), out,
                    os.path.join(root, "checkpoint"))
    return spark.read.parquet(out).drop("batch")


def quarantine_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be applied, counted per reason and publish month.

    A feed-quality monitor over the whole topic: the same classification as the quarantine,
    aggregated (partial aggregation per task, so one noisy month never lands in one task).
    """
    bad = MSG.quarantine(MSG.classify(sale_messages(spark, folder)))
    return (bad.groupBy(F.date_trunc("month", "published_at").cast("date").alias("month"),
                        "reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def date_parse_coerce(spark: SparkSession, folder: str) -> DataFrame:
    return MSG.dates_month_day_year(sale_messages(spark, folder))


def date_parse_multi(spark: SparkSession, folder: str) -> DataFrame:
    return MSG.sale_date_iso(sale_messages(spark, folder))


def publish_csv(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Publish every CSV data record as one JSON message to a topic, and return the messages.

    Offsets follow the files' order; a message's publish time is its file's modification time.
    """
    order = ["modified_at", file_number("file_name"), "file_name", "record_no"]
    messages = dense_number(csv_messages(sale_csv_files(spark, folder)), order, "msg_offset")
    publish(messages.withColumns({"topic_partition": F.lit(0),
                                  "published_at": F.col("modified_at")}), topic, CHUNK_ROWS)
    return messages


def csv_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every CSV data record as one JSON message, published to a topic that streams can read."""
    messages = publish_csv(spark, folder, os.path.join(scratch_path(spark, "csv-topic"), "messages"))
    return messages.select("file_name", "record_no", "payload")


def csv_stream_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the CSV exports to a topic and build the streaming star from that topic; the facts
    with their keys resolved. Records that cannot be applied go to quarantine."""
    root = scratch_path(spark, "csv-stream")
    topic, warehouse = os.path.join(root, "topic"), os.path.join(root, "warehouse")
    publish_csv(spark, folder, topic)
    run_stream_star(spark, read_topic(spark, topic), warehouse, os.path.join(root, "checkpoint"))
    return resolved_facts(Warehouse(spark, warehouse)).drop("sale_sk")
