"""Replaying the quarantine of the streaming star: the law against one pass, and a worked case."""

from __future__ import annotations

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows
from starling.schema import RECORD_NAMES
from starling.session import scratch_path
from starling.sources.tables import sale_messages
from starling.streaming.replay import RepairedWarehouse, replay_quarantine, table_changes
from starling.streaming.star_stream import StopRequested, StreamOptions, run_stream_star
from starling.streaming.topic import publish, read_topic


def consume(spark, root: str, name: str, options: StreamOptions | None = None) -> RepairedWarehouse:
    """The star named `name` after all that the topic in `root` holds now."""
    run_stream_star(spark, read_topic(spark, os.path.join(root, "topic")), os.path.join(root, name),
                    os.path.join(root, f"{name}-progress"), options)
    return RepairedWarehouse(spark, os.path.join(root, name))


def test_replays_between_deliveries_equal_one_lenient_pass(spark, small):
    root, messages = scratch_path(spark, "replay-test"), sale_messages(spark, small)
    middle = messages.approxQuantile("msg_offset", [0.5], 0.0)[0]
    # Blank out every fifth rating, as the small table has few blanks.
    blank = F.regexp_replace("payload", r'"product_rating": ?"[^"]*"', '"product_rating": " "')
    messages = messages.withColumn("payload", F.when(F.col("msg_offset") % 5 == 0, blank).otherwise(F.col("payload")))
    publish(messages.where(F.col("msg_offset") < middle), os.path.join(root, "topic"))
    star = consume(spark, root, "repaired")
    held = star.rows("quarantine").count()
    with pytest.raises(StopRequested):
        replay_quarantine(star, StreamOptions(stop_at=(0, "dim_product")))
    assert star.rows("quarantine").count() == held
    replay_quarantine(star)
    assert star.rows("quarantine").count() < held
    publish(messages.where(F.col("msg_offset") >= middle), os.path.join(root, "topic"))
    consume(spark, root, "repaired")
    replay_quarantine(star)
    last = star.replayed.last_commit()
    replay_quarantine(star)
    assert star.replayed.last_commit() == last

    expected = consume(spark, root, "lenient", StreamOptions(blank_numbers=True)).tables()
    for table, rows in star.tables().items():
        columns = expected[table].columns
        assert_same_rows(rows.select(columns).collect(), expected[table].collect())


def test_a_repaired_message_keeps_its_place_in_the_order(spark):
    # Made-up sales of one product: the second lacks a rating, the fourth a weight, the fifth its
    # customer's id.
    def message(offset: int, **fields: str) -> tuple:
        record = {**dict.fromkeys(RECORD_NAMES, "1"), "sale_date": "2024-01-01",
                  "product_release_date": "", "product_expiry_date": "", **fields}
        return offset, 0, datetime(2024, 1, 1, offset), json.dumps(record)

    rows = [message(1, sale_customer_id="7", customer_country="A"),
            message(2, sale_customer_id="7", customer_country="B", product_rating=""),
            message(3, sale_customer_id="8", customer_country="C"),
            message(4, sale_customer_id="9", customer_country="D", product_weight=" "),
            message(5, sale_customer_id="", product_rating="")]
    root = scratch_path(spark, "replay-order")
    publish(spark.createDataFrame(rows, "msg_offset long, topic_partition int, published_at timestamp, "
                                        "payload string"), os.path.join(root, "topic"))
    star = consume(spark, root, "star")
    before = star.tables()
    replay_quarantine(star)
    changes = {row["table_name"]: tuple(row)[1:] for row in table_changes(before, star.tables()).collect()}
    assert changes == {
        "dim_date": (1, 0, 0, 1), "dim_customer": (2, 1, 1, 3), "dim_seller": (1, 0, 0, 1),
        "dim_product": (1, 0, 1, 1), "dim_store": (1, 0, 0, 1), "dim_supplier": (1, 0, 0, 1),
        "fact_sales": (2, 2, 0, 4), "quarantine": (3, 0, 0, 1)}
    product = star.current("dim_product").first()
    assert product["weight"] is None and product["rating"] == 1
    assert {(r["customer_id"], r["country"]) for r in star.current("dim_customer").collect()} == {
        (7, "B"), (8, "C"), (9, "D")}
    assert [r["reason"] for r in star.rows("quarantine").collect()] == ["bad_number"]
