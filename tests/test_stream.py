"""The streaming star against whole-table SQL, and a stopped-and-restarted run against one run."""

from __future__ import annotations

import json
import os
from datetime import date, datetime
from decimal import Decimal
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duckdb_rows
from starling.jobs import stream_jobs, stream_sql
from starling.schema import RECORD_NAMES
from starling.session import scratch_path
from starling.streaming import star_stream
from starling.streaming.star_stream import (STREAM_DIMENSIONS, StreamOptions, Warehouse,
                                            run_stream_star, table_counts)
from starling.streaming.revenue import run_revenue_by_month
from starling.streaming.topic import publish, read_topic
from starling.sources.tables import read_if_written, sale_messages
from starling.streaming.messages import MESSAGE_FIELDS, classify, decode

CASES = list(stream_sql.ORACLE_SQL.items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_jobs_match_sql(spark, small, name, sql):
    got = getattr(stream_jobs, name)(spark, small).collect()
    assert_same_rows(got, duckdb_rows(small, sql))


def _run(spark, folder, chunk_rows, options=None, root=None):
    root = root or scratch_path(spark, "stream-test")
    topic = os.path.join(root, "topic")
    publish(sale_messages(spark, folder), topic, chunk_rows)
    run_stream_star(spark, read_topic(spark, topic, 1), os.path.join(root, "wh"),
                    os.path.join(root, "ck"), options)
    return root


@pytest.fixture(scope="module")
def small_batches(spark, small):
    """The sf0.001 topic (about 200 messages) in micro-batches of at most 60 messages."""
    return Warehouse(spark, os.path.join(_run(spark, small, 60), "wh"))


def test_dimensions_hold_the_latest_arrival(spark, small, small_batches):
    for dim in STREAM_DIMENSIONS:
        got = small_batches.current(dim.table).drop(dim.sk).select(dim.key, *dim.attrs)
        sql = stream_sql.latest_attributes_sql(dim.source_key, dim.key, dim.attrs)
        assert_same_rows(got.collect(), duckdb_rows(small, sql))
        keys = small_batches.current(dim.table)
        assert keys.select(dim.sk).distinct().count() == keys.count()


def test_date_dimension_parts(spark, small, small_batches):
    got = small_batches.current("dim_date").drop("date_sk").collect()
    sql = (f"SELECT DISTINCT sale_date, year(sale_date)::INT, quarter(sale_date)::INT, "
           f"month(sale_date)::INT, day(sale_date)::INT, isodow(sale_date)::INT "
           f"FROM ({stream_sql.GOOD_MESSAGES_SQL})")
    assert_same_rows(got, duckdb_rows(small, sql))


def test_one_fact_per_good_message_with_unique_keys(spark, small, small_batches):
    facts = small_batches.rows("fact_sales")
    good = duckdb_rows(small, f"SELECT count(*) FROM ({stream_sql.GOOD_MESSAGES_SQL})")[0][0]
    assert facts.count() == good
    assert facts.select("sale_sk").distinct().count() == good
    assert facts.where(F.col("customer_sk").isNull() | F.col("product_sk").isNull()).count() == 0


def test_results_do_not_depend_on_batching_or_restarts(spark, small, small_batches):
    one_batch = Warehouse(spark, os.path.join(_run(spark, small, 100000), "wh"))
    compacted = Warehouse(spark, os.path.join(
        _run(spark, small, 40, StreamOptions(compact_every=2)), "wh"))
    root = scratch_path(spark, "stream-restart")
    with pytest.raises(Exception):
        _run(spark, small, 60, StreamOptions(stop_at=(1, "dim_product")), root=root)
    # The second run resumes from the saved progress in the same folders.
    run_stream_star(spark, read_topic(spark, os.path.join(root, "topic"), 1),
                    os.path.join(root, "wh"), os.path.join(root, "ck"))
    restarted = Warehouse(spark, os.path.join(root, "wh"))
    for wh in (one_batch, restarted, compacted):
        for dim in STREAM_DIMENSIONS:
            a = small_batches.current(dim.table).drop(dim.sk, "_seq").collect()
            b = wh.current(dim.table).drop(dim.sk, "_seq").collect()
            assert_same_rows(a, b)
        cols = ["msg_offset", "sale_quantity", "sale_total_price", "unit_price"]
        assert_same_rows(small_batches.rows("fact_sales").select(*cols).collect(),
                         wh.rows("fact_sales").select(*cols).collect())
        assert_same_rows(small_batches.rows("quarantine").collect(),
                         wh.rows("quarantine").collect())


def test_restarted_job_takes_the_rest_in_large_batches(spark, small, monkeypatch):
    """The topic lies in 20 chunks. After the stop, one batch holds all that are left."""
    batches, apply = [], star_stream.apply_batch
    monkeypatch.setattr(stream_jobs, "RESTART_CHUNK_ROWS", 10)
    monkeypatch.setattr(star_stream, "apply_batch",
                        lambda *args: (batches.append(args[3]), apply(*args)))
    got = stream_jobs.stream_star_restart(spark, small).collect()
    assert_same_rows(got, stream_jobs.stream_star(spark, small).collect())
    assert batches == [0, 0, 1, 0]


def test_live_run_reads_each_month_once(spark, small, tmp_path, monkeypatch):
    """A month is published from its own stored messages, not by reading the whole table again."""
    folder, waves, send = str(tmp_path), [], stream_jobs.publish
    (sale_messages(spark, small).where(F.month("published_at") <= 2)
     .write.parquet(str(tmp_path / "sale_messages.parquet")))
    monkeypatch.setattr(stream_jobs, "publish", lambda messages, *args: (
        waves.append(messages), send(messages, *args)))
    months = stream_jobs.stream_star_live(spark, folder).collect()
    assert len(months) == 2 and len(waves) == 3
    for wave in waves[1:]:
        assert not any(folder in file for file in wave.inputFiles())
        plan = wave._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(month" in plan


def test_facts_can_be_counted_from_a_batch_on(spark, small_batches):
    def rows(*after):
        return {r.table_name: r.rows for r in table_counts(
            spark, small_batches.root, ["fact_sales", "dim_store"], *after).collect()}

    batches = {r.batch: r["count"] for r in spark.read.parquet(
        small_batches.path("fact_sales")).groupBy("batch").count().collect()}
    assert len(batches) > 2
    assert rows()["fact_sales"] == sum(batches.values())
    assert rows(0) == {**rows(), "fact_sales": sum(batches.values()) - batches[0]}
    assert rows(max(batches)) == {**rows(), "fact_sales": 0}


def _publish_in_two_parts(spark, folder, topic, chunk_rows):
    messages = sale_messages(spark, folder)
    middle = messages.approxQuantile("msg_offset", [0.5], 0.0)[0]
    return (lambda: publish(messages.where(F.col("msg_offset") < middle), topic, chunk_rows),
            lambda: publish(messages.where(F.col("msg_offset") >= middle), topic, chunk_rows))


def test_monthly_revenue_state_survives_restarts(spark, small):
    root = scratch_path(spark, "revenue-test")
    topic, out, ck = (os.path.join(root, n) for n in ("topic", "out", "ck"))
    first, second = _publish_in_two_parts(spark, small, topic, 50)
    first()
    run_revenue_by_month(spark, read_topic(spark, topic, 1), out, ck)
    second()
    run_revenue_by_month(spark, read_topic(spark, topic, 1), out, ck)
    assert_same_rows(spark.read.parquet(out).collect(),
                     duckdb_rows(small, stream_sql.STREAM_REVENUE_BY_MONTH_SQL))


def test_star_fed_in_two_deliveries_equals_one_run(spark, small, small_batches):
    root = scratch_path(spark, "stream-two")
    topic = os.path.join(root, "topic")
    first, second = _publish_in_two_parts(spark, small, topic, 50)
    first()
    run_stream_star(spark, read_topic(spark, topic, 1), os.path.join(root, "wh"),
                    os.path.join(root, "ck"))
    second()
    run_stream_star(spark, read_topic(spark, topic, 1), os.path.join(root, "wh"),
                    os.path.join(root, "ck"))
    wh = Warehouse(spark, os.path.join(root, "wh"))
    for dim in STREAM_DIMENSIONS:
        assert_same_rows(small_batches.current(dim.table).drop(dim.sk).collect(),
                         wh.current(dim.table).drop(dim.sk).collect())
    facts = wh.rows("fact_sales")
    assert facts.count() == small_batches.rows("fact_sales").count()
    assert facts.select("sale_sk").distinct().count() == facts.count()


def csv_file(spark, *records: dict):
    """One CSV export with made-up records; a value of None ends its record early."""
    header = ",".join(RECORD_NAMES)
    lines = [",".join(takewhile(lambda v: v is not None, (r.get(n, "1") for n in RECORD_NAMES)))
             for r in records]
    return spark.createDataFrame([("pet_sales_export_1.csv", datetime(2024, 7, 1), "\n".join([header, *lines]))],
                                 "file_name string, modified_at timestamp, content string")


def test_csv_records_become_facts_or_go_to_quarantine(spark, tmp_path):
    """A record that lacks trailing text fields is a sale with blanks; one that lacks numbers is not."""
    dates = {"sale_date": "2/3/2024", "product_release_date": "", "product_expiry_date": ""}
    good = {**dates, "sale_customer_id": "7", "store_name": "Paws", "supplier_name": "Sup",
            "sale_total_price": "12.50", "sale_quantity": "3", "product_price": "5"}
    files = csv_file(spark, good, {**good, "sale_customer_id": "8", "supplier_city": None}, good,
                     {**good, "product_rating": None}, {**good, "sale_date": "2/30/2024"})
    (tmp_path / "in").mkdir()
    files.write.parquet(str(tmp_path / "in" / "sale_csv_files.parquet"))
    rows = stream_jobs.csv_stream_star(spark, str(tmp_path / "in")).collect()
    fact = (date(2024, 2, 3), 7, 1, 1, "Paws", "Sup", 3, Decimal("12.50"), Decimal("5.00"))
    assert sorted(map(tuple, rows)) == [fact, fact, (fact[0], 8, *fact[2:])]


def test_tables_before_the_first_batch_are_empty(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.current("dim_store") is None and wh.rows("fact_sales") is None
    assert {r.rows for r in table_counts(spark, wh.root).collect()} == {0}


def test_only_a_missing_table_counts_as_empty(spark, tmp_path):
    """A table that can't be read stops the job instead of passing for an empty one."""
    assert read_if_written(spark, str(tmp_path / "nothing")) is None
    broken = tmp_path / "table"
    broken.mkdir()
    # Deliberately not a Parquet file.
    (broken / "part-0.parquet").write_bytes(b"made up for the test")
    with pytest.raises(Exception):
        read_if_written(spark, str(broken))


def test_message_must_be_one_strict_json_object(spark):
    """Payloads are made up for the test: a good record, then one altered in each way."""
    names = [name for name, _ in MESSAGE_FIELDS]
    record = {name: "1" for name in names} | {
        "sale_date": "1/2/2024", "product_release_date": "", "product_expiry_date": ""}
    good = json.dumps(record)
    cases = [(good, None), (json.dumps(record | {"product_quantity": ""}), None),
             (json.dumps(record | {"store_phone": None}), None),
             (json.dumps({n: v for n, v in record.items() if n != "store_phone"}), "missing_field"),
             (json.dumps(record | {"sale_quantity": ""}), "bad_number"), (good + " more", "not_json"),
             (good + "," + good, "not_json"), (good.replace('"', "'"), "not_json"),
             (good[:-1] + ', "x": NaN}', "not_json"), ("null", "not_json"), ("", "not_json"),
             ("[" + good + "]", "not_json"), (None, "null")]
    frame = spark.createDataFrame(list(enumerate(p for p, _ in cases)), "n int, payload string")
    found = {r.n: r.reason for r in classify(frame).collect()}
    assert found == {n: reason for n, (_, reason) in enumerate(cases)}


def test_price_check_of_odd_rows(spark, odd):
    got = stream_jobs.stream_price_check(spark, odd).collect()
    assert_same_rows(got, duckdb_rows(odd, stream_sql.STREAM_PRICE_CHECK_SQL))


def test_messages_are_parsed_once(spark, small):
    """Each field tested or returned reads the parsed values; none parses the message anew."""
    rows = decode(classify(sale_messages(spark, small)))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
