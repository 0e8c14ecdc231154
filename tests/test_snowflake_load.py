"""The snowflake load publishes all twelve tables together, or none when a check fails."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import functions as F

from starling.jobs import snowflake_jobs
from starling.session import scratch_path
from starling.sources.csv_load import load_lenient
from starling.sources.sinks import published_version
from test_csv_and_messages import HEADER, _line


def _folder(spark, *contents: str) -> str:
    folder = scratch_path(spark, "t-snow-input")
    rows = [(f"pet_sales_export_{i + 1}.csv", datetime(2024, 7, i + 1), c)
            for i, c in enumerate(contents)]
    (spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string")
     .write.parquet(os.path.join(folder, "sale_csv_files.parquet")))
    return folder


def test_clean_input_is_published(spark):
    content = "\n".join([HEADER, _line(), _line(sale_customer_id="101",
                                              customer_email="b@example.test")])
    target = scratch_path(spark, "t-snow")
    out = {r["table_name"]: r for r in
           snowflake_jobs.snowflake_load(spark, _folder(spark, content), target).collect()}
    assert len(out) == 12 and all(r["published"] for r in out.values())
    assert out["fact_sales"]["rows"] == 2 and out["dim_customer"]["rows"] == 2
    assert published_version(spark, target) == 1
    fact = spark.read.parquet(os.path.join(target, "v=1", "fact_sales"))
    assert sorted(r["sale_id"] for r in fact.collect()) == [1, 2]


def test_product_missing_a_lookup_blocks_publishing(spark):
    content = "\n".join([HEADER, _line(), _line(sale_product_id="301", product_brand="")])
    target = scratch_path(spark, "t-snow-bad")
    out = {r["table_name"]: r for r in
           snowflake_jobs.snowflake_load(spark, _folder(spark, content), target).collect()}
    assert out["fact_sales"]["violations"] == 1
    assert not any(r["published"] for r in out.values())
    assert published_version(spark, target) is None


def test_a_product_without_its_brand_row_blocks_publishing(spark):
    """Every row with a broken link or a repeated key counts, and nothing is published."""
    content = "\n".join([HEADER, _line(), _line(sale_product_id="301")])
    first = spark.read.parquet(os.path.join(_folder(spark, content), "sale_csv_files.parquet"))
    staging = load_lenient(first)[0].withColumn("sale_id", F.monotonically_increasing_id())
    tables = snowflake_jobs.build_snowflake(staging)
    nobody = spark.createDataFrame([], "name string")
    good = snowflake_jobs.publish_checked(spark, tables, nobody, scratch_path(spark, "t-snow"))
    assert good.where("published").count() == 12
    target = scratch_path(spark, "t-snow-broken")
    broken = {**tables, "brand": tables["brand"].limit(0),
              "dim_seller": tables["dim_seller"].union(tables["dim_seller"])}
    out = {r["table_name"]: r for r in
           snowflake_jobs.publish_checked(spark, broken, nobody, target).collect()}
    assert {n: r["violations"] for n, r in out.items() if r["violations"]} == {"dim_product": 2, "dim_seller": 2}
    assert not any(r["published"] for r in out.values()) and published_version(spark, target) is None
