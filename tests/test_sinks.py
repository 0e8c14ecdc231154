"""Table sinks and readers: batched append, sorted storage, replace, range slices, CSV folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starling.jobs import snowflake_jobs
from starling.session import scratch_path
from starling.sources.sinks import (append_table, publish_version, published_version,
                                    read_in_storage_order, sorted_write)
from starling.sources.tables import csv_folder_files, parallel_range_scan


def test_append_twice_keeps_both_copies_in_bounded_files(spark):
    path = os.path.join(scratch_path(spark, "t-append"), "t")
    rows = spark.range(2500).withColumn("v", F.col("id") % 7)
    rows.limit(0).write.parquet(path)
    append_table(rows, path, 1000)
    append_table(rows, path, 1000)
    back = spark.read.parquet(path)
    assert back.count() == 5000
    per_file = back.groupBy(F.col("_metadata.file_name")).count().agg(F.max("count")).first()[0]
    assert per_file <= 1000


def test_sorted_write_reads_back_in_key_order(spark):
    path = os.path.join(scratch_path(spark, "t-sorted"), "t")
    rows = spark.createDataFrame([(k,) for k in ["b", None, "a", "é", "b", "A"] * 30], "k string")
    sorted_write(rows, path, ["k"], partitions=4)
    back = [r["k"] for r in read_in_storage_order(spark, path).orderBy("row_no").collect()]
    assert back[:30] == [None] * 30
    rest = back[30:]
    assert rest == sorted(rest) and len(back) == 180


def test_publish_is_all_or_nothing_by_marker(spark):
    target = scratch_path(spark, "t-publish")
    assert published_version(spark, target) is None
    publish_version(spark, {"a": spark.range(3)}, target, 1)
    assert published_version(spark, target) == 1


def test_range_slices_cover_every_row_once(spark):
    path = os.path.join(scratch_path(spark, "t-slices"), "t")
    rows = spark.createDataFrame([(i,) for i in range(-5, 50)] + [(None,)] * 3, "id long")
    rows.write.parquet(path)
    back = parallel_range_scan(spark, path, "id", 0, 40, 6)
    assert back.count() == rows.count()
    assert back.distinct().count() == rows.distinct().count()


def test_csv_folder_rows(spark, tmp_path):
    # Two made-up export files in a folder.
    (tmp_path / "x_1.csv").write_text("a,b\n1,2\n", encoding="utf-8")
    (tmp_path / "x_2.csv").write_text("a,b\n3,4\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("not a csv", encoding="utf-8")
    files = csv_folder_files(spark, str(tmp_path)).collect()
    assert sorted(r["file_name"] for r in files) == ["x_1.csv", "x_2.csv"]
    assert {r["content"] for r in files} == {"a,b\n1,2\n", "a,b\n3,4\n"}


def test_table_overwrite_keeps_one_copy(spark, small):
    back = snowflake_jobs.table_overwrite(spark, small)
    assert back.count() == back.distinct().count()
