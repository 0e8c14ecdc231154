"""Table sinks: replace, append in bounded batches, sorted storage and versioned publishing."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.keys import dense_number
from starling.sources.tables import read_if_written


def overwrite_table(frame: DataFrame, path: str) -> None:
    """Create the table when missing or replace it, taking names and types from the rows."""
    frame.write.mode("overwrite").parquet(path)


def append_table(frame: DataFrame, path: str, batch_rows: int = 1000) -> None:
    """Append rows to a table, committing at most `batch_rows` rows per written file.

    Appending the same rows twice keeps both copies, as an append to a database table does.
    """
    (frame.write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(path))


def jdbc_overwrite(frame: DataFrame, url: str, table: str,
                   properties: dict[str, str] | None = None) -> None:
    """Replace a database table, creating it from the rows' schema."""
    frame.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_append(frame: DataFrame, url: str, table: str, batch_rows: int = 1000,
                properties: dict[str, str] | None = None) -> None:
    """Append to an existing database table in insert batches of `batch_rows` rows."""
    (frame.write.option("batchsize", batch_rows)
     .jdbc(url, table, mode="append", properties=properties or {}))


def sorted_write(frame: DataFrame, path: str, sort_key: Sequence[str],
                 partitions: int | None = None) -> None:
    """Store a table ordered by a (possibly non-unique) key, NULLs first.

    Range partitioning puts each key range in its own file and each file is sorted, so file
    order follows the key and Parquet min/max statistics let readers skip by key range.
    """
    order = [F.col(c).asc_nulls_first() for c in sort_key]
    n = partitions or frame.sparkSession.sparkContext.defaultParallelism
    (frame.repartitionByRange(n, *order).sortWithinPartitions(*order)
     .write.mode("overwrite").parquet(path))


def read_in_storage_order(spark: SparkSession, path: str, row_no: str = "row_no") -> DataFrame:
    """Read a table back numbered 1..n in storage order (file name, then row within file)."""
    stored = (spark.read.parquet(path)
              .select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_row")))
    return dense_number(stored, ["_file", "_row"], row_no).drop("_file", "_row")


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], target: str,
                    version: int) -> dict[str, str]:
    """Write every table into version folder `version`, then mark the version published.

    Readers follow the newest marker, so the tables appear together or not at all; a failure
    before the marker leaves the previous version in place.
    """
    paths = {}
    for name, frame in tables.items():
        path = os.path.join(target, f"v={version}", name)
        frame.write.mode("overwrite").parquet(path)
        paths[name] = path
    marker = os.path.join(target, "_published", f"v={version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("overwrite").parquet(marker)
    return paths


def published_version(spark: SparkSession, target: str) -> int | None:
    """The newest published version under `target`, or None when nothing was published."""
    marker_root = os.path.join(target, "_published")
    markers = read_if_written(spark, marker_root)
    return None if markers is None else markers.agg(F.max("version")).first()[0]
